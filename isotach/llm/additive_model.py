"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables over binned features. Main effects are fitted by cyclic
gradient boosting, which adds a shallow single-feature tree for each feature in round-robin order.
The feature pairs whose joint splits best explain the residuals are then fitted the same way, as
two-dimensional tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _logistic(log_odds)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. The L2 ``penalty`` shrinks low-support leaves toward zero."""

    cycles: int = 60
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    penalty: float = 2.0

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to feature rows and 0/1 labels. With no rows, the model predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return AdditiveModel(intercept, ())
        log_odds = np.full(len(labels), intercept)
        main_edges = [_compute_bin_edges(column, self.bins) for column in values.T]
        pair_edges = [_compute_bin_edges(column, self.pair_bins) for column in values.T]
        main_terms = [
            _init_term((feature,), main_edges) for feature in range(len(main_edges))
        ]
        self._boost(main_terms, values, labels, log_odds)

        def score_interaction(term: Term) -> float:
            gradient, hessian = _compute_gradient_histograms(
                term, term.cells(values), labels, log_odds
            )
            return self._tree(gradient, hessian, (0, 1))[0]

        pair_terms = [
            _init_term(features, pair_edges)
            for features in combinations(range(len(pair_edges)), 2)
        ]
        pair_terms = sorted(pair_terms, key=score_interaction, reverse=True)[
            : self.pairs
        ]
        self._boost(pair_terms, values, labels, log_odds)
        return AdditiveModel(intercept, (*main_terms, *pair_terms))

    def _boost(
        self,
        terms: list[Term],
        values: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
        cell_indices = [term.cells(values) for term in terms]
        for cycle in range(self.cycles):
            for term, indices in zip(terms, cell_indices):
                axes = (cycle % term.table.ndim, (cycle + 1) % term.table.ndim)
                _, leaf_values = self._tree(
                    *_compute_gradient_histograms(term, indices, labels, log_odds), axes
                )
                term.table[...] += self.learning_rate * leaf_values
                log_odds += self.learning_rate * leaf_values.ravel()[indices]

    def _tree(
        self, gradient: np.ndarray, hessian: np.ndarray, axes: tuple[int, ...]
    ) -> tuple[float, np.ndarray]:
        """Fit a tree with one split level per entry in ``axes``; return its gain and Newton steps."""
        if not axes:
            step = gradient.sum() / (hessian.sum() + self.penalty)
            return step * gradient.sum(), np.full(gradient.shape, step)
        axis, remaining_axes = axes[0], axes[1:]
        if gradient.shape[axis] == 1:
            return self._tree(gradient, hessian, remaining_axes)
        cum_gradient, cum_hessian = (
            np.moveaxis(histogram, axis, 0)
            .reshape(histogram.shape[axis], -1)
            .cumsum(0)
            .cumsum(1)
            for histogram in (gradient, hessian)
        )
        # Score each split by its children's best splits along the other axis. This lookahead
        # detects interactions in which neither feature has a marginal effect.
        child_splits = slice(None) if remaining_axes else slice(-1, None)
        sides = (cum_gradient, cum_hessian), (
            cum_gradient[-1] - cum_gradient,
            cum_hessian[-1] - cum_hessian,
        )
        gains = sum(
            self._cut_gains(*side)[:, child_splits].max(axis=1) for side in sides
        )
        best_split = [gains[:-1].argmax() + 1]
        children = zip(
            np.split(gradient, best_split, axis), np.split(hessian, best_split, axis)
        )
        child_gains, leaf_values = zip(
            *(self._tree(*child, remaining_axes) for child in children)
        )
        return sum(child_gains), np.concatenate(leaf_values, axis)

    def _cut_gains(
        self, cum_gradient: np.ndarray, cum_hessian: np.ndarray
    ) -> np.ndarray:
        """Compute the gain of each split from rows of cumulative gradients and Hessians."""
        right_gain = (cum_gradient[:, -1:] - cum_gradient) ** 2 / (
            cum_hessian[:, -1:] - cum_hessian + self.penalty
        )
        return cum_gradient**2 / (cum_hessian + self.penalty) + right_gain


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges, snapped to midpoints between distinct values."""
    unique_values = np.unique(column)
    fractions = np.linspace(0, 1, n_bins // 2 + 1)
    candidate_edges = np.r_[
        np.quantile(column, fractions),
        unique_values[0] + fractions * (unique_values[-1] - unique_values[0]),
    ]
    upper_indices = np.unique(
        np.searchsorted(unique_values, candidate_edges, side="right")
    )
    upper_indices = upper_indices[upper_indices < len(unique_values)]
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _compute_gradient_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood gradient and negative Hessian for each cell of a term's table."""
    probability = _logistic(log_odds)
    return [
        np.bincount(cell_indices, derivative, term.table.size).reshape(term.table.shape)
        for derivative in (labels - probability, probability * (1 - probability))
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-40, 40)))
