"""Fit a linear correction to a baseline estimate, save it, and score with the saved model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.literals import literal
from isotach.workspace import cached

_RIDGE_PENALTY = 1e-3
_MIN_ERROR = 1e-3
_DECIMALS = 6


@dataclass(frozen=True)
class ResidualRegression:
    """Ridge regression of ``target - baseline`` on ``features``, all given as SQL expressions.

    Null features are imputed as zero. ``output`` is a SQL expression over the corrected
    ``estimate`` and ``typical_error``, the training RMSE. The normal equations are aggregated
    in one pass, so fitting needs neither iterations nor a random seed.
    """

    target: str
    baseline: str
    features: Sequence[str]
    output: str
    untrained_error: float = 1.0

    def fit(self, train_df: DataFrame) -> SQLTransformer:
        """Fit a model that adds ``baseline`` and the output. Empty input yields a zero correction.

        The model is a single SQL statement that includes its feature expressions, so any Spark
        application can load it, and scoring runs as generated code.
        """
        examples = train_df.select(
            array_to_vector(F.expr(f"array({', '.join(self._inputs())})")).alias(
                "features"
            ),
            F.expr(f"{self.target} - ({self.baseline}) AS label"),
        )
        with cached(examples):
            if not examples.count():
                return self._formula(
                    0.0, [0.0] * len(self.features), self.untrained_error
                )
            model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
                examples
            )
            rmse = max(model.summary.rootMeanSquaredError, _MIN_ERROR)
        return self._formula(
            model.intercept, model.coefficients.toArray().tolist(), rmse
        )

    def backtest(self, train_df: DataFrame, test_df: DataFrame, path: str) -> DataFrame:
        """Fit on ``train_df``, save the model to a new ``path``, reload it, and score ``test_df``."""
        self.fit(train_df).save(path)
        return SQLTransformer.load(path).transform(test_df)

    def _inputs(self) -> list[str]:
        return [f"coalesce(double({feature}), 0)" for feature in self.features]

    def _formula(
        self, intercept: float, weights: Sequence[float], rmse: float
    ) -> SQLTransformer:
        def rounded_literal(number: float) -> str:
            # Round for reproducibility: the last digits depend on task aggregation order.
            return literal(round(number, _DECIMALS))

        terms = [
            f"{rounded_literal(weight)} * {feature}"
            for weight, feature in zip(weights, self._inputs())
        ]
        estimates_sql = f"""
            SELECT *, {self.baseline} AS baseline, {rounded_literal(rmse)} AS typical_error,
                   ({self.baseline}) + {" + ".join([rounded_literal(intercept), *terms])} AS estimate
            FROM __THIS__"""
        return SQLTransformer(
            statement=f"SELECT *, {self.output} FROM ({estimates_sql})"
        )
