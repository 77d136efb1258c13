"""Compute the leading eigenvectors of XᵀX for a tiled matrix X using thick-restart block Lanczos.

The vectors stay distributed, with one row per column block: the current ``basis``, its ``image``
under XᵀX, and the next search directions (``fresh``). Only small matrices, on the order of the
number of vectors squared, are collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from isotach.operators.tiled_matrix import (
    MAX_BROADCAST_ELEMENTS,
    TiledMatrix,
    map_blocks,
    sum_blocks,
)
from isotach.workspace import MaterializedFrame, cached, materialize

_NARROWEST, _WIDEST = 16, 128
_MAX_ITERATIONS = 200
_LINEAR_DEPENDENCE_TOLERANCE = 1e-10
_SUBSPACE_COLUMNS = ("basis", "image", "fresh")


def compute_leading_eigenvectors(
    matrix: TiledMatrix,
    count: int,
    min_eigenvalue: float,
    tolerance: float,
    width: int | None = None,
) -> tuple[np.ndarray, DataFrame]:
    """Return up to ``count`` eigenvalues above ``min_eigenvalue`` and their ``vectors`` by ``col_block``.

    Each iteration multiplies ``width`` search directions by XᵀX and computes the subspace's Ritz
    vectors, whose residuals become the next directions. It converges when each requested residual
    norm is at most ``tolerance`` times its eigenvalue. Wider blocks need fewer iterations, so the
    default width is sized to the broadcast limit. Signs are chosen so each vector's sum is non-negative.
    """
    max_broadcast_width = MAX_BROADCAST_ELEMENTS // max(
        matrix.row_count, matrix.col_count
    )
    width = max(count, width or min(max(max_broadcast_width, _NARROWEST), _WIDEST))
    blocks_df = matrix.tiles.select("col_block", "col_size").distinct()
    current = MaterializedFrame(
        map_blocks(
            blocks_df,
            "col_block",
            partial(_init_random_subspace, width),
            _SUBSPACE_COLUMNS,
        ),
        0,
    )
    for _ in range(_MAX_ITERATIONS):
        previous, (eigenvalues, current) = current, _refine_subspace(
            matrix, current.rows, width
        )
        previous.free()
        subspace_df = current.rows
        eigenvalues = eigenvalues[:count][eigenvalues[:count] > min_eigenvalue]
        squared_residuals, vector_sums = sum_blocks(
            subspace_df, partial(_compute_column_totals, len(eigenvalues))
        )
        if np.all(squared_residuals <= (tolerance * eigenvalues) ** 2):
            signs = np.where(vector_sums < 0, -1, 1)
            return eigenvalues, map_blocks(
                subspace_df, "col_block", partial(_apply_signs, signs), ["vectors"]
            )
    raise ArithmeticError(
        f"the eigenvectors did not settle within {_MAX_ITERATIONS} passes"
    )


def _refine_subspace(
    matrix: TiledMatrix, subspace_df: DataFrame, width: int
) -> tuple[np.ndarray, MaterializedFrame]:
    directions_df = subspace_df.selectExpr("col_block", "fresh AS vectors")
    images_df = matrix.times(matrix.times(directions_df, width), width, transposed=True)
    with cached(subspace_df.join(images_df.hint("merge"), "col_block")) as expanded_df:
        eigenvalues, rotation = _rayleigh_ritz(
            *sum_blocks(expanded_df, _compute_projections), 2 * width
        )
        rotate = partial(_rotate_basis, eigenvalues, rotation, width)
        return eigenvalues, materialize(
            map_blocks(expanded_df, "col_block", rotate, _SUBSPACE_COLUMNS),
            "eigenvectors",
        )


def _rayleigh_ritz(
    gram: np.ndarray, projected: np.ndarray, max_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Rayleigh-Ritz to a basis that need not be orthogonal or linearly independent."""
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = gram_eigvals > _LINEAR_DEPENDENCE_TOLERANCE * gram_eigvals[-1]
    orthonormal = (
        scale[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) @ orthonormal / 2
    )
    return (
        eigenvalues[::-1][:max_vectors],
        (orthonormal @ eigenvectors)[:, ::-1][:, :max_vectors],
    )


# The functions below run on executors, each call processing the row of one block.


def _init_random_subspace(width: int, row: dict) -> dict:
    rng = np.random.default_rng(list(row["col_block"].encode()))
    directions = rng.standard_normal((row["col_size"], width))
    return {"basis": directions[:, :0], "image": directions[:, :0], "fresh": directions}


def _expand_basis(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.hstack([row["basis"], row["fresh"]]), np.hstack(
        [row["image"], row["vectors"]]
    )


def _compute_projections(row: dict) -> np.ndarray:
    basis, image = _expand_basis(row)
    return np.stack([basis.T @ basis, basis.T @ image])


def _rotate_basis(
    values: np.ndarray, rotation: np.ndarray, width: int, row: dict
) -> dict:
    basis, image = (vectors @ rotation for vectors in _expand_basis(row))
    return {
        "basis": basis,
        "image": image,
        "fresh": (image - basis * values)[:, :width],
    }


def _compute_column_totals(count: int, row: dict) -> np.ndarray:
    residuals = row["fresh"][:, :count]
    vectors = row["basis"][:, :count]
    return np.stack([(residuals**2).sum(axis=0), vectors.sum(axis=0)])


def _apply_signs(signs: np.ndarray, row: dict) -> dict:
    return {"vectors": row["basis"][:, : len(signs)] * signs}
