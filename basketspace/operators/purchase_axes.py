"""The top two principal components of the full sparse purchase matrix.

MLlib's PCA builds the product-by-product covariance, which would take 20 GB at 50,000 products.
Instead, each iteration multiplies that matrix by a block of vectors using two joins, and extracts
the components from the growing Krylov subspace (Musco and Musco 2015). The vectors are stored as
one row per product, so any catalogue size is supported; only their Gram matrix is collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode

from basketspace.functions.batches import to_list_array, to_matrix
from basketspace.functions.keys import uniform
from basketspace.operators.purchases import PurchaseSpace
from basketspace.operators.tasks import Arrays, batch_column, fold_batches
from basketspace.sources.workspace import materialize

BLOCK_WIDTH = 16
# A component has converged once its residual norm is below this fraction of its variance.
TOLERANCE = 1e-3
MAX_STEPS = 100


def compute_pca_coordinates(space: PurchaseSpace, seed: int) -> DataFrame:
    """Project centred purchase vectors onto two components; return ``user_id``, ``x`` and ``y``."""
    if not space.size:
        return space.points.selectExpr("user_id", "0D as x", "0D as y")
    loadings = _fit_principal_components(space, seed)
    # Resolve the sign ambiguity by making each component's largest-magnitude loading positive.
    max_exprs = (
        f"max_by(block[{i}], (round(abs(block[{i}]), 9), product_id))" for i in range(2)
    )
    signs = [
        1 if loading >= 0 else -1 for loading in loadings.selectExpr(*max_exprs).first()
    ]
    coordinates = (
        (F.col("scores")[i] * signs[i]).alias(name) for i, name in enumerate("xy")
    )
    return _centred_scores(space, loadings, 2).select("user_id", *coordinates)


def _fit_principal_components(space: PurchaseSpace, seed: int) -> DataFrame:
    """Return each product's loadings on the top two components in the ``block`` column."""
    # Weight the initial block by popularity, since the top components load on popular products.
    random_cols = (
        uniform("product_id", seed + axis) - 0.5 for axis in range(BLOCK_WIDTH)
    )
    initial = array(*(col * F.col("buyers") / space.size for col in random_cols)).alias(
        "block"
    )
    empty = array().cast("array<double>")
    krylov_df = space.buyers.select(
        "*", empty.alias("basis"), empty.alias("images"), initial
    )
    width = BLOCK_WIDTH
    for _ in range(MAX_STEPS):
        krylov_df = materialize(_extend(space, krylov_df, width))
        gram = fold_batches(
            krylov_df.select(concat("basis", "images")), _gram_matrix, np.add
        )
        ritz_vectors, residuals, variances = _ritz_pairs(gram)
        sq_errors = np.einsum("ij,ij->j", residuals, gram @ residuals)
        eps = 1e-12 * variances[0] ** 2 + 1e-24
        next_coeffs = _orthonormalize(residuals, gram, eps)
        if not next_coeffs.size or np.all(
            sq_errors[:2] <= (TOLERANCE * variances[:2]) ** 2 + eps
        ):
            return _with_block(krylov_df, np.pad(ritz_vectors, ((0, 0), (0, 1)))[:, :2])
        krylov_df = _with_block(krylov_df, next_coeffs)
        width = next_coeffs.shape[1]
    raise RuntimeError(f"the components were not final after {MAX_STEPS} steps")


def _centred_scores(space: PurchaseSpace, block_df: DataFrame, width: int) -> DataFrame:
    """Compute ``scores`` by multiplying each customer's centred purchase vector by ``block``."""
    totals = block_df.selectExpr(
        *(f"sum(buyers * block[{i}])" for i in range(width))
    ).first()
    scores = (
        F.sum(F.col("block")[i]) - total / space.size for i, total in enumerate(totals)
    )
    joined = space.cells.join(block_df.select("product_id", "block"), "product_id")
    return joined.groupBy("user_id").agg(array(*scores).alias("scores"))


def _extend(space: PurchaseSpace, df: DataFrame, width: int) -> DataFrame:
    """Append ``block`` to ``basis``, and its product with the covariance matrix to ``images``."""
    scored = space.points.join(_centred_scores(space, df, width), "user_id")
    cells = scored.select(explode("items").alias("product_id"), "scores")
    image = array(*(F.sum(F.col("scores")[i]) / space.size for i in range(width)))
    return df.join(
        cells.groupBy("product_id").agg(image.alias("image")), "product_id"
    ).select(
        "product_id",
        "buyers",
        concat("basis", "block").alias("basis"),
        concat("images", "image").alias("images"),
    )


def _gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(batch[0])
    return vectors.T @ vectors


def _with_block(df: DataFrame, coeffs: np.ndarray) -> DataFrame:
    """Materialize the next ``block`` as linear combinations of ``basis`` and ``images``."""

    def combine_vectors(vectors: pa.Array) -> Arrays:
        return {"block": to_list_array(to_matrix(vectors) @ coeffs)}

    block = batch_column(
        combine_vectors, "block array<double>", concat("basis", "images")
    )["block"]
    return materialize(df.withColumn("block", block))


def _ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top Ritz vectors, their residuals (both as coefficients) and their variances."""
    dim = len(gram) // 2
    basis = _orthonormalize(np.eye(len(gram), dim), gram, 1e-12 * gram[0, 0])
    variances, eigvecs = np.linalg.eigh(basis.T @ gram @ np.roll(basis, dim, axis=0))
    variances = variances[::-1][:BLOCK_WIDTH]
    vectors = basis @ eigvecs[:, ::-1][:, :BLOCK_WIDTH]
    return vectors, np.roll(vectors, dim, axis=0) - vectors * variances, variances


def _orthonormalize(coeffs: np.ndarray, gram: np.ndarray, eps: float) -> np.ndarray:
    """Return coefficients for an orthonormal basis of the span, dropping near-zero directions."""
    eigvals, eigvecs = np.linalg.eigh(coeffs.T @ gram @ coeffs)
    return coeffs @ eigvecs[:, eigvals > eps] / np.sqrt(eigvals[eigvals > eps])
