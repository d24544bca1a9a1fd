"""Distance metrics as column expressions, for rows that already hold a pair of customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def vector_distance_columns(
    values: Sequence[Column], whitened: Sequence[Column] = (), suffix: str = ""
) -> list[Column]:
    """Build the :func:`vector_distance` input columns for one low-dimensional vector.

    Each column name ends in ``suffix``. Scalar columns are used because their arithmetic
    supports codegen, while higher-order array functions are interpreted.
    """
    bitmask = sum(
        (value != 0).cast("bigint") * (1 << dim) for dim, value in enumerate(values)
    )
    return [
        *(value.alias(f"value{dim}{suffix}") for dim, value in enumerate(values)),
        *(value.alias(f"white{dim}{suffix}") for dim, value in enumerate(whitened)),
        sum(value * value for value in values).alias(f"square{suffix}"),
        bitmask.alias(f"flags{suffix}"),
    ]


def vector_distance(metric_name: str, n_dims: int) -> Column:
    """Compute the distance from :func:`vector_distance_columns` suffixed ``_a`` and ``_b``."""

    def sum_over_dims(template: str) -> str:
        return "(" + " + ".join(template.format(i=dim) for dim in range(n_dims)) + ")"

    similarity = (
        sum_over_dims("value{i}_a * value{i}_b") + " / sqrt(square_a * square_b)"
    )
    zero_vector_dist = "double(square_a != square_b)"
    formulas = {
        "euclidean": "sqrt" + sum_over_dims("pow(value{i}_a - value{i}_b, 2)"),
        "manhattan": sum_over_dims("abs(value{i}_a - value{i}_b)"),
        "cosine": f"if(square_a * square_b > 0, greatest(1 - {similarity}, 0), {zero_vector_dist})",
        "jaccard": "bit_count(flags_a ^ flags_b) / greatest(bit_count(flags_a | flags_b), 1)",
        "mahalanobis": "sqrt" + sum_over_dims("pow(white{i}_a - white{i}_b, 2)"),
    }
    return expr(formulas[metric_name])


def set_distance(
    metric_name: str, size_a: Column, size_b: Column, overlap: Column
) -> Column:
    """Compute the distance between binary purchase vectors from their set sizes and overlap."""
    hamming_distance = (size_a + size_b - 2 * overlap).cast("double")
    if metric_name == "euclidean":
        return sqrt(hamming_distance)
    if metric_name == "manhattan":
        return hamming_distance
    if metric_name == "cosine":
        return 1 - overlap / sqrt(size_a.cast("double") * size_b)
    if metric_name == "jaccard":
        return 1 - overlap / (size_a + size_b - overlap)
    raise ValueError(f"no set formula for the metric {metric_name}")
