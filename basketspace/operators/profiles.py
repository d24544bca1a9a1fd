"""The profile space: each customer as a dense, low-dimensional vector of behavioural features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    sqrt,
    std,
    struct,
)

from basketspace.functions.columns import (
    explode_rows,
    round_for_comparison,
    sql_double_literal,
    weighted_sum,
)
from basketspace.functions.metrics import Metric, dense_metric
from basketspace.functions.moments import Moments, principal_axes, whitening
from basketspace.operators.advice import FINGERPRINT_SCHEMA
from basketspace.operators.moments import fingerprints, group_moments
from basketspace.operators.ranking import top_n_with_rank
from basketspace.operators.sampling import all_sizes, nested_samples
from basketspace.operators.tasks import arrays_to_dataframe
from basketspace.sources.workspace import materialize


def fill_value(name: str) -> Column:
    """Build an aggregate for a feature's imputation value: its mean, or 0 if it is entirely null.

    The mean is clamped to [min, max] so that rounding error cannot make a constant feature vary.
    """
    return F.expr(
        f"coalesce(least(greatest(avg({name}), min({name})), max({name})), 0D) as {name}"
    )


def fill_null_exprs(fill_values: Mapping[str, float]) -> list[str]:
    """Return a SQL expression that imputes nulls for each feature in ``fill_values``."""
    return [
        f"coalesce({name}, {sql_double_literal(fill)})"
        for name, fill in fill_values.items()
    ]


class ProfileSpace:
    """Customer vectors from a materialized feature table, with lazily computed statistics."""

    name = "profile"

    def __init__(self, features: DataFrame, ridge: float):
        self.features, self.ridge = features, ridge
        self.names = [column for column in features.columns if column != "user_id"]

    @cached_property
    def fills(self) -> dict[str, float]:
        """The imputation value for each feature."""
        return self.features.agg(*map(fill_value, self.names)).first().asDict()

    @cached_property
    def points(self) -> DataFrame:
        """Each ``user_id`` with its unscaled feature vector ``vec``, with nulls imputed."""
        vec_expr = f"cast(array({', '.join(fill_null_exprs(self.fills))}) as array<double>) as vec"
        return self.features.selectExpr("user_id", vec_expr)

    @cached_property
    def moments(self) -> Moments:
        feature_exprs = fill_null_exprs(self.fills)
        mean = np.array(list(self.fills.values()))
        centred = [
            f"({expr} - {sql_double_literal(fill)})"
            for expr, fill in zip(feature_exprs, mean)
        ]
        upper_indices = np.triu_indices(len(feature_exprs))
        agg_exprs = [
            [f"sum({centred[a]} * {centred[b]})" for a, b in zip(*upper_indices)]
        ]
        for template in ("min({})", "max({})", "count_if({} = 0)", "count_if({} = 1)"):
            agg_exprs.append(list(map(template.format, feature_exprs)))
        array_exprs = (f"array({', '.join(exprs)})" for exprs in agg_exprs)
        num_rows, cross_products, *other_stats = self.features.selectExpr(
            "count(*)", *array_exprs
        ).first()
        if not num_rows:
            return Moments.of_nothing(len(feature_exprs))
        comoments = np.zeros((len(feature_exprs), len(feature_exprs)))
        comoments[upper_indices] = comoments.T[upper_indices] = cross_products
        return Moments(num_rows, mean, comoments, *map(np.array, other_stats))

    @cached_property
    def whitening(self) -> np.ndarray:
        """The whitening matrix, under which Euclidean distance equals Mahalanobis distance."""
        return whitening(self.moments.covariance(), self.ridge)

    @property
    def scaling(self) -> np.ndarray:
        """The z-score scaling matrix, which maps constant features to 0."""
        std_devs = self.moments.deviations
        return np.diag(1 / np.where(std_devs > 0, std_devs, np.inf))

    def coordinates(self, transform: np.ndarray, vec_col: str = "vec") -> list[Column]:
        """Centre ``vec_col`` and multiply it by ``transform``, returning one column per axis."""
        return [
            F.expr(weighted_sum(self._centred(vec_col), axis)) for axis in transform.T
        ]

    def metric(self, name: str) -> Metric:
        return dense_metric(name, self.moments, self.ridge)

    def fingerprint(self) -> DataFrame:
        """Return one row with the summary statistics used to choose a metric."""
        arrays = {name: [value] for name, value in self.moments.fingerprint().items()}
        return arrays_to_dataframe(
            self.features.sparkSession, arrays, FINGERPRINT_SCHEMA
        )

    def standardized(self) -> DataFrame:
        """Return ``user_id`` and the z-score of each feature (0 for constant features)."""
        z_scores = self.coordinates(self.scaling)
        return self.points.select("user_id", *z_scores).toDF("user_id", *self.names)

    def map_position(self) -> list[Column]:
        """Project the centred ``vec`` onto the first two principal components, ``x`` and ``y``."""
        x, y = self.coordinates(principal_axes(self.moments.covariance(), 2))
        return [x.alias("x"), y.alias("y")]

    def outliers(self, count: int) -> DataFrame:
        """Return the ``count`` customers with the largest Mahalanobis distance from the mean."""
        distance = sqrt(
            sum(F.pow(axis, 2) for axis in self.coordinates(self.whitening))
        )
        scored_df = self.points.select("user_id", distance.alias("distance"))
        keyed_df = scored_df.withColumn("key", -round_for_comparison("distance"))
        ranked_df = top_n_with_rank(keyed_df, ["key", "user_id"], count, "outlier_rank")
        return ranked_df.select("outlier_rank", "user_id", "distance")

    def statistics(self) -> DataFrame:
        """Return one row per feature with its null count and statistics of its imputed values."""
        unpivoted_df = self.features.select(
            explode_rows(
                {"feature": name, "raw": col(name).cast("double"), "fill": fill}
                for name, fill in self.fills.items()
            )
        )
        value = coalesce("raw", "fill")
        stats_df = unpivoted_df.groupBy("feature").agg(
            count_if(col("raw").isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            std(value).alias("std_dev"),
            avg((value == 0).cast("int")).alias("zero_share"),
            bool_and((value == 0) | (value == 1)).alias("is_binary"),
        )
        names_df = arrays_to_dataframe(
            self.features.sparkSession, {"feature": self.names}, "feature string"
        )
        return names_df.join(stats_df, "feature", "left").fillna(0, "null_count")

    def matrix_table(self, matrix: np.ndarray, value_col: str) -> DataFrame:
        """Unpivot a feature-by-feature matrix to ``feature_a``, ``feature_b`` and ``value_col``."""
        arrays = {
            "feature_a": np.repeat(self.names, len(self.names)),
            "feature_b": np.tile(self.names, len(self.names)),
            value_col: pa.array(matrix.ravel(), from_pandas=True),
        }
        schema = f"feature_a string, feature_b string, {value_col} double"
        return arrays_to_dataframe(self.features.sparkSession, arrays, schema)

    def sample_fingerprints(self, sample_sizes: Sequence[int], seed: int) -> DataFrame:
        """Compute one fingerprint per sample size, imputing nulls with that sample's own means."""
        samples_df = materialize(nested_samples(self.features, sample_sizes, seed))
        means = struct(*map(fill_value, self.names)).alias("fills")
        fill_values_df = samples_df.groupBy("sample_size").agg(means)
        vec = array(*(coalesce(name, f"fills.{name}") for name in self.names))
        vectors_df = samples_df.join(fill_values_df, "sample_size").withColumns(
            {"vec": vec, "size": col("sample_size")}
        )
        moments_df = group_moments(
            vectors_df, ["sample_size"], "user_id", max(sample_sizes)
        )
        return (
            all_sizes(self.features.sparkSession, sample_sizes)
            .join(fingerprints(moments_df, ["sample_size"]), "sample_size", "left")
            .fillna({"customers": 0, "dimensions": len(self.names)})
        )

    def _centred(self, vec_col: str = "vec") -> list[str]:
        """Return SQL expressions that subtract the mean from each element of ``vec_col``.

        The fill values serve as the means, because mean imputation leaves the mean unchanged.
        """
        return [
            f"{vec_col}[{i}] - {sql_double_literal(mean)}"
            for i, mean in enumerate(self.fills.values())
        ]
