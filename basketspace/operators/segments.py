"""Clustering for the profile and purchase spaces, and a persistable segment model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from basketspace.functions.geometry import KMeansObjective, KMediansObjective
from basketspace.functions.metrics import Mahalanobis
from basketspace.operators.kmeans import Segments, fit_segments
from basketspace.operators.medoids import Medoids, fit_medoids
from basketspace.operators.profiles import ProfileSpace, fill_null_exprs
from basketspace.operators.purchases import PurchaseSpace
from basketspace.operators.tasks import arrays_to_dataframe

Space = ProfileSpace | PurchaseSpace


def kmeans_runs(
    space: ProfileSpace,
    runs: Sequence[tuple[int, int]],
    transform: np.ndarray | None = None,
) -> list[Segments]:
    """Fit k-means for each ``(cluster count, seed)``, after an optional linear ``transform``."""
    origin = np.array(list(space.fills.values()))
    objective = KMeansObjective(
        None if transform is None else Mahalanobis(origin, transform)
    )
    return fit_segments(space.points, objective, runs)


def kmeans(
    space: ProfileSpace, count: int, seed: int, transform: np.ndarray | None = None
) -> Segments:
    """Fit a single k-means model to the profiles."""
    return kmeans_runs(space, [(count, seed)], transform)[0]


def kmedians(space: ProfileSpace, count: int, seed: int) -> Segments:
    """Fit k-medians to the profiles using Manhattan distance."""
    return fit_segments(space.points, KMediansObjective(), [(count, seed)])[0]


def kmedoids(space: Space, metrics: Sequence[str], count: int) -> dict[str, Medoids]:
    """Fit k-medoids to either space for each of the named metrics."""
    return dict(
        zip(metrics, fit_medoids(space.points, list(map(space.metric, metrics)), count))
    )


def cluster_by_metric(
    space: ProfileSpace, metric: str, count: int, seed: int
) -> Column:
    """Return each profile's cluster, using the clustering algorithm suited to ``metric``."""
    if metric == "mahalanobis":
        return kmeans(space, count, seed, space.whitening).membership()["cluster"]
    if metric == "manhattan":
        return kmedians(space, count, seed).membership()["cluster"]
    return kmedoids(space, [metric], count)[metric].nearest()["cluster"]


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """The features, null fill values and centroids needed to assign customers to segments."""

    fills: Mapping[str, float]
    centres: np.ndarray

    def assign(self) -> Column:
        """Return a struct of ``cluster`` and ``distance`` for rows with the model's features."""
        return Segments(KMeansObjective(), self.centres).nearest(
            fill_null_exprs(self.fills)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per cluster and feature."""
        clusters, feature_indices = np.indices(
            (len(self.centres), len(self.fills))
        ).reshape(2, -1)
        arrays = {
            "cluster": clusters,
            "place": feature_indices,
            "feature": np.array(list(self.fills))[feature_indices],
            "fill": np.array(list(self.fills.values()))[feature_indices],
            "centre": self.centres.ravel(),
        }
        schema = "cluster int, place int, feature string, fill double, centre double"
        return arrays_to_dataframe(spark, arrays, schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> SegmentModel:
        """Load a model from a DataFrame with the schema produced by :meth:`to_table`."""
        rows = sorted(df.collect(), key=lambda row: (row.cluster, row.place))
        fills = {row.feature: row.fill for row in rows}
        return cls(
            fills, np.array([row.centre for row in rows]).reshape(-1, len(fills) or 1)
        )
