"""A persisted feature table, updated incrementally without rereading earlier order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from basketspace.operators.features import (
    FACTS_SCHEMA,
    aggregate_customer_activity,
    compute_features,
    merge_activity,
)
from basketspace.sources.versioned import VersionedTable


class FeatureStore:
    """Stores customer features along with the activity rows they were computed from.

    Distinct counts cannot be updated from the counts alone. The stored activity records each
    customer's existing orders and products, so a batch can also add lines to an earlier order.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, feature_names: Sequence[str]
    ):
        self.names = feature_names
        activity = aggregate_customer_activity(
            spark.createDataFrame([], FACTS_SCHEMA), feature_names
        )
        activity = activity.withColumn("batch", lit(0))
        features = self._features_of(activity, batch=0)
        self._activity = VersionedTable(
            spark, f"{base_path}/activity", activity.schema, bucket_by="user_id"
        )
        self._features = VersionedTable(
            spark, f"{base_path}/features", features.schema, ["user_id"]
        )

    def apply(self, facts: DataFrame, batch: int, version: str = "") -> None:
        """Upsert features for the customers in this batch, leaving all others unchanged.

        Batch numbers must increase. Reapplying a batch with the same ``version`` is a no-op. A
        different version overwrites it, and the caller must then reprocess all later batches.
        """
        self.apply_activity(
            aggregate_customer_activity(facts, self.names), batch, version
        )

    def apply_activity(
        self, activity: DataFrame, batch: int, version: str = ""
    ) -> None:
        """Upsert a batch from pre-aggregated activity; see :meth:`apply`."""
        applied_marker = self._activity.mark(batch, f"APPLIED_{version}")
        if applied_marker.exists() and self._features.has_batch(batch):
            return
        activity = self._activity.write(activity.withColumn("batch", lit(batch)), batch)
        if not self._activity.is_empty(before=batch):
            previous_activity = self._activity.look_up(activity, before=batch)
            first_seen = F.min("batch").alias("batch")
            activity = merge_activity(
                previous_activity.unionByName(activity), self.names, first_seen
            )
        self._features.write(self._features_of(activity, batch), batch)
        applied_marker.touch()

    def read(self) -> DataFrame:
        """Return the current features of all customers."""
        return self._features.read().select("user_id", *self.names)

    def changed_by(self, batch: int) -> DataFrame:
        """Return the feature rows upserted by ``batch``."""
        return self._features.changes(batch).select("user_id", *self.names)

    def after(self, batch: int) -> DataFrame:
        """Return the snapshot as of ``batch``, with each row's ``change_kind`` in that batch."""
        change_kind = (
            when(col("last_batch") < batch, "unchanged")
            .when(col("first_batch") < batch, "updated")
            .otherwise("inserted")
        )
        snapshot = self._features.read(before=batch + 1)
        return snapshot.select("user_id", *self.names, change_kind.alias("change_kind"))

    def _features_of(self, activity: DataFrame, batch: int) -> DataFrame:
        features = compute_features(
            activity, self.names, F.min("batch").alias("first_batch")
        )
        return features.withColumn("last_batch", lit(batch))


def content_version(facts: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    row_count, digest = facts.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) as decimal(20)))"
    ).first()
    return f"{row_count}_{int(digest or 0) % 2**64:x}"
