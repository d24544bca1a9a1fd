"""Streaming customer segmentation, using either a saved model or sequential k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from basketspace.functions.columns import explode_rows, total
from basketspace.functions.metrics import SetMetric
from basketspace.operators import segments
from basketspace.operators.feature_store import FeatureStore
from basketspace.operators.features import build_shop_facts
from basketspace.operators.medoids import Medoids
from basketspace.operators.profiles import fill_null_exprs
from basketspace.operators.purchases import purchase_cells, purchase_sets
from basketspace.operators.segments import SegmentModel
from basketspace.plans.context import JobContext
from basketspace.plans.segments import JACCARD_MODEL, publish_jaccard_model
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.tables import Shop
from basketspace.sources.versioned import VersionedTable
from basketspace.sources.workspace import materialize
from basketspace.streaming.runner import for_each_shop_batch

_MODEL_SNAPSHOT_TABLE = "assignment_model"
_SEGMENT_SCHEMA = "user_id bigint, items array<bigint>, cluster int, medoid_id bigint, distance double"
_MODEL_SCHEMA = (
    "cluster int, place int, feature string, members bigint, known bigint, sum double, "
    "fill double, centre double"
)


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally assign each customer to the nearest saved medoid by Jaccard distance.

    The model is the table that ``jaccard_segments`` publishes to the output directory. If it is
    missing, it is fitted once on the available lines. The stream keeps its own snapshot, so that
    all customers are assigned using the same medoids even if the model is refitted.
    """
    ctx = JobContext(spark, data_dir, settings)
    nearest_medoid = _get_model_snapshot(ctx).nearest()
    path = ctx.output.path("purchase_segments")
    table = VersionedTable(
        spark, path, _SEGMENT_SCHEMA, ["user_id"], bucket_by="user_id"
    )

    def assign_segments(shop: Shop, batch_id: int) -> None:
        batch_sets = materialize(purchase_sets(purchase_cells(shop)))
        existing_df = table.look_up(batch_sets, before=batch_id)
        previous_sets = existing_df.select("user_id", col("items").alias("earlier"))
        merged_items = sort_array(array_union("items", coalesce("earlier", "items")))
        merged_sets = batch_sets.join(previous_sets, "user_id", "left").withColumn(
            "items", merged_items
        )
        table.write(
            merged_sets.withColumn("to", nearest_medoid).select(
                "user_id", "items", "to.*"
            ),
            batch_id,
        )

    for_each_shop_batch(ctx, "purchase_segments", assign_segments)
    product_count = size("items").cast("bigint").alias("product_count")
    return table.read().select("user_id", product_count, "medoid_id", "distance")


def _get_model_snapshot(ctx: JobContext) -> Medoids:
    """Load or create the stream's model snapshot. A model with no medoids is treated as missing."""
    output = ctx.output

    def is_saved(name: str) -> bool:
        return output.has(name) and not output.read(name).isEmpty()

    if not is_saved(_MODEL_SNAPSHOT_TABLE):
        if not is_saved(JACCARD_MODEL):
            publish_jaccard_model(ctx)
        output.publish(_MODEL_SNAPSHOT_TABLE, output.read(JACCARD_MODEL))
    return Medoids.from_table(SetMetric("jaccard"), output.read(_MODEL_SNAPSHOT_TABLE))


def stream_segment_learning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update k-means centroids as profiles change, and return each segment's size and centroid.

    The model is saved after every batch, as a table that ``SegmentModel.from_table`` loads.
    """
    ctx = JobContext(spark, data_dir, settings)
    learner = _SequentialKMeans(ctx)
    feature_names = settings.features
    for_each_shop_batch(ctx, "segment_learning", learner.learn)
    centroid_exprs = (
        F.max(when(col("feature") == n, col("centre"))).alias(n) for n in feature_names
    )
    customer_count = F.max("members").alias("customers")
    return learner.models.read().groupBy("cluster").agg(customer_count, *centroid_exprs)


class _SequentialKMeans:
    """Sequential k-means (MacQueen 1967) in which a customer's new profile replaces the old one.

    An updated customer is removed from their segment and reassigned to the nearest one. Each
    centroid is therefore always the exact mean of its members' current profiles, and repeat
    customers are not double-counted. The model is refitted on every batch until there are enough
    distinct profiles for all segments.
    """

    def __init__(self, ctx: JobContext):
        self.run, self.names = ctx, ctx.settings.features
        self.profiles = FeatureStore(
            ctx.spark, ctx.output.path("segment_profiles"), self.names
        )
        schema = self.profiles.read().withColumn("cluster", lit(0)).schema
        path = ctx.output.path("segment_members")
        self.members = VersionedTable(
            ctx.spark, path, schema, ["user_id"], bucket_by="user_id"
        )
        self.models = VersionedTable(
            ctx.spark, ctx.output.path("segment_models"), _MODEL_SCHEMA
        )

    def learn(self, shop: Shop, batch_id: int) -> None:
        self.profiles.apply(build_shop_facts(shop), batch_id)
        changed_df = self.profiles.changed_by(batch_id)
        previous_df = self.members.read(before=batch_id)
        model_df = self.models.read(before=batch_id)
        model = SegmentModel.from_table(model_df)
        if len(model.centres) < self.run.settings.clusters:
            unchanged_df = previous_df.drop("cluster").join(
                changed_df, "user_id", "left_anti"
            )
            self.members.replace(
                self._fit(unchanged_df.unionByName(changed_df)), batch_id
            )
            sums = _segment_feature_sums(
                self.members.read(before=batch_id + 1), self.names, sign=1
            )
        else:
            assigned_df = changed_df.withColumn("cluster", model.assign()["cluster"])
            added_df = self.members.write(assigned_df, batch_id)
            retracted_df = self.members.look_up(changed_df, before=batch_id)
            sums = model_df.drop("fill", "centre").unionByName(
                _segment_feature_sums(added_df, self.names, sign=1)
            )
            sums = sums.unionByName(
                _segment_feature_sums(retracted_df, self.names, sign=-1)
            )
        self.models.replace(_build_model_from_sums(sums), batch_id)

    def _fit(self, features: DataFrame) -> DataFrame:
        space = self.run.profile_space(features)
        model = segments.kmeans(
            space, self.run.settings.clusters, self.run.settings.seed
        )
        membership = model.membership(fill_null_exprs(space.fills))
        return space.features.withColumn("cluster", membership["cluster"])


def _segment_feature_sums(
    members: DataFrame, feature_names: Sequence[str], sign: int
) -> DataFrame:
    """Return each member's signed contribution to its segment's per-feature counts and sums."""
    rows = (
        {"place": index, "feature": name, "value": col(name).cast("double")}
        for index, name in enumerate(feature_names)
    )
    return members.select("cluster", explode_rows(rows)).select(
        "cluster",
        "place",
        "feature",
        lit(sign).alias("members"),
        (col("value").isNotNull().cast("int") * sign).alias("known"),
        (col("value") * sign).alias("sum"),
    )


def _build_model_from_sums(sums: DataFrame) -> DataFrame:
    """Compute totals and centroids per segment and feature, imputing nulls with the global mean."""
    totals = (
        sums.groupBy("cluster", "place", "feature")
        .agg(*(total(name).alias(name) for name in ("members", "known", "sum")))
        .filter(col("members") > 0)
    )
    window = Window.partitionBy("feature")
    global_mean = try_divide(F.sum("sum").over(window), F.sum("known").over(window))
    imputed_sum = col("sum") + col("fill") * (col("members") - col("known"))
    totals_with_fill = totals.withColumn("fill", zeroifnull(global_mean))
    return totals_with_fill.withColumn("centre", imputed_sum / col("members"))
