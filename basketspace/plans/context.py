"""Shared job context: input tables, settings and output location."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from basketspace.operators.baskets import weighted_lines
from basketspace.operators.features import (
    compute_basket_features,
    customer_features,
    compute_features_with_items,
)
from basketspace.operators.profiles import ProfileSpace
from basketspace.operators.purchases import (
    PurchaseSpace,
    purchase_cells_from_lines,
    purchase_cells,
    purchase_sets,
)
from basketspace.operators.tasks import materialize_partitioned
from basketspace.session import tune_partitioning, enable_skew_join_optimization
from basketspace.settings import Settings
from basketspace.sources.filesystem import HadoopPath
from basketspace.sources.tables import Shop, read_stream, read_table, table_path
from basketspace.sources.workspace import Output


class JobContext:
    """Context for a single job run. Inputs and vector spaces are built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        enable_skew_join_optimization(spark)
        tune_partitioning(
            spark, HadoopPath(spark, table_path(data_dir, "order_lines")).size()
        )
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.shop = Shop.from_parquet(spark, data_dir)
        self.output = Output(spark, settings.output_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str, **extra_columns: str) -> DataFrame:
        files_per_batch = self.settings.files_per_batch
        return read_stream(
            self.spark, self.data_dir, name, files_per_batch, **extra_columns
        )

    @property
    def lines(self) -> DataFrame:
        """The published basket lines if configured, otherwise the shop's weighted lines."""
        if self.settings.basket_lines:
            return self.spark.read.parquet(self.settings.basket_lines)
        return weighted_lines(self.shop, "departments")

    @property
    def features(self) -> DataFrame:
        if self.settings.basket_lines:
            return compute_basket_features(self.lines, self.settings.features)
        return customer_features(self.shop, self.settings.features)

    @property
    def cells(self) -> DataFrame:
        return (
            purchase_cells_from_lines(self.lines)
            if self.settings.basket_lines
            else purchase_cells(self.shop)
        )

    @cached_property
    def profiles(self) -> ProfileSpace:
        """The profile space of all customers."""
        return self.profile_space(self.features)

    @cached_property
    def purchases(self) -> PurchaseSpace:
        """The purchase space of all customers."""
        return self.purchase_space(self.cells)

    @cached_property
    def both_spaces(self) -> tuple[ProfileSpace, PurchaseSpace]:
        """The profile and purchase spaces. Shop lines are joined and aggregated once for both."""
        settings = self.settings
        if settings.basket_lines:
            return self.profiles, self.purchases
        customers = materialize_partitioned(
            compute_features_with_items(self.shop, settings.features), "user_id"
        )
        item_sets = customers.filter(size("items") > 0).select("user_id", "items")
        purchases = PurchaseSpace(
            item_sets, settings.ridge, settings.common_product_percent
        )
        return ProfileSpace(customers.drop("items"), settings.ridge), purchases

    def profile_space(self, features: DataFrame) -> ProfileSpace:
        """Materialize a feature table for repeated scans and return its profile space."""
        return ProfileSpace(
            materialize_partitioned(features, "user_id"), self.settings.ridge
        )

    def purchase_space(self, cells: DataFrame) -> PurchaseSpace:
        """Build a purchase space from distinct customer-product pairs, materialized for reuse."""
        item_sets = materialize_partitioned(purchase_sets(cells), "user_id")
        return PurchaseSpace(
            item_sets, self.settings.ridge, self.settings.common_product_percent
        )

    @property
    def set_metrics(self) -> list[str]:
        """The configured metrics that are defined over all products of the purchase space."""
        return [name for name in self.settings.metrics if name != "mahalanobis"]
