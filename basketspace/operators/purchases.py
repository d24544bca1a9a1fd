"""The purchase space, which represents each customer as the set of products they have bought.

The customer-by-product matrix is never densified. Each set is a sorted array of product ids, so
its length is bounded by the catalogue size, regardless of the customer's number of order lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import combinations_with_replacement, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from basketspace.functions.batches import SetBatch
from basketspace.functions.columns import round_for_comparison
from basketspace.functions.metrics import Metric, SetMahalanobis, SetMetric
from basketspace.operators.baskets import get_order_customers
from basketspace.operators.ranking import top_per_group
from basketspace.operators.tasks import fold_batches
from basketspace.sources.tables import Shop
from basketspace.sources.workspace import materialize

# Products per side of a co-purchase count block, and the number of batches a task sums at a time.
PRODUCT_BLOCK = 1024
BATCHES_PER_SUM = 32


def purchased_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the historical order lines with a non-null product and customer."""
    return order_lines.filter(col("product_id").isNotNull()).join(
        get_order_customers(orders), "order_id"
    )


def purchase_cells(shop: Shop) -> DataFrame:
    """Return the non-zero matrix cells as distinct ``(user_id, product_id)`` pairs."""
    return purchase_cells_from_lines(purchased_lines(shop.order_lines, shop.orders))


def purchase_cells_from_lines(lines: DataFrame) -> DataFrame:
    """Return distinct, non-null ``(user_id, product_id)`` pairs from pre-joined basket lines."""
    return lines.select("user_id", "product_id").dropna().distinct()


def purchase_sets(cells: DataFrame) -> DataFrame:
    """Collect the distinct product ids of each ``user_id`` into a sorted ``items`` array."""
    # collect_set lets Spark optimize away the shuffle for an upstream distinct().
    return cells.groupBy("user_id").agg(
        sort_array(collect_set("product_id")).alias("items")
    )


class PurchaseSpace:
    """A materialized table of purchase sets with lazily computed statistics.

    A product is *common* if at least ``common_percent`` percent of customers have bought it.
    """

    name = "purchase"

    def __init__(self, sets: DataFrame, ridge: float, common_percent: float):
        self.points = sets
        self.ridge = ridge
        self.common_percent = common_percent

    @cached_property
    def size(self) -> int:
        return self.points.count()

    @property
    def cells(self) -> DataFrame:
        return self.points.select("user_id", explode("items").alias("product_id"))

    @cached_property
    def buyers(self) -> DataFrame:
        """The number of ``buyers`` of each product."""
        return materialize(
            self.cells.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )

    @cached_property
    def common_products(self) -> np.ndarray:
        """The ids of the common products, in ascending order.

        The length is bounded by the mean set size divided by the minimum support
        (``common_percent / 100``), so it does not grow with the number of customers.
        """
        return np.sort(self._common.toArrow()["product_id"].to_numpy())

    @property
    def _common(self) -> DataFrame:
        return self.buyers.filter(
            col("buyers") * 100 >= self.size * self.common_percent
        )

    def metric(self, name: str) -> Metric:
        return self.mahalanobis if name == SetMahalanobis.name else SetMetric(name)

    @cached_property
    def mahalanobis(self) -> SetMahalanobis:
        """The Mahalanobis distance over the purchase indicators of the common products.

        The covariance is represented by a triangular QR factor merged across tasks (TSQR, Demmel
        et al. 2012), with no more rows than there are customers or common products. Customers
        differ only within its span, so distances are exact even if products outnumber customers.
        """
        products = self.common_products
        if not len(products) or self.size < 2:
            return SetMahalanobis(products, np.zeros((len(products), 1)))

        def factorize(batch: pa.RecordBatch) -> np.ndarray:
            # The leading intercept column mean-centres the remaining columns.
            indicators = SetBatch.from_arrow(batch["items"]).flags(products)
            return np.linalg.qr(
                np.column_stack([np.ones(len(indicators)), indicators]), mode="r"
            )

        r_factor = fold_batches(
            self.points, factorize, lambda *pair: np.linalg.qr(np.vstack(pair), "r")
        )
        _, singular_values, components = np.linalg.svd(
            r_factor[1:, 1:], full_matrices=False
        )
        variances = singular_values**2 / (self.size - 1)
        if not self.ridge and np.sum(variances > 1e-12) < len(products):
            raise ValueError(
                "the covariance matrix is singular; turn regularisation on"
            )
        return SetMahalanobis(products, components.T / np.sqrt(variances + self.ridge))

    def product_correlation(self) -> DataFrame:
        """Return the co-purchase count and Pearson correlation for each pair of common products."""
        pairs = (
            self._joint_buyers()
            .join(self.buyers.toDF("product_a", "a"), "product_a")
            .join(self.buyers.toDF("product_b", "b"), "product_b")
        )
        n = float(self.size)
        a = col("a").cast("double")
        b = col("b").cast("double")
        denom = sqrt(a * (n - a) * b * (n - b))
        correlation = try_divide(n * col("both_buyers") - a * b, denom).alias(
            "correlation"
        )
        return pairs.select("product_a", "product_b", "both_buyers", correlation)

    def fingerprint(self) -> DataFrame:
        """Return summary statistics over all products; correlation covers only common products."""
        n, buyers = float(self.size), col("buyers")
        variance = when(buyers < n, buyers * (n - buyers))
        max_correlation = (
            self.product_correlation().agg(F.max(F.abs("correlation"))).scalar()
        )
        return self.buyers.agg(
            lit(self.size).cast("bigint").alias("customers"),
            F.count("*").alias("dimensions"),
            (1 - try_divide(F.sum(buyers), n * F.count("*"))).alias("sparsity"),
            sqrt(F.max(variance) / F.min(variance)).alias("scale_variance"),
            when(F.count("*") > 0, 1.0).alias("binary_ratio"),
        ).withColumn("max_correlation", max_correlation)

    def distinctive_products(self, segmented: DataFrame, count: int) -> DataFrame:
        """Return each cluster's top ``count`` products by in-cluster minus overall buyer share.

        ``segmented`` is a materialized table of every customer's ``items`` and ``cluster``.
        """
        cluster_sizes = segmented.groupBy("cluster").agg(F.count("*").alias("members"))
        share_diff = col("buyers") / col("members") - col("all_buyers") / self.size
        scored = (
            segmented.select("cluster", explode("items").alias("product_id"))
            .groupBy("cluster", "product_id")
            .agg(F.count("*").alias("buyers"))
            .join(self.buyers.withColumnRenamed("buyers", "all_buyers"), "product_id")
            .join(cluster_sizes, "cluster")
            .select("cluster", "product_id", "buyers", share_diff.alias("share_gap"))
        )
        order_by = [round_for_comparison("share_gap").desc(), "product_id"]
        return top_per_group(scored, ["cluster"], order_by, count, "product_rank")

    def _joint_buyers(self) -> DataFrame:
        """Count ``both_buyers`` for each pair of common products with ``product_a < product_b``.

        Each task aggregates many customer batches by matrix multiplication and emits only non-zero
        counts, which avoids exploding each customer's products into pairs. Zero-count rows are
        added once afterwards.
        """
        products = self.common_products
        blocks = [
            products[i : i + PRODUCT_BLOCK]
            for i in range(0, len(products), PRODUCT_BLOCK)
        ]

        def count_copurchases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            set_batches = (SetBatch.from_arrow(batch["items"]) for batch in batches)
            while chunk := list(islice(set_batches, BATCHES_PER_SUM)):
                for left, right in combinations_with_replacement(blocks, 2):
                    counts = sum(
                        (s.flags(left).T @ s.flags(right)).astype(np.int64)
                        for s in chunk
                    )
                    a, b = np.nonzero(counts * (left[:, None] < right))
                    pairs = {"product_a": left[a], "product_b": right[b]}
                    yield pa.record_batch(pairs | {"both": counts[a, b]})

        schema = "product_a bigint, product_b bigint, both bigint"
        partial_counts = self.points.select("items").mapInArrow(
            count_copurchases, schema
        )
        other_id = explode(self._common.agg(collect_list("product_id")).scalar()).alias(
            "other"
        )
        zeros = self._common.select("product_id", other_id, lit(0)).filter(
            "product_id < other"
        )
        pairs = partial_counts.union(zeros).groupBy("product_a", "product_b")
        return pairs.agg(F.sum("both").alias("both_buyers"))
