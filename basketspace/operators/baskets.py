"""Basket lines: order lines joined to their order, product, department and aisle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, first, lit

from basketspace.functions.skew import prepare_for_skew_join
from basketspace.sources.tables import Shop

# Split labels for a customer's purchase history and latest order.
HISTORY_SPLIT = "prior"
LATEST_SPLIT = "train"

# Join key of each table joined to the order lines, in join order.
JOIN_KEYS = {
    "orders": "order_id",
    "products": "product_id",
    "departments": "department_id",
    "aisles": "aisle_id",
}
# Maximum number of catalog rows to broadcast when building weighted lines.
MAX_BROADCAST_CATALOG_ROWS = 200_000


def filter_orders_by_split(
    orders: DataFrame, labels: Sequence[str] = (HISTORY_SPLIT,)
) -> DataFrame:
    """Keep orders whose split label exactly matches one of ``labels`` and drop the label column."""
    return orders.filter(col("eval_set").isin(*labels)).drop("eval_set")


def get_order_customers(orders: DataFrame) -> DataFrame:
    """Return the non-null customer of each history order, deduplicated by order."""
    customer_orders = filter_orders_by_split(orders).filter(col("user_id").isNotNull())
    return prepare_for_skew_join(
        customer_orders.select("order_id", "user_id").dropDuplicates(["order_id"])
    )


def join_basket_tables(shop: Shop) -> DataFrame:
    """Join history order lines to all other tables, with one row per combination of matches.

    No cleaning is applied: lines with no matching product, department or aisle are kept with
    nulls, and duplicate keys fan out. The split filter runs before the only large join. There are
    no join hints; Spark broadcasts the catalog if it fits, and splits skewed keys otherwise.
    """
    return with_catalog(history_lines(shop), shop)


def history_lines(shop: Shop) -> DataFrame:
    """Inner-join the order lines to the history orders."""
    return _join_lookup(
        shop.order_lines, filter_orders_by_split(shop.orders), "order_id", "inner"
    )


def with_catalog(lines: DataFrame, shop: Shop) -> DataFrame:
    """Left-join ``lines`` to products, departments and aisles, preserving every line."""
    for name in ("products", "departments", "aisles"):
        lines = _join_lookup(lines, shop.table(name), JOIN_KEYS[name], "left")
    return lines


def weighted_lines(
    shop: Shop, *lookups: str, labels: Sequence[str] = (HISTORY_SPLIT,)
) -> DataFrame:
    """Return one row per order line, weighted by ``copies``, its row count in the joined table.

    Order or product rows that share a key are exact duplicates, so they are deduplicated and
    counted to avoid join fan-out. Only the given ``lookups`` (``departments``, ``aisles``) are
    joined. To keep the lines partitioned by order, a small catalog is broadcast unless the
    session disables broadcast joins.
    """
    orders = count_rows_per_key(
        filter_orders_by_split(shop.orders, labels), "order_id", "order_copies"
    )
    products = count_rows_per_key(shop.products, "product_id", "product_copies")
    broadcast_threshold = products.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    if (
        not broadcast_threshold.startswith("-")
        and shop.products.count() <= MAX_BROADCAST_CATALOG_ROWS
    ):
        products = broadcast(products)
    lines = _join_lookup(shop.order_lines, orders, "order_id", "inner")
    lines = _join_lookup(lines, products, "product_id", "left")
    for name in lookups:
        lines = _join_lookup(lines, shop.table(name), JOIN_KEYS[name], "left")
    copies = col("order_copies") * coalesce("product_copies", lit(1))
    return lines.withColumn("copies", copies).drop("order_copies", "product_copies")


def line_weight(lines: DataFrame) -> Column:
    """Return each row's weight: ``copies`` for weighted lines, or 1 for fully joined lines."""
    return col("copies") if "copies" in lines.columns else lit(1).cast("bigint")


def count_rows_per_key(table: DataFrame, key: str, count_column: str) -> DataFrame:
    """Deduplicate by ``key`` and store each key's original row count in ``count_column``."""
    first_values = (
        first(column).alias(column) for column in table.columns if column != key
    )
    return prepare_for_skew_join(
        table.groupBy(key).agg(*first_values, count("*").alias(count_column))
    )


def _join_lookup(lines: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    lookup_columns = [column for column in lookup.columns if column != key]
    conflicts = sorted(set(lookup_columns) & set(lines.columns))
    if conflicts:
        raise ValueError(
            f"both sides of the merge on {key} have the columns {', '.join(conflicts)}"
        )
    return lines.join(lookup, key, how).selectExpr(
        *(f"`{c}`" for c in [*lines.columns, *lookup_columns])
    )
