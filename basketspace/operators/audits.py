"""Join audits: track row fan-out, unmatched keys and rows dropped by filters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from basketspace.functions.columns import explode_rows, total
from basketspace.operators.baskets import HISTORY_SPLIT, JOIN_KEYS
from basketspace.sources.tables import SHOP_TABLES, Shop

_JOIN_STEPS = tuple(JOIN_KEYS)


def stage_shapes(shop: Shop) -> DataFrame:
    """Return the row and column counts of each input table and join stage."""
    inputs = {name: shop.table(name) for name in SHOP_TABLES} | {
        "order_lines": shop.order_lines
    }
    input_shapes = [
        table.select(
            lit(name).alias("stage"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in inputs.items()
    ]

    def count_columns(table_names: Sequence[str]) -> int:
        return len(shop.order_lines.columns) + sum(
            len(inputs[t].columns) - 1 for t in table_names
        )

    stages = {
        "with_orders": (
            total(_row_count_after_joins(_JOIN_STEPS[:1])),
            count_columns(_JOIN_STEPS[:1]),
        ),
        "with_products": (
            total(_row_count_after_joins(_JOIN_STEPS[:2])),
            count_columns(_JOIN_STEPS[:2]),
        ),
        "with_lookups": (
            total(_row_count_after_joins(_JOIN_STEPS)),
            count_columns(_JOIN_STEPS),
        ),
        "prior_only": (
            total(_row_count_after_joins(_JOIN_STEPS), col("in_history")),
            count_columns(_JOIN_STEPS) - 1,
        ),
    }
    counts = _with_match_counts(shop, _JOIN_STEPS).agg(
        *(row_count.alias(name) for name, (row_count, _) in stages.items())
    )
    join_shapes = counts.select(
        explode_rows(
            {"stage": name, "row_count": col(name), "column_count": column_count}
            for name, (_, column_count) in stages.items()
        )
    )
    return reduce(DataFrame.unionByName, [*input_shapes, join_shapes])


def filter_audit(shop: Shop) -> DataFrame:
    """Count joined rows before and after the history filter, and dropped rows by reason."""
    table_names = _JOIN_STEPS[:2]
    row_count = _row_count_after_joins(table_names)
    in_history = col("in_history")
    return _with_match_counts(shop, table_names).agg(
        total(row_count).alias("rows_before"),
        total(row_count, in_history).alias("rows_after"),
        (total(row_count) - total(row_count, in_history)).alias("rows_dropped"),
        total(row_count, in_history.isNull()).alias("dropped_no_order"),
        total(row_count, ~in_history).alias("dropped_other_label"),
    )


def audit_join_keys(shop: Shop) -> DataFrame:
    """Count input rows, null keys, orphan keys and rows added by duplicate keys for each join."""
    orphan_keys, partial_aggs, join_stats = [], [], []
    for step, (table_name, key) in enumerate(JOIN_KEYS.items()):
        rows_in = _row_count_after_joins(_JOIN_STEPS[:step])
        orphan_key = col(f"{table_name}_orphan")
        is_unmatched = col(f"{table_name}_copies").isNull()
        orphan_keys.append(when(is_unmatched, col(key)).alias(f"{table_name}_orphan"))
        partial_aggs += [
            total(rows_in).alias(f"{table_name}_in"),
            total(rows_in, col(key).isNull()).alias(f"{table_name}_null"),
            total(_row_count_after_joins(_JOIN_STEPS[: step + 1]) - rows_in).alias(
                f"{table_name}_added"
            ),
        ]
        join_stats.append(
            struct(
                lit(table_name).alias("merge_name"),
                total(f"{table_name}_in").alias("rows_in"),
                total(f"{table_name}_null").alias("null_keys"),
                total(f"{table_name}_in", orphan_key.isNotNull()).alias("orphans"),
                count_distinct(orphan_key).alias("orphan_keys"),
                total(f"{table_name}_added").alias("rows_added"),
            )
        )
    # Pre-aggregate so that all fully matched lines collapse to one row before the distinct counts.
    by_orphan_keys = (
        _with_match_counts(shop, _JOIN_STEPS).groupBy(*orphan_keys).agg(*partial_aggs)
    )
    return by_orphan_keys.agg(array(*join_stats).alias("merges")).select(
        inline("merges")
    )


def _with_match_counts(shop: Shop, table_names: Sequence[str]) -> DataFrame:
    """Add ``<table>_copies`` to each order line: the number of matching rows, or null if none.

    Each table is pre-aggregated by the columns that later steps need, so duplicate keys are
    counted instead of causing join fan-out.
    """
    downstream_columns = {
        "orders": [col("eval_set").eqNullSafe(HISTORY_SPLIT).alias("in_history")],
        "products": ["department_id", "aisle_id"],
    }
    lines = shop.order_lines
    for table_name in table_names:
        key = JOIN_KEYS[table_name]
        grouped = shop.table(table_name).groupBy(
            key, *downstream_columns.get(table_name, [])
        )
        lines = lines.join(
            grouped.agg(count("*").alias(f"{table_name}_copies")), key, "left"
        )
    return lines


def _row_count_after_joins(table_names: Sequence[str]) -> Column:
    """Return the number of rows an order line fans out to after joining these tables."""
    factors = (coalesce(f"{table_name}_copies", lit(1)) for table_name in table_names)
    return math.prod(factors, start=lit(1).cast("bigint"))
