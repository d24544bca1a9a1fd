"""Per-customer behavioural features.

Features are built in two steps. *Activity* has one row per order, with its line counts and its
distinct products and departments; this aggregation reuses the partitioning of the orders join.
Every feature is a mergeable aggregate over activity, so the work stays distributed even if one
customer has a third of all lines. The batch, refresh and streaming jobs share these definitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    flatten,
    isnan,
    lit,
    percentile_approx,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from basketspace.functions.columns import explode_rows, contains_word
from basketspace.operators.baskets import HISTORY_SPLIT, line_weight, weighted_lines
from basketspace.sources.tables import Shop
from basketspace.sources.workspace import materialize

# Keywords that identify organic products and flagged departments.
ORGANIC = "organic"
FLAGGED_DEPARTMENTS = ("produce", "dairy", "snack", "frozen")

FACTS_SCHEMA = (
    "user_id bigint, order_id bigint, product_id bigint, department string, lines bigint, "
    "reorder_sum bigint, reorder_lines bigint, organic_lines bigint, department_bits int, "
    "gap double"
)

_FEATURE_EXPRESSIONS = {
    "total_orders": "count(order_id)",
    "avg_basket_size": "sum(lines) / count(order_id)",
    "reorder_rate": "sum(reorder_sum) / nullif(sum(reorder_lines), 0)",
    "avg_days_between_orders": "avg(gap)",
    "organic_ratio": "sum(organic_lines) / sum(lines)",
    **{
        f"{keyword}_flag": f"int(getbit(bit_or(department_bits), {bit}))"
        for bit, keyword in enumerate(FLAGGED_DEPARTMENTS)
    },
    "unique_products_count": "bigint(size(collect_set(product_id)))",
    "category_spread": "bigint(size(collect_set(department)))",
}
# Aggregate function for each activity measure.
_MEASURE_AGGREGATORS = {
    "lines": F.sum,
    "reorder_sum": F.sum,
    "reorder_lines": F.sum,
    "organic_lines": F.sum,
    "department_bits": bit_or,
    "gap": F.min,
}
# Approximate percentiles have a relative rank error of 1 in 10,000.
QUANTILE_ACCURACY = 10_000


def build_shop_facts(
    shop: Shop, labels: Sequence[str] = (HISTORY_SPLIT,), *extra_columns: str
) -> DataFrame:
    """Build one fact row per order line with a known customer, including ``extra_columns``.

    Keyword matching on names runs once per catalog row.
    """
    return _filter_known_customers(
        _select_facts(_enrich_lines(shop, labels), *extra_columns)
    )


def build_basket_facts(lines: DataFrame) -> DataFrame:
    """Build the same facts as :func:`build_shop_facts` from already joined basket lines."""
    flags = {"organic": _is_organic(), "department_bits": _department_bits()}
    return _filter_known_customers(_select_facts(lines.withColumns(flags)))


def aggregate_customer_activity(
    facts: DataFrame, feature_names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate facts by customer and order, collecting distinct-count columns into arrays."""
    distinct_values = (
        sort_array(collect_set(c)).alias(c) for c in _counted_columns(feature_names)
    )
    return facts.groupBy("user_id", "order_id").agg(
        *_measure_aggregates(), *distinct_values, *extra_aggs
    )


def aggregate_activity_by_split(
    shop: Shop, feature_names: Sequence[str], labels: Sequence[str]
) -> list[DataFrame]:
    """Return materialized activity for each split in ``labels``, scanning the lines once."""
    split_index = array_position(lit(list(labels)), col("eval_set")) - 1
    facts = build_shop_facts(
        shop.replace(orders=shop.orders.withColumn("part", split_index)), labels, "part"
    )
    activity = materialize(
        aggregate_customer_activity(facts, feature_names, F.min("part").alias("part"))
    )
    return [activity.filter(col("part") == i).drop("part") for i in range(len(labels))]


def aggregate_full_activity(shop: Shop, *extra_aggs: Column) -> DataFrame:
    """Aggregate activity for all features, including orders without a customer.

    ``extra_aggs`` may reference the fact columns and the ``reordered`` flag.
    """
    facts = _select_facts(_enrich_lines(shop, (HISTORY_SPLIT,)), "reordered")
    return aggregate_customer_activity(facts, list(_FEATURE_EXPRESSIONS), *extra_aggs)


def select_feature_activity(
    full_activity: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Select the rows and columns of :func:`aggregate_full_activity` that the features need."""
    return _filter_known_customers(full_activity).select(
        "user_id", "order_id", *_MEASURE_AGGREGATORS, *_counted_columns(feature_names)
    )


def merge_activity(
    activity: DataFrame, feature_names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge activity across batches into one row per customer and order, adding ``extra_aggs``."""
    array_columns = _counted_columns(feature_names)
    distinct_values = (
        array_distinct(flatten(collect_list(c))).alias(c) for c in array_columns
    )
    return activity.groupBy("user_id", "order_id").agg(
        *_measure_aggregates(), *distinct_values, *extra_aggs
    )


def compute_features(
    activity: DataFrame, feature_names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per customer with ``feature_names`` in order, followed by ``extra_aggs``.

    Exploding the arrays duplicates order rows, so ``extra_aggs`` must be duplicate-insensitive.
    """
    is_order_row = col("order_id").isNotNull()
    if array_columns := _counted_columns(feature_names):
        other_columns = [
            column for column in activity.columns if column not in array_columns
        ]
        exploded = posexplode_outer(arrays_zip(*array_columns)).alias("place", "values")
        activity = activity.select(*other_columns, exploded).select(
            *other_columns, "place", "values.*"
        )
        is_order_row &= zeroifnull("place") == 0
    masked_activity = activity.withColumns(
        {c: when(is_order_row, col(c)) for c in ("order_id", *_MEASURE_AGGREGATORS)}
    )
    feature_aggs = (
        expr(_FEATURE_EXPRESSIONS[name]).alias(name) for name in feature_names
    )
    return masked_activity.groupBy("user_id").agg(*feature_aggs, *extra_aggs)


def customer_features(
    shop: Shop, feature_names: Sequence[str], labels: Sequence[str] = (HISTORY_SPLIT,)
) -> DataFrame:
    """Compute features for every customer with order lines in the splits given by ``labels``."""
    return compute_features(
        aggregate_customer_activity(build_shop_facts(shop, labels), feature_names),
        feature_names,
    )


def compute_features_with_items(shop: Shop, feature_names: Sequence[str]) -> DataFrame:
    """Compute :func:`customer_features` plus ``items``, the customer's sorted product ids."""
    required_features = list(dict.fromkeys([*feature_names, "unique_products_count"]))
    items = sort_array(collect_set("product_id")).alias("items")
    features = compute_features(
        aggregate_customer_activity(build_shop_facts(shop), required_features),
        required_features,
        items,
    )
    return features.select("user_id", *feature_names, "items")


def compute_basket_features(
    lines: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute customer features from joined basket lines, using each order's minimum gap."""
    return compute_features(
        aggregate_customer_activity(build_basket_facts(lines), feature_names),
        feature_names,
    )


def category_spread(lines: DataFrame) -> DataFrame:
    """Count the distinct department names that each customer bought from."""
    customer_lines = lines.filter(col("user_id").isNotNull())
    return customer_lines.groupBy("user_id").agg(
        count_distinct("department").alias("category_spread")
    )


def favourite_departments(lines: DataFrame) -> DataFrame:
    """Return each customer's top ``department`` by line count, breaking ties by ascending name."""
    return (
        lines.dropna(subset=["user_id", "department"])
        .groupBy("user_id", "department")
        .agg((-F.sum(line_weight(lines))).alias("fewest"))
        .groupBy("user_id")
        .agg(F.min(struct("fewest", "department"))["department"].alias("department"))
    )


def estimate_quantiles(features: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate feature percentiles with mergeable sketches; each result is an observed value."""
    feature_names = [name for name in features.columns if name != "user_id"]
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = features.agg(
        *(
            percentile_approx(
                col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(name)
            for name in feature_names
        )
    )
    return quantiles.select(
        explode_rows({"feature": n, "values": col(n)} for n in feature_names)
    ).select(
        "feature",
        explode_rows(
            {"percent": percentile, "feature_value": col("values")[i]}
            for i, percentile in enumerate(percentiles)
        ),
    )


def _is_organic() -> Column:
    return contains_word("product_name", ORGANIC)


def _department_bits() -> Column:
    return sum(
        contains_word("department", keyword).cast("int") * (1 << bit)
        for bit, keyword in enumerate(FLAGGED_DEPARTMENTS)
    )


def _enrich_lines(shop: Shop, labels: Sequence[str]) -> DataFrame:
    enriched_shop = shop.replace(
        products=shop.products.withColumn("organic", _is_organic()),
        departments=shop.departments.withColumn("department_bits", _department_bits()),
    )
    return weighted_lines(enriched_shop, "departments", labels=labels)


def _filter_known_customers(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull())


def _select_facts(lines: DataFrame, *extra_columns: str) -> DataFrame:
    weight = line_weight(lines)
    gap_days = col("days_since_prior_order")
    return lines.select(
        "user_id",
        "order_id",
        "product_id",
        "department",
        weight.alias("lines"),
        (weight * col("reordered")).alias("reorder_sum"),
        when(col("reordered").isNotNull(), weight).alias("reorder_lines"),
        when(col("organic"), weight).otherwise(0).alias("organic_lines"),
        coalesce("department_bits", lit(0)).alias("department_bits"),
        when(~isnan(gap_days), gap_days).alias("gap"),
        *extra_columns,
    )


def _counted_columns(feature_names: Sequence[str]) -> list[str]:
    column_by_feature = {
        "unique_products_count": "product_id",
        "category_spread": "department",
    }
    return [
        column for name, column in column_by_feature.items() if name in feature_names
    ]


def _measure_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _MEASURE_AGGREGATORS.items()
    ]
