"""Seeded sampling of complete customer histories, with representativeness checks.

Customers are ranked by a hash of the seed and their id. Each sample is therefore uniform, exact
in size, independent of partitioning, and a subset of every larger sample with the same seed.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract,
    sort_array,
    std,
    struct,
    try_divide,
    when,
)

from basketspace.functions.columns import explode_rows, total
from basketspace.functions.keys import sampling_key
from basketspace.operators.baskets import line_weight, get_order_customers
from basketspace.operators.health import DataQualityWarning
from basketspace.operators.profiling import line_sums, reorder_rate
from basketspace.operators.ranking import top_n_with_rank, with_running_total
from basketspace.sources.tables import Shop
from basketspace.sources.workspace import materialize

# Top-k results are merged in a single task, so larger samples use a distributed ranking instead.
MAX_TOP_K = 200_000


def history_customers(shop: Shop) -> DataFrame:
    """Materialize the ids of customers with at least one historical order line."""
    non_empty_orders = shop.order_lines.select("order_id").distinct()
    order_customers = get_order_customers(shop.orders).join(
        non_empty_orders, "order_id"
    )
    return materialize(order_customers.select("user_id").distinct())


def draw(customers: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the first ``size`` customers in sampling key order, with their ``draw_rank``.

    ``customers`` must be materialized and unique on ``user_id``. Only ids are ranked; any other
    columns are joined back afterwards.
    """
    candidates = select_sample_candidates(customers, size, seed)
    if size > MAX_TOP_K:
        sample = with_draw_rank(candidates, seed).filter(col("draw_rank") <= size)
        sample = sample.withColumn("draw_rank", col("draw_rank").cast("int"))
    else:
        keyed = candidates.withColumn("key", sampling_key(seed))
        sample = top_n_with_rank(keyed, ["key", "user_id"], size, "draw_rank").drop(
            "key"
        )
    return (
        sample
        if customers.columns == ["user_id"]
        else customers.join(sample, "user_id")
    )


def select_sample_candidates(customers: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the first ``size`` customer ids in sampling key order, plus less than 1% extra.

    The cutoff comes from a histogram of key prefixes (leading zeros plus three digits), which has
    the same relative resolution at any sampling fraction and a bounded number of bins.
    """
    ids = customers.select("user_id").dropna()
    prefix = regexp_extract(sampling_key(seed), "^0*...", 0)
    bins = ids.groupBy(prefix.alias("prefix")).count().toArrow().sort_by("prefix")
    last_bin = np.searchsorted(np.cumsum(bins["count"]), size)
    return (
        ids.filter(prefix <= bins["prefix"][last_bin].as_py())
        if last_bin < len(bins)
        else ids
    )


def with_draw_rank(customers: DataFrame, seed: int) -> DataFrame:
    """Add ``draw_rank`` to distinct customers with a distributed ranking that suits any size."""
    keyed = customers.withColumn("_key", sampling_key(seed))
    ranked = with_running_total(keyed, [], ["_key", "user_id"], lit(1))
    return ranked.select(*customers.columns, (col("before") + 1).alias("draw_rank"))


def sampled_shop(shop: Shop, sample: DataFrame) -> Shop:
    """Return the shop with its orders filtered to the customers in ``sample``.

    The orders are materialized so that Spark knows their size and can broadcast them when joining
    to order lines, avoiding a shuffle.
    """
    return shop.replace(
        orders=materialize(shop.orders.join(sample, "user_id", "left_semi"))
    )


def nested_samples(customers: DataFrame, sizes: Sequence[int], seed: int) -> DataFrame:
    """Return one row per customer and ``sample_size`` that includes them, sampling only once."""
    return (
        draw(customers, max(sizes), seed)
        .withColumn("sample_size", explode(lit(list(sizes))))
        .filter(col("draw_rank") <= col("sample_size"))
        .drop("draw_rank")
    )


def all_sizes(spark: SparkSession, sizes: Sequence[int]) -> DataFrame:
    """Return one row per ``sample_size``, so that reports also include empty samples."""
    return spark.range(1, numPartitions=1).select(
        explode_rows({"sample_size": n} for n in sizes)
    )


def sample_retention(lines: DataFrame, sizes: Sequence[int], seed: int) -> DataFrame:
    """Count the customers and order lines retained at each sample size."""
    customers = materialize(
        lines.groupBy("user_id").agg(F.sum(line_weight(lines)).alias("lines"))
    )
    samples = all_sizes(lines.sparkSession, sizes).join(
        nested_samples(customers, sizes, seed), "sample_size", "left"
    )
    return (
        samples.groupBy("sample_size")
        .agg(
            count("user_id").alias("customers_kept"), total("lines").alias("rows_kept")
        )
        .withColumn("rows_total", customers.agg(total("lines")).scalar())
        .withColumn("percent_kept", try_divide(100.0 * col("rows_kept"), "rows_total"))
    )


def representativeness(
    lines: DataFrame, sizes: Sequence[int], seeds: Sequence[int], rate_tolerance: float
) -> DataFrame:
    """Compare reorder rate and department coverage with the full dataset for each size and seed.

    Lines are aggregated to one row per customer once, and every sample reuses that result.
    """
    customers = customer_totals(lines)
    spark = lines.sparkSession
    samples = reduce(
        DataFrame.unionByName,
        (
            all_sizes(spark, sizes)
            .join(nested_samples(customers, sizes, seed), "sample_size", "left")
            .withColumn("seed", lit(seed))
            for seed in seeds
        ),
    )
    sample_stats = samples.groupBy("sample_size", "seed").agg(
        reorder_rate().alias("reorder_rate"),
        avg("orders").alias("avg_orders_per_user"),
        F.size(array_distinct(flatten(collect_set("departments")))).alias("covered"),
    )
    full_rate = customers.agg(reorder_rate()).scalar()
    departments = customers.select(explode("departments").alias("name"))
    missing_count = departments.agg(count_distinct("name")).scalar() - col("covered")
    return sample_stats.select(
        "sample_size",
        "seed",
        "reorder_rate",
        F.abs(col("reorder_rate") - full_rate).alias("rate_gap"),
        "avg_orders_per_user",
        missing_count.cast("int").alias("missing_departments"),
    ).withColumns(
        {
            "rate_ok": coalesce(col("rate_gap") < rate_tolerance, lit(False)),
            "coverage_ok": col("missing_departments") == 0,
        }
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Materialize each customer's order count, reorder sums and (low-cardinality) departments."""
    keys = [["user_id", "order_id"], ["user_id", "department"]]
    subtotals = lines.groupingSets(keys, "user_id", "order_id", "department").agg(
        *line_sums(lines)
    )
    is_order = col("order_id").isNotNull()
    totals = subtotals.groupBy("user_id").agg(
        count("order_id").alias("orders"),
        *(
            total(name, is_order).alias(name)
            for name in ("lines", "reorder_sum", "reorder_lines")
        ),
        sort_array(collect_set("department")).alias("departments"),
    )
    return materialize(totals)


def summarize_totals(customers: DataFrame) -> DataFrame:
    """Aggregate :func:`customer_totals` output into a single row for :func:`compare_summaries`."""
    departments = customers.select(explode("departments").alias("name"))
    return customers.agg(
        total("lines").alias("line_count"),
        count("user_id").alias("customers"),
        reorder_rate().alias("reorder_rate"),
        expr(
            "avg(orders) filter (where user_id is not null) as avg_orders_per_customer"
        ),
    ).withColumn("departments", departments.agg(count_distinct("name")).scalar())


def compare_summaries(
    full: DataFrame, sample: DataFrame, rate_tolerance: float
) -> DataFrame:
    """Return one row comparing the sample and full summaries, with rate and coverage checks."""
    combined = sample.withColumn("full", full.select(struct("*")).scalar())
    rate_diff = F.abs(col("full.reorder_rate") - col("reorder_rate"))
    return combined.select(
        "customers",
        col("line_count").alias("sample_rows"),
        F.round("full.reorder_rate", 4).alias("reorder_rate_full"),
        F.round("reorder_rate", 4).alias("reorder_rate_sample"),
        F.round("full.avg_orders_per_customer", 2).alias("avg_orders_per_user_full"),
        F.round("avg_orders_per_customer", 2).alias("avg_orders_per_user_sample"),
        col("full.departments").cast("int").alias("dept_coverage_full"),
        col("departments").cast("int").alias("dept_coverage_sample"),
        coalesce(rate_diff < rate_tolerance, lit(False)).alias("rate_ok"),
        (col("full.departments") == col("departments")).alias("coverage_ok"),
    )


def warn_if_atypical(comparison: Row) -> None:
    """Emit a warning for each failed check from :func:`compare_summaries`."""
    missing_count = comparison.dept_coverage_full - comparison.dept_coverage_sample
    rates = (
        f"{comparison.reorder_rate_sample} instead of {comparison.reorder_rate_full}"
    )
    checks = {
        f"has a reorder rate of {rates}": comparison.rate_ok,
        f"lacks {missing_count} of the departments": comparison.coverage_ok,
    }
    for issue, passed in checks.items():
        if not passed:
            message = f"the sample {issue}; try another seed or a larger sample"
            warnings.warn(message, DataQualityWarning, stacklevel=2)


def department_coverage(
    lines: DataFrame, departments: DataFrame, seed: int
) -> DataFrame:
    """Return each department's line and buyer counts, and the minimum sample size to cover it."""
    line_counts = materialize(
        lines.groupBy("user_id", "department").agg(
            F.sum(line_weight(lines)).alias("lines")
        )
    )
    ranks = with_draw_rank(line_counts.select("user_id").dropna().distinct(), seed)
    coverage = (
        line_counts.join(ranks, "user_id", "left")
        .groupBy("department")
        .agg(
            F.sum("lines").alias("line_count"),
            count("user_id").alias("customers"),
            F.min("draw_rank").alias("smallest_sample"),
        )
    )
    dept_names = departments.select("department").dropna().distinct()
    return dept_names.join(coverage, "department", "left").fillna(
        0, ["line_count", "customers"]
    )


def feature_drift(features: DataFrame, sizes: Sequence[int], seed: int) -> DataFrame:
    """Compute each feature's sample mean minus its overall mean, in standard deviations."""
    names = [name for name in features.columns if name != "user_id"]
    values = explode_rows(
        {"feature": name, "value": col(name).cast("double")} for name in names
    )
    varies = F.min("value") < F.max("value")
    full_stats = (
        features.select(values)
        .groupBy("feature")
        .agg(
            avg("value").alias("mean_full"),
            when(varies, std("value")).alias("deviation"),
        )
    )
    sample_stats = (
        all_sizes(features.sparkSession, sizes)
        .join(nested_samples(features, sizes, seed), "sample_size", "left")
        .select("sample_size", values)
        .groupBy("sample_size", "feature")
        .agg(avg("value").alias("mean_sample"))
    )
    drift = try_divide(col("mean_sample") - col("mean_full"), "deviation")
    return sample_stats.join(full_stats, "feature", "left").select(
        "sample_size", "feature", "mean_full", "mean_sample", drift.alias("drift")
    )
