"""Ingestion jobs that publish basket lines from source tables or raw CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketspace.operators import audits, profiling
from basketspace.operators.baskets import history_lines, join_basket_tables
from basketspace.operators.tasks import ensure_parallelism
from basketspace.plans.context import JobContext
from basketspace.session import run_concurrently
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources import deliveries
from basketspace.sources.tables import COLUMNS, SHOP_TABLES, Shop
from basketspace.sources.workspace import materialize


def basket_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the five source tables, filter to historical orders and publish the basket lines."""
    ctx = JobContext(spark, data_dir, settings)
    shop = ctx.shop.replace(
        order_lines=ensure_parallelism(ctx.shop.order_lines, "order_id")
    )
    output = ctx.output
    joined = join_basket_tables(shop)
    counts = profiling.distinct_counts(history_lines(ctx.shop))
    lines, _, _ = run_concurrently(
        spark,
        lambda: output.publish("basket_lines", joined),
        lambda: output.report("filter_audit", audits.filter_audit(ctx.shop)),
        lambda: output.report("distinct_counts", counts),
    )
    return lines


def csv_basket_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the five source tables from CSV, join them and publish the basket lines."""
    ctx = JobContext(spark, data_dir, settings)
    records = _load_accepted_records(ctx, SHOP_TABLES)
    shop = Shop.from_frames(
        **{kind: df.select(*COLUMNS[kind]) for kind, df in records.items()}
    )
    lines, _ = run_concurrently(
        spark,
        lambda: ctx.output.publish("basket_lines", join_basket_tables(shop)),
        lambda: ctx.output.report("stage_shapes", audits.stage_shapes(shop)),
    )
    return lines


def scan_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the order line CSV files into three typed columns, regardless of column order."""
    ctx = JobContext(spark, data_dir, settings)
    return _load_accepted_records(ctx, ["order_lines"])["order_lines"].drop(
        "kind", "file_name"
    )


def scan_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the order CSV files with their declared schema, passing ``channel`` through."""
    ctx = JobContext(spark, data_dir, settings)
    return _load_accepted_records(ctx, ["orders"])["orders"].drop("kind", "file_name")


def scan_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the product CSV files, preserving quotes and commas in product names."""
    ctx = JobContext(spark, data_dir, settings)
    return _load_accepted_records(ctx, ["products"])["products"].drop(
        "kind", "file_name"
    )


def scan_lookups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the aisle and department CSV files into one lookup table of ids and names."""
    ctx = JobContext(spark, data_dir, settings)
    aisles, departments = _load_accepted_records(
        ctx, ["aisles", "departments"]
    ).values()
    lookups = aisles.union(departments).drop("file_id", "file_name")
    return lookups.toDF("kind", "lookup_id", "lookup_name")


def csv_rejected_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine records that fail schema validation, with their file, line number and reason."""
    ctx = JobContext(spark, data_dir, settings)
    records = _parse_deliveries(ctx, SHOP_TABLES).values()
    return ctx.output.publish("rejected_records", deliveries.rejected(records))


def csv_file_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each CSV file's parse status, record counts and whether it is a duplicate."""
    ctx = JobContext(spark, data_dir, settings)
    records = _parse_deliveries(ctx, SHOP_TABLES)
    order_audit, catalog_audit = (
        deliveries.audit_files(
            ctx.table(table),
            [
                records[kind]
                for kind, source in deliveries.SOURCE_TABLE_BY_KIND.items()
                if source == table
            ],
        )
        for table in ("order_files", "catalog_files")
    )
    return order_audit.unionByName(catalog_audit)


def _parse_deliveries(ctx: JobContext, kinds: Sequence[str]) -> dict[str, DataFrame]:
    files = {
        table: ctx.table(table)
        for table in {deliveries.SOURCE_TABLE_BY_KIND[k] for k in kinds}
    }
    if "order_files" in files:
        files["order_files"] = ensure_parallelism(files["order_files"], "file_id")
    return {
        k: deliveries.parse_records(files[deliveries.SOURCE_TABLE_BY_KIND[k]], k)
        for k in kinds
    }


def _load_accepted_records(
    ctx: JobContext, kinds: Sequence[str]
) -> dict[str, DataFrame]:
    """Return accepted records by kind and publish rejected records to ``rejected_<kind>``."""

    def load(kind: str, parsed: DataFrame) -> DataFrame:
        records = materialize(parsed)
        ctx.output.publish(f"rejected_{kind}", deliveries.rejected([records]))
        return deliveries.accepted(records)

    load_tasks = (
        partial(load, kind, parsed)
        for kind, parsed in _parse_deliveries(ctx, kinds).items()
    )
    return dict(zip(kinds, run_concurrently(ctx.spark, *load_tasks)))
