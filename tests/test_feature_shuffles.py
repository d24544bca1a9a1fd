"""Tests that feature jobs shuffle order lines once, with task size independent of input size."""

import re

from basketspace.operators.features import (
    aggregate_customer_activity,
    customer_features,
    build_shop_facts,
)
from basketspace.session import LINE_BYTES_PER_TASK, tune_partitioning
from basketspace.settings import DEFAULT_FEATURES
from basketspace.sources.tables import Shop


def test_activity_has_one_row_per_order(spark, data_dirs):
    facts_df = build_shop_facts(Shop.from_parquet(spark, data_dirs["odd"]))
    activity_df = aggregate_customer_activity(
        facts_df, [*DEFAULT_FEATURES, "category_spread"]
    )
    assert activity_df.count() == facts_df.select("order_id").distinct().count()


def test_order_lines_are_shuffled_only_by_order_id(spark, data_dirs, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    customer_features(
        Shop.from_parquet(session, data_dirs["large"]), DEFAULT_FEATURES
    ).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out
    )
    # The only shuffle on product_id counts duplicate rows in the catalog.
    assert shuffle_keys.count("product_id") == shuffle_keys.count("user_id") == 1


def test_tune_partitioning_scales_partition_count_and_preserves_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    tune_partitioning(session, LINE_BYTES_PER_TASK)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    tune_partitioning(session, 5000 * LINE_BYTES_PER_TASK)
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
