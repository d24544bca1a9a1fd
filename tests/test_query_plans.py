"""Check that physical query plans scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from basketspace.operators.baskets import join_basket_tables, weighted_lines
from basketspace.operators.features import customer_features
from basketspace.operators.purchases import purchase_cells
from basketspace.operators.ranking import top_per_group
from basketspace.operators.sampling import (
    draw,
    select_sample_candidates,
    history_customers,
    sampled_shop,
)
from basketspace.settings import DEFAULT_FEATURES
from basketspace.sources import deliveries
from basketspace.sources.tables import Shop, read_table


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dirs, plan_of):
    plan = plan_of(purchase_cells(Shop.from_parquet(spark, data_dirs["small"])))
    assert re.search(r"PushedFilters: .*EqualTo\(eval_set,prior\)", plan)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:bigint,product_id:bigint",
        "order_id:bigint,user_id:bigint,eval_set:string",
    }


def test_features_scan_order_lines_once_without_python_udfs(spark, data_dirs, plan_of):
    shop = Shop.from_parquet(spark, data_dirs["small"])
    plan = plan_of(customer_features(shop, DEFAULT_FEATURES))
    assert plan.count("order_lines.parquet") == 1
    assert not re.search("Python|InArrow|SortAggregate|Cartesian|NestedLoop", plan)


def test_deliveries_are_parsed_once_without_shuffle(spark, data_dirs, plan_of):
    files_df = read_table(spark, data_dirs["small"], "order_files")
    plan = plan_of(deliveries.accepted(deliveries.parse_records(files_df, "orders")))
    assert "Exchange" not in plan and len(re.findall(r"split\(line#", plan)) == 1


def test_basket_joins_respect_broadcast_threshold(spark, data_dirs, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(
        join_basket_tables(Shop.from_parquet(session, data_dirs["small"]))
    )


def test_orders_join_uses_spillable_strategy(spark, data_dirs, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shop = Shop.from_parquet(session, data_dirs["small"])
    assert "HashJoin" not in plan_of(weighted_lines(shop)) + plan_of(
        purchase_cells(shop)
    )


def test_small_sample_filters_order_lines_without_shuffle(spark, data_dirs, plan_of):
    shop = Shop.from_parquet(spark, data_dirs["medium"])
    plan = plan_of(
        weighted_lines(sampled_shop(shop, draw(history_customers(shop), 50, seed=1)))
    )
    assert "reordered" in plan and not re.search(r"\) Exchange\nInput.*reordered", plan)


@pytest.mark.parametrize("size", [1, 700, 20_000])
def test_candidate_count_stays_close_to_sample_size(spark, size):
    customers_df = spark.range(300_000, numPartitions=16).toDF("user_id")
    assert (
        size
        <= select_sample_candidates(customers_df, size, seed=1).count()
        <= 1.01 * size + 3
    )


def test_top_n_limit_is_applied_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id as user_id", "id div 50 as key")
    assert "TakeOrderedAndProject" in plan_of(draw(df, 5, seed=1))
    assert "row_number(), 5, Partial" in plan_of(
        top_per_group(df, ["key"], ["user_id"], 5, "n")
    )
