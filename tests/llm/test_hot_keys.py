"""Test that a salted join matches a regular join and distributes hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from basketspace.llm import hot_keys
from basketspace.llm.hot_keys import salted_join
from tests.llm.corpora import to_row_multiset


@pytest.fixture
def sides(spark):
    """Return join inputs with two hot keys and many null keys, with auto-broadcast and AQE off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "case when id % 3 = 0 then 0 when id % 7 = 0 then 1 when id % 5 > 0 then id end as key"
    right_df = session.range(900).selectExpr(
        "nullif(id % 600, 599) as key", "id as value"
    )
    return session.range(6000).selectExpr("id", key_expr), right_df


@pytest.mark.parametrize(("how", "spread"), [("inner", 2), ("left", 4096)])
def test_salted_join_matches_regular_join(sides, monkeypatch, how, spread):
    monkeypatch.setattr(hot_keys, "SPREAD", spread)
    left_df, right_df = sides
    assert to_row_multiset(
        salted_join(left_df, right_df, "key", "id", how)
    ) == to_row_multiset(left_df.join(right_df, "key", how))


def test_distributes_hot_key_across_partitions(sides):
    joined_df = salted_join(*sides, "key", "id").withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = to_row_multiset(joined_df.filter("key = 0"), "task").values()
    assert sum(rows_per_partition) == 4000 and max(rows_per_partition) < 1500


def test_rejects_full_join_to_avoid_duplicating_unmatched_rows(sides):
    with pytest.raises(ValueError, match="inner and left"):
        salted_join(*sides, "key", "id", "full")
