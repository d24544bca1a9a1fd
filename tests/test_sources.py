"""Tests for reading inputs, writing tables and resolving the shared directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from basketspace.operators.baskets import join_basket_tables
from basketspace.sources import deliveries
from basketspace.sources.tables import MissingColumnsError, Shop, read_table
from basketspace.sources.workspace import (
    Output,
    materialize,
    scratch_scope,
    shared_folder,
)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_rejected_records_include_line_number_and_reason(spark, data_dirs):
    files_df = read_table(spark, data_dirs["odd"], "order_files").filter("file_id = 4")
    records = deliveries.parse_records(files_df, "order_lines")
    assert rows(deliveries.rejected([records]).drop("kind", "file_id"))[:5] == [
        (2, "bad_value", "1,10,300"),
        (3, "bad_value", "1,10,1.0"),
        (4, "field_count", "1,10"),
        (5, "field_count", "1,10,0,0"),
        (7, "bad_value", "order_id,product_id,reordered"),
    ]
    assert deliveries.accepted(records).count() == 4


def test_missing_column_error_includes_column_name(spark):
    shop = Shop.from_frames(aisles=spark.range(1).toDF("aisle_id"))
    with pytest.raises(
        MissingColumnsError, match="aisles lacks the required columns aisle"
    ):
        shop.table("aisles")


def test_join_preserves_extra_columns_and_rejects_name_collisions(spark, data_dirs):
    shop = Shop.from_parquet(spark, data_dirs["lonely"])
    shop = shop.replace(orders=shop.orders.selectExpr("*", "'web' as channel"))
    assert join_basket_tables(shop).first().channel == "web"
    with pytest.raises(ValueError, match="channel"):
        join_basket_tables(
            shop.replace(products=shop.products.selectExpr("*", "'app' as channel"))
        )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path):
    def get_first_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    existing_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        df = materialize(spark.range(3))
        scratch_file = get_first_file(df)
        published_df = Output(spark, str(tmp_path)).publish("kept", df)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (
        existing_file.exists()
        and not scratch_file.exists()
        and published_df.count() == 3
    )


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "features").mkdir()
    (tmp_path / "features" / "notes.txt").write_text("someone else's work")
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).publish("features", spark.range(1))
    assert (tmp_path / "features" / "notes.txt").exists()


def test_stage_is_rebuilt_only_when_run_key_changes(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    assert output.stage("numbers", "a", lambda: spark.range(2)).count() == 2
    assert output.stage("numbers", "a", lambda: spark.range(5)).count() == 2
    assert output.stage("numbers", "b", lambda: spark.range(3)).count() == 3
    assert output.stage("numbers", "a", lambda: spark.range(4)).count() == 4
