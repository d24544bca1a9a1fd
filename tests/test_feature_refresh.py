"""Tests that a feature refresh scans the order lines only once."""

from pyspark.sql import DataFrame

from basketspace.operators.feature_store import content_version
from basketspace.plans import features, features_sql
from tests.comparing import assert_same_rows, run_sql


def test_batch_versioning_does_not_rescan_order_lines(spark, data_dirs, monkeypatch):
    input_files = []

    def spy_content_version(df: DataFrame) -> str:
        input_files.extend(df.inputFiles())
        return content_version(df)

    monkeypatch.setattr(features, "content_version", spy_content_version)
    actual = features.refresh_customer_features(spark, data_dirs["odd"]).toArrow()
    assert input_files and not any("order_lines" in path for path in input_files)
    assert_same_rows(actual, run_sql(data_dirs["odd"], features_sql.REFRESHED_FEATURES))
