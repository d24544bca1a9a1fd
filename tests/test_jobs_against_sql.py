"""Tests that jobs with an exact result match their DuckDB reference queries."""

import pytest

from basketspace.plans import (
    advice,
    advice_sql,
    distances,
    features,
    uploads,
    uploads_sql,
)
from basketspace.streaming.uploads import stream_upload_advice
from tests.comparing import assert_same_rows, run_sql

ADVICE_SQL_BY_JOB = {
    advice.recommend_metric: advice_sql.RECOMMENDED_METRICS,
    advice.metric_verdicts: advice_sql.METRIC_VERDICTS,
    uploads.upload_advice: uploads_sql.UPLOAD_METRICS,
}

pytestmark = pytest.mark.parametrize(
    "data_set", ["small", "dirty", "odd", "lonely", "empty"]
)


@pytest.mark.parametrize("job", ADVICE_SQL_BY_JOB)
def test_advice_matches_reference_sql_and_reason_mentions_metric(job, result, data_dir):
    assert_same_rows(
        result.drop_columns("reason"), run_sql(data_dir, ADVICE_SQL_BY_JOB[job])
    )
    assert all(row["metric"] in row["reason"] for row in result.to_pylist())
