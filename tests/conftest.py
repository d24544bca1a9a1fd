"""Shared fixtures for the Spark session, datasets and job results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from basketspace.session import build_session
from tests import shops

# Generated datasets. The dirty dataset, which has more nulls and duplicates, is optional.
GENERATED_DATASETS = {
    "small": "sf0.001",
    "medium": "sf0.01",
    "large": "sf0.1",
    "dirty": "odd",
}

# The brute-force matrices are large and short-lived, which makes huge pages slow.
np._core.multiarray._set_madvise_hugepage(False)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # On small data the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each generated dataset and each shop built in ``tests.shops`` to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    shop_dirs = {
        name: shops.write(builder(), tmp_path_factory.mktemp(name))
        for name, builder in shops.BUILDERS.items()
    }
    return {
        name: str(root / subdir) for name, subdir in GENERATED_DATASETS.items()
    } | shop_dirs


@pytest.fixture
def data_dir(data_dirs: dict[str, str], data_set: str) -> str:
    if data_set == "dirty" and not Path(data_dirs[data_set]).exists():
        pytest.skip(f"{data_dirs[data_set]} is not there")
    return data_dirs[data_set]


@pytest.fixture(scope="module")
def running_jobs(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    """Run the test module's ``job`` and ``data_set`` combinations in a thread pool.

    Scheduling overhead dominates on small data, so running jobs concurrently hides most of it.
    """

    def run_job(job, data_set: str) -> pa.Table:
        return job(spark, data_dirs[data_set]).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    params = [
        item.callspec.params for item in module_items if "result" in item.fixturenames
    ]
    cases = dict.fromkeys((param["job"], param["data_set"]) for param in params)
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_jobs, job, data_set: str, data_dir: str) -> pa.Table:
    """Return the output of ``job`` on ``data_set`` with the default settings."""
    return running_jobs[job, data_set].result()
