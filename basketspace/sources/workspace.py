"""Storage for intermediate tables in the cluster's shared directory and for published outputs."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketspace.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOGGED_ROWS = 50

_open_scopes: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors; only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketspace-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, prefix: str) -> str:
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/basketspace-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics for deciding whether to use a broadcast join.
    """
    path = _new_folder(frame.sparkSession, "scratch")
    if _open_scopes:
        _open_scopes[-1].append(path)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_table(
    frame: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``frame`` in a new directory that is deleted on exit."""
    spark = frame.sparkSession
    path = _new_folder(spark, "scratch")
    frame.write.parquet(path, compression=compression)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        HadoopPath(spark, path).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this process materialized inside the block.

    Consume or publish results inside the block: a job's DataFrame may read those tables.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for path in _open_scopes.pop():
            HadoopPath(spark, path).remove()


def replace_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the whole table and write its ``_SUCCESS`` marker, regardless of session config."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    frame.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )


class Output:
    """A job's output directory. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else _new_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` has been fully written."""
        return HadoopPath(self.spark, f"{self.path(name)}/_SUCCESS").exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def publish(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite the table ``name`` with ``frame`` and read it back."""
        self._claim(name)
        replace_table(frame, self.path(name), partition_by)
        log.info("published %s", self.path(name))
        return (
            self.spark.read.schema(frame.schema)
            .parquet(self.path(name))
            .select(*frame.columns)
        )

    def report(self, name: str, frame: DataFrame) -> DataFrame:
        """Publish a report and log its first rows."""
        report_df = self.publish(name, frame)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.take(LOGGED_ROWS):
                log.info(
                    "%s: %s",
                    name,
                    ", ".join(f"{k}={v}" for k, v in row.asDict().items()),
                )
        return report_df

    def stage(
        self, name: str, run_key: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Publish ``build_fn()``, or reuse the table completed by a run with the same ``run_key``.

        The completion marker is written last, inside the table's directory, so a table that is
        partially written or was built from different inputs or settings is always rebuilt.
        """
        marker = HadoopPath(self.spark, f"{self.path(name)}/_FINISHED_{run_key}")
        if marker.exists():
            log.info("resuming with the finished table %s", self.path(name))
            return self.read(name)
        published_df = self.publish(name, build_fn())
        marker.touch()
        return published_df

    def _claim(self, name: str) -> None:
        """Write an ownership marker so reruns only overwrite directories these jobs created."""
        marker = HadoopPath(self.spark, self.path(f"_published/{name}"))
        if not marker.exists():
            if HadoopPath(self.spark, self.path(name)).exists():
                raise FileExistsError(
                    f"{self.path(name)} was not published by these jobs"
                )
            marker.touch()
