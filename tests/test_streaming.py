"""Final streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from basketspace.plans.segments import jaccard_segments
from basketspace.settings import DEFAULT_FEATURES, Settings
from basketspace.streaming import ingest, segments
from basketspace.streaming.uploads import stream_upload_advice
from tests import brute_force as brute
from tests import shops
from tests.comparing import assert_same_rows

ORDER_LINE_TABLES = ["order_lines"]


class FileArrivalSimulator:
    """A copy of a shop dataset where each streamed table arrives as three files of shuffled rows."""

    def __init__(self, source_dir: str, base_dir: Path, streamed: list[str]):
        tables = shops.read(source_dir)
        rng = np.random.default_rng(5)
        self.data_dir = shops.write(
            {n: t for n, t in tables.items() if n not in streamed}, base_dir
        )
        self.output = base_dir / "output"
        self.settings = Settings(output_dir=str(self.output), files_per_batch=1)
        self.parts = {}
        for name in streamed:
            table = tables[name]
            table_dir = base_dir / f"{name}.parquet"
            table_dir.mkdir()
            for part_id, row_indices in enumerate(
                np.array_split(rng.permutation(len(table)), 3)
            ):
                self.parts[table_dir / f"{part_id}.parquet"] = table.take(row_indices)

    def deliver(self, *part_ids: int) -> None:
        for path, part in self.parts.items():
            if int(path.stem) in part_ids:
                pq.write_table(part, path)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the batch's writes."""
        last_commit = max(self.output.glob("checkpoints/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_with_stops(self, spark, job) -> pa.Table:
        self.deliver(0, 1)
        job(spark, self.data_dir, self.settings)
        self.forget_last_commit()
        self.deliver(2)
        return job(spark, self.data_dir, self.settings).toArrow()


def test_stream_can_start_with_empty_source(spark, data_dirs, tmp_path):
    simulator = FileArrivalSimulator(data_dirs["lonely"], tmp_path, ORDER_LINE_TABLES)
    job = ingest.stream_basket_lines
    assert job(spark, simulator.data_dir, simulator.settings).isEmpty()
    assert len(simulator.run_with_stops(spark, job)) == 1


def test_model_is_not_frozen_before_first_customer_arrives(spark, data_dirs, tmp_path):
    simulator = FileArrivalSimulator(data_dirs["lonely"], tmp_path, ORDER_LINE_TABLES)
    simulator.deliver(1)
    assert segments.stream_segment_assignment(
        spark, simulator.data_dir, simulator.settings
    ).isEmpty()
    simulator.deliver(0)
    result_df = segments.stream_segment_assignment(
        spark, simulator.data_dir, simulator.settings
    )
    assert [tuple(row) for row in result_df.collect()] == [(7, 1, 7, 0.0)]


def test_streaming_assignment_with_saved_model_matches_batch_job(
    spark, data_dirs, tmp_path
):
    simulator = FileArrivalSimulator(data_dirs["small"], tmp_path, ORDER_LINE_TABLES)
    expected = (
        jaccard_segments(spark, data_dirs["small"], simulator.settings)
        .drop("cluster")
        .toArrow()
    )
    result = simulator.run_with_stops(spark, segments.stream_segment_assignment)
    assert_same_rows(result.drop_columns("product_count"), expected)


def test_learned_centroids_track_current_profiles(spark, data_dirs, tmp_path):
    simulator = FileArrivalSimulator(data_dirs["small"], tmp_path, ORDER_LINE_TABLES)
    vectors = brute.profiles(data_dirs["small"])
    result = simulator.run_with_stops(
        spark, segments.stream_segment_learning
    ).to_pandas()
    centroids = result[list(DEFAULT_FEATURES)]
    assert [
        int(f.name[:12]) for f in sorted(simulator.output.glob("segment_models/*"))
    ] == [0, 1, 2]
    assert sorted(result.cluster) == list(range(6)) and result.customers.sum() == len(
        vectors
    )
    assert_allclose(result.customers @ centroids, vectors.sum(), rtol=1e-9)
    cost = np.sum(brute.distances(centroids, "euclidean", vectors).min(axis=0) ** 2)
    assert cost <= 1.5 * brute.best_kmeans_cost(vectors.to_numpy(), 6)
