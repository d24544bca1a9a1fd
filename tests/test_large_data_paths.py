"""Tests for large-data code paths, exercised by lowering the thresholds that trigger them."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, spark_partition_id

from basketspace.functions.geometry import KMeansObjective, KMediansObjective
from basketspace.functions.metrics import Euclidean, SetMetric
from basketspace.operators import (
    anchors,
    kmeans,
    medoids,
    moments,
    neighbours,
    purchases,
    ranking,
    set_join,
    set_neighbours,
    summaries,
    tasks,
)
from basketspace.operators.components import connected_components
from basketspace.plans.distances import sample_mean_distances
from basketspace.plans.features import product_correlation
from basketspace.plans.neighbours import anchor_neighbours
from basketspace.plans.uploads import upload_correlation
from basketspace.sources.workspace import materialize
from tests import brute_force as brute


def create_materialized_df(spark, column: str, values: list):
    return materialize(
        spark.createDataFrame(list(enumerate(values)), ["user_id", column])
    )


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(7)


@pytest.fixture
def crowded_sets(random) -> list[list[int]]:
    """Return sets of widely varying size over a small catalog; a third of them are identical."""
    sizes = [*random.integers(1, 26, 200), *random.integers(26, 70, 20)]
    sets = [
        sorted(random.choice(max(30, n + 15), n, replace=False).tolist()) for n in sizes
    ]
    return sets + [list(range(12))] * 110


def test_fold_batches_tree_reduces_partial_aggregates(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 3)
    numbers_df = spark.range(1000, numPartitions=20)
    assert (
        tasks.fold_batches(numbers_df, lambda batch: batch[0].to_numpy().sum(), np.add)
        == 499_500
    )


def test_medians_are_exact_across_range_partitions(spark, random):
    pdf = pd.DataFrame({"key": random.choice(9, 500, p=[0.6] + [0.05] * 8)})
    pdf["value"] = random.integers(0, 60, len(pdf)) / 4
    actual = dict(
        ranking.medians(spark.createDataFrame(pdf), ["key"], "value").collect()
    )
    assert actual == pdf.groupby("key").value.median().to_dict()


def test_sharded_coreset_preserves_outliers_and_total_weight(spark, monkeypatch):
    monkeypatch.setattr(summaries, "ROWS_PER_SHARD", 700)
    vec_expr = "array(if(id = 5, 1e9, id % 1000), double(id % 7)) as vec"
    points_df = spark.range(20_000).selectExpr("id as user_id", vec_expr)
    ((coreset, weights),) = summaries.build_customer_coresets(points_df, [Euclidean()])
    assert len(coreset) <= summaries.CORESET_SIZE and weights.sum() == 20_000
    assert weights[coreset["user_id"].to_pylist().index(5)] == 1
    first_coordinates = np.array(coreset["vec"].to_pylist())[:, 0]
    assert weights @ first_coordinates - 1e9 == pytest.approx(20_000 * 499.5, rel=0.01)


def test_oversized_cell_of_near_identical_vectors_is_split(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED", 60)
    points_df = spark.range(100).selectExpr(
        "0 as group", "id", "array(id * 1e-200) as vec"
    )
    unique_vectors_df = neighbours._sites(
        points_df.withColumn("key", col("id").cast("string")), 3
    )
    cell_sizes_df = (
        neighbours._build_index(unique_vectors_df, 3, recall=1.0, seed=1)[0]
        .groupBy("cell")
        .count()
    )
    assert max(size for _, size in cell_sizes_df.collect()) <= 60
    actual_df = neighbours.nearest_neighbours(points_df, 2, seed=1).where("id > 1")
    assert dict(actual_df.groupBy("neighbour_id").count().collect()) == {0: 98, 1: 98}


def test_anchor_search_scans_once_for_thousands_of_anchors(spark, capsys):
    points_df = materialize(
        spark.range(5000).selectExpr("id as user_id", "array(pow(id, 2)) as vec")
    )
    actual_df = anchors.find_anchor_neighbours(points_df, points_df, [Euclidean()], 1)
    actual_df.explain()
    assert capsys.readouterr().out.count("InArrow") == 1
    assert actual_df.where("neighbour_id = abs(anchor_id - 1)").count() == 5000


@pytest.mark.parametrize("recall", [1.0, 0.95])
def test_nearest_neighbours_with_multilevel_index(spark, monkeypatch, random, recall):
    for limit, value in {"CROWDED": 120, "CELL_SIZE": 40, "MAX_PIVOTS": 4}.items():
        monkeypatch.setattr(neighbours, limit, value)
    lattice = np.vstack(
        [random.integers(0, 7, (900, 4)), np.ones((450, 4)), [[1e7, 0, 0, 0]]]
    )
    groups = [lattice, random.normal(1e6, 1, (700, 9)), np.eye(3), np.zeros((1, 2))]
    rows = [
        (group, vec.tolist()) for group, vectors in enumerate(groups) for vec in vectors
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    points_df = materialize(
        spark.createDataFrame(rows_with_ids, ["id", "group", "vec"])
    )
    actual = neighbours.nearest_neighbours(
        points_df, 5, seed=1, recall=recall
    ).toPandas()

    id_offset = 0
    for group, vectors in enumerate(groups):
        matrix = brute.distances(vectors, "euclidean") + np.diag(
            [np.inf] * len(vectors)
        )
        expected_indices = np.argsort(matrix.round(9), axis=1, kind="stable")[
            :, : min(5, len(vectors) - 1)
        ]
        group_rows = actual[actual.group == group].sort_values(["id", "neighbour_rank"])
        actual_indices = (
            group_rows.neighbour_id.to_numpy().reshape(expected_indices.shape)
            - id_offset
        )
        distances = np.take_along_axis(matrix, actual_indices, axis=1)
        assert_allclose(group_rows.distance, distances.ravel(), atol=1e-9)
        assert recall < 1 or np.array_equal(actual_indices, expected_indices)
        kth_distances = np.take_along_axis(matrix, expected_indices[:, -1:], axis=1)
        assert np.sum(distances <= kth_distances + 1e-9) >= 0.85 * expected_indices.size
        id_offset += len(vectors)


@pytest.mark.parametrize(("similarity", "min_size"), [(0.5, 10), (0.7, 1), (0.3, 6)])
def test_set_join_finds_all_pairs_with_extended_keys_and_sharded_buckets(
    spark, monkeypatch, crowded_sets, similarity, min_size
):
    monkeypatch.setattr(set_join, "MEETINGS_PER_ENTRY", 0.5)
    monkeypatch.setattr(set_join, "HOSTS_PER_SHARD", 7)
    eligible_sets = [
        (n, set(items))
        for n, items in enumerate(crowded_sets)
        if len(items) >= min_size
    ]
    expected = [
        (i, j, len(a & b), 1 - len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(eligible_sets, 2)
        if len(a & b) / len(a | b) >= similarity
    ]
    actual = set_join.exact_lookalikes(
        create_materialized_df(spark, "items", crowded_sets), similarity, min_size
    )
    assert sorted(map(tuple, actual.customer_pairs().collect())) == expected


def test_pairs_of_duplicate_sets_are_spread_across_partitions(spark):
    sets_df = spark.range(5000).selectExpr(
        "id as user_id", "sequence(1L, 12L) as items"
    )
    pairs_df = set_join.exact_lookalikes(sets_df, 0.5, 10).customer_pairs()
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 5000 * 4999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_approximate_neighbours_iterates_until_quality_target_is_met(
    spark, monkeypatch, crowded_sets
):
    monkeypatch.setattr(set_neighbours, "BLOCK_SIZE", 24)
    sets_df = create_materialized_df(spark, "items", crowded_sets)
    actual = set_neighbours.approximate_neighbours(
        sets_df, 10, quality=0.99, seed=1
    ).toPandas()
    flags = np.array([np.isin(np.arange(90), items) for items in crowded_sets])
    expected = np.sort(brute.distances(flags, "jaccard"), axis=1)[:, 1:11]
    assert (
        len(actual) == expected.size
        and (1 - actual.distance).sum() >= 0.98 * (1 - expected).sum()
    )


def test_connected_components_handles_long_chains_and_hubs(spark, random):
    chain = random.permutation(np.arange(100, 400)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(50)),
        (7, 50),
        (-1, 60),
        (9, 9),
    ]
    actual = connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    groups = [[-1, 60], range(51), chain]
    expected = [(node, min(group), len(group)) for group in groups for node in group]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    "geometry", [KMeansObjective(), KMediansObjective()], ids=["means", "medians"]
)
def test_kmeans_finds_singleton_clusters_among_many_duplicates(spark, geometry):
    points_df = create_materialized_df(
        spark, "vec", [[0.1, 0.7]] * 20_000 + [[5.0, 1.0], [9.0, 9.0]]
    )
    model = kmeans.fit_segments(points_df, geometry, [(6, 1)])[0]
    assert sorted(model.centres.tolist()) == [[0.1, 0.7], [5.0, 1.0], [9.0, 9.0]]


@pytest.mark.parametrize(
    "metric", [Euclidean(), SetMetric("cosine")], ids=["vectors", "sets"]
)
def test_kmedoids_finds_singleton_clusters_among_many_duplicates(spark, metric):
    dtype = float if metric.column == "vec" else int
    values = np.array([[1, 2]] * 20_000 + [[3, 4], [5, 6]], dtype)
    points_df = create_materialized_df(spark, metric.column, values.tolist())
    selected_medoids = medoids.fit_medoids(points_df, [metric], 6)[0].customers
    assert sorted(selected_medoids[metric.column].to_pylist()) == [
        [1, 2],
        [3, 4],
        [5, 6],
    ]


def test_approximate_neighbours_raises_when_quality_target_is_not_met(
    spark, monkeypatch, crowded_sets
):
    monkeypatch.setattr(set_neighbours, "BLOCK_SIZE", 24)
    monkeypatch.setattr(set_neighbours, "MAX_WAVES", 2)
    with pytest.raises(RuntimeError, match="quality"):
        set_neighbours.approximate_neighbours(
            create_materialized_df(spark, "items", crowded_sets), 10, 1.0, seed=1
        )
