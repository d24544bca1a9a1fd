"""Results reflect all rows and products, including rare groups, large catalogs and extreme values."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from basketspace.functions.metrics import Euclidean
from basketspace.operators import group_medoids
from basketspace.operators.summaries import PointGroups
from basketspace.plans import atlas, distances, segments, uploads
from basketspace.settings import Settings
from tests import brute_force as brute
from tests import shops


def write_shop_from_sets(sets: list, data_dir, **extra_tables: list[tuple]) -> str:
    """Write a shop dataset in which customer n has one order containing the products in sets[n]."""
    orders = [(n, n, "prior", 1, 0, 0, None) for n in range(len(sets))]
    order_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    product_ids = np.concatenate(sets)
    lines = pa.table(
        {"order_id": order_ids, "product_id": product_ids, "reordered": 0 * order_ids}
    )
    return shops.write(
        shops.tables(grocery_orders=orders, **extra_tables) | {"order_lines": lines},
        data_dir,
    )


def test_rare_groups_get_distinct_clusters_and_coordinates(spark, tmp_path):
    vectors = np.zeros((20_000, 24))
    rare_indices = np.arange(10) * 1999
    vectors[:, 0] = np.random.default_rng(0).uniform(1, 100, len(vectors))
    vectors[rare_indices] = 5 * np.eye(24)[1 + np.arange(10) % 5]
    rows = [(row_id, 1, vec) for row_id, vec in enumerate(vectors.tolist())]
    data_dir = shops.write(shops.tables(customer_uploads=rows), tmp_path)
    result = uploads.segment_uploads(spark, data_dir).toPandas().sort_values("row_id")
    assert set(result.metric) == {"jaccard"} and result.cluster.nunique() == 6
    distinct_assignments = set(
        zip(vectors.argmax(axis=1), result.cluster, result.x, result.y)
    )
    assert len(distinct_assignments) == result.x.round(3).nunique() == 6


def test_medoid_swaps_evaluated_on_all_rows_fix_poor_initialization(spark, monkeypatch):
    monkeypatch.setattr(group_medoids, "choose_medoids", lambda *_: [0, 1, 2])
    vec_expr = "array(100D * (id div 1000) + id % 1000 / 1000) as vec"
    points_df = spark.range(3000).selectExpr(
        "id % 2 as group", "id", "'plain' as metric", vec_expr
    )
    clusters_df = group_medoids.cluster_sites(
        PointGroups(points_df, {"plain": Euclidean()}), 3
    )
    assert clusters_df.where("cluster = id div 1000").count() == 3000


def test_finds_medoid_missing_from_summary(spark, monkeypatch):
    # The optimal medoid is the point at the centre of the ring, which is excluded from the summary.
    vec_expr = "if(id = 1234, array(0D, 0D), array(cos(id), sin(id))) as vec"
    points_df = spark.range(3000).selectExpr(
        "0L as group", "id", "'plain' as metric", vec_expr
    )
    groups = PointGroups(points_df, {"plain": Euclidean()})
    groups.summary = groups.summary.where("id != 1234")

    def assign_medoid_id(_, rows, medoids):
        return {"id": rows["id"], "cluster": medoids["id"].to_pylist() * len(rows)}

    monkeypatch.setattr(group_medoids, "_assign", assign_medoid_id)
    assert (
        group_medoids.cluster_sites(groups, 1).where("cluster = 1234").count() == 3000
    )


def test_distances_are_exact_when_frequent_products_outnumber_customers(
    spark, tmp_path
):
    sets = [np.arange(90 * n, 90 * n + 90) for n in range(50)]
    data_dir = write_shop_from_sets(
        sets, tmp_path, customer_pairs=[(1, 0, 49), (2, 3, 3)]
    )
    result = (
        distances.purchase_mahalanobis(spark, data_dir).orderBy("pair_id").collect()
    )
    # Two customers differ in 180 indicators, along a covariance eigenvector with variance 90 / 49.
    expected = [(180 / (90 / 49 + brute.RIDGE)) ** 0.5, 0]
    assert [row.distance for row in result] == pytest.approx(expected, abs=1e-9)


def test_high_cardinality_product_ids_do_not_collide(spark, tmp_path):
    # Three pairs of customers, whose products differ only in the high bits of their ids.
    offsets = [0, 0, 2**30, 2**30, 2**31, 2**31]
    sizes = [140_000, 140_001, 70_000, 70_001, 40_000, 40_001]
    data_dir = write_shop_from_sets(
        [offset + np.arange(n) for offset, n in zip(offsets, sizes)], tmp_path
    )
    result = segments.cosine_segments(spark, data_dir, Settings(clusters=3)).toPandas()
    assert list(result.sort_values("user_id").cluster) == [0, 0, 1, 1, 2, 2]
    gram = np.equal.outer(offsets, offsets) * np.minimum.outer(sizes, sizes)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (np.eye(6) - 1 / 6) @ gram @ (np.eye(6) - 1 / 6)
    )
    embedding = atlas.purchase_atlas(spark, data_dir).toPandas().sort_values("user_id")
    expected = eigenvectors[:, [-1, -2]] * np.sqrt(eigenvalues[[-1, -2]])
    assert_allclose(abs(embedding[["x", "y"]]), abs(expected), atol=0.01)


def test_cosine_distances_avoid_underflow_and_overflow(spark, tmp_path):
    rows = [(1, 1, [1e-170, 0.0]), (2, 1, [1.0, 0.0]), (3, 1, [1e160, 0.0])]
    data_dir = shops.write(shops.tables(customer_uploads=rows), tmp_path)
    result = uploads.approx_cosine_neighbours(spark, data_dir).collect()
    assert [row.distance for row in result] == [0] * 6
