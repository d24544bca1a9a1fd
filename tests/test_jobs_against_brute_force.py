"""Check invariants of jobs with no SQL equivalent by brute force over all customer pairs."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from basketspace.operators.segments import kmedoids
from basketspace.plans import (
    advice_sql,
    atlas,
    distances,
    features,
    features_sql,
    neighbours,
    neighbours_sql,
    quality,
    segments,
    shared_sql,
    uploads,
    uploads_sql,
)
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULT_FEATURES, DEFAULTS, METRICS
from basketspace.streaming.segments import (
    stream_segment_assignment,
    stream_segment_learning,
)
from tests import brute_force as brute
from tests.comparing import run_sql

NUM_CLUSTERS = 6
CHECKED_JOBS = []


def parametrize_jobs(*jobs):
    """Parametrize a test over the given jobs and over generated and hand-built datasets."""
    CHECKED_JOBS.extend(jobs)
    parametrize_datasets = pytest.mark.parametrize(
        "data_set", ["medium", "odd", "lonely"]
    )
    return lambda test: parametrize_datasets(pytest.mark.parametrize("job", jobs)(test))


@pytest.fixture
def rows(result) -> pd.DataFrame:
    return result.to_pandas()


def sort_and_check_keys(
    actual: pd.DataFrame, expected: pd.DataFrame, key: str = "user_id"
) -> pd.DataFrame:
    """Return ``actual`` indexed and sorted by ``key``, asserting its index matches ``expected``."""
    indexed = actual.set_index(key).sort_index()
    assert list(indexed.index) == list(expected.index)
    return indexed


def get_recommended_metric(data_dir: str, space: str) -> str:
    advice = run_sql(data_dir, advice_sql.RECOMMENDED_METRICS).to_pandas()
    return advice.set_index("space").metric[space]


@cache
def medoid_labels(spark, data_dir: str, space: str) -> dict[str, pd.Series]:
    """Fit ``kmedoids`` for each metric and label every customer with their nearest medoid."""
    context = JobContext(spark, data_dir, DEFAULTS)
    labels = {}
    load_vectors = brute.purchases
    distance_fn = brute.purchase_distances
    feature_space = context.purchases
    if space == "profile":
        load_vectors = brute.profiles
        distance_fn = brute.profile_distances
        feature_space = context.profiles
    for metric, model in kmedoids(feature_space, METRICS, NUM_CLUSTERS).items():
        ids = load_vectors(data_dir).index
        medoid_distances = distance_fn(data_dir, metric)[
            :, ids.get_indexer(model.customers["user_id"])
        ]
        labels[metric] = pd.Series(medoid_distances.round(12).argmin(axis=1), ids)
    return labels


def assert_all_clusters_used(vectors: np.ndarray, labels: np.ndarray) -> None:
    labels_by_vector = pd.Series(labels).groupby([row.tobytes() for row in vectors])
    assert (labels_by_vector.nunique() == 1).all()
    assert set(labels) == set(range(min(NUM_CLUSTERS, labels_by_vector.ngroups)))


def assert_kmeans_quality(vectors, labels, manhattan: bool = False) -> np.ndarray:
    """Check convergence and cost, and return each customer's distance to their assigned centre."""
    vectors = np.asarray(vectors)
    labels = np.asarray(labels, int)
    assert_all_clusters_used(vectors.round(9), labels)
    centres = (
        pd.DataFrame(vectors).groupby(labels).agg("median" if manhattan else "mean")
    )
    centre_distances = brute.distances(
        centres, "manhattan" if manhattan else "euclidean", vectors
    )
    assigned_distances = centre_distances[labels, np.arange(len(labels))]
    assert np.mean(assigned_distances <= centre_distances.min(axis=0) + 1e-9) >= 0.98
    cost = np.sum(assigned_distances ** (1 if manhattan else 2))
    assert (
        cost <= 1.25 * brute.best_kmeans_cost(vectors, NUM_CLUSTERS, manhattan) + 1e-9
    )
    return assigned_distances


def assert_clustering_reduces_cost(matrix: np.ndarray, labels: pd.Series) -> None:
    assert labels.between(0, NUM_CLUSTERS - 1).all()
    single_cluster_cost = matrix.sum(axis=1).min()
    best_reduction = single_cluster_cost - brute.best_medoid_cost(matrix, NUM_CLUSTERS)
    assert (
        single_cluster_cost - brute.medoid_cost(matrix, labels)
        >= 0.75 * best_reduction - 1e-6
    )


def assert_medoid_quality(
    matrix: np.ndarray, actual: pd.DataFrame, metric: str
) -> np.ndarray:
    """Check ``medoid_id`` assignments and cost, and return each customer's medoid distance."""
    medoids = np.unique(actual.medoid_id)
    assert len(medoids) == min(
        NUM_CLUSTERS, len(np.unique((matrix < 1e-12).argmax(axis=1)))
    )
    medoid_distances = matrix[:, actual.index.get_indexer(medoids)]
    assert (medoids[medoid_distances.round(9).argmin(axis=1)] == actual.medoid_id).all()
    cost = medoid_distances.min(axis=1).sum()
    best_cost = brute.best_medoid_cost(matrix, NUM_CLUSTERS)
    assert cost <= 1.05 * best_cost + 1e-6
    if metric in ("cosine", "jaccard"):
        assert len(actual) - cost >= 0.9 * (len(actual) - best_cost)
    return medoid_distances.min(axis=1)


def validate_and_get_neighbour_distances(
    actual: pd.DataFrame, key: str, ids: pd.Index, matrix: np.ndarray
):
    """Validate top-10 neighbour lists and return their distances and the exact k-NN distances."""
    k = min(10, len(ids) - 1)
    actual = actual.assign(tie=actual.distance.round(9)).sort_values(
        [key, "tie", "neighbour_id"]
    )
    assert list(actual[key]) == list(ids.repeat(k))
    assert list(actual.neighbour_rank) == list(range(1, k + 1)) * len(ids)
    assert (actual[key] != actual.neighbour_id).all()
    assert not actual.duplicated([key, "neighbour_id"]).any()
    pair_distances = matrix[
        ids.get_indexer(actual[key]), ids.get_indexer(actual.neighbour_id)
    ]
    assert_allclose(actual.distance, pair_distances, atol=1e-9)
    return pair_distances.reshape(len(ids), k), np.sort(matrix, axis=1)[:, 1 : k + 1]


@parametrize_jobs(quality.approx_distinct_counts)
def test_approx_distinct_counts_are_within_tolerance(rows, data_dir):
    sql = f"""
        WITH {shared_sql.LINES}
        SELECT
            if(grouping(department) = 1, 'all', 'department') AS scope, department, count(*),
            count(DISTINCT user_id), count(DISTINCT order_id), count(DISTINCT product_id)
        FROM lines GROUP BY ROLLUP (department)
    """
    actual, exact = (
        pdf.set_index(["scope", "department"]).sort_index()
        for pdf in (rows, run_sql(data_dir, sql).to_pandas())
    )
    assert actual.index.equals(exact.index)
    assert list(actual.line_count) == list(exact.iloc[:, 0])
    assert (
        abs(actual.to_numpy() - exact.to_numpy())
        <= np.maximum(0.05 * exact.to_numpy(), 2)
    ).all()


@parametrize_jobs(features.approx_feature_quantiles)
def test_feature_quantiles_are_within_rank_tolerance(rows, data_dir):
    assert len(rows) == 5 * len(DEFAULT_FEATURES)
    for feature, percent, value in rows.itertuples(index=False):
        values = brute.features(data_dir)[feature].dropna()
        if values.empty:
            assert np.isnan(value)
        else:
            assert np.isclose(values, value, rtol=1e-12).any()
            assert 100 * np.mean(values < value - 1e-12) <= percent + 0.1
            assert 100 * np.mean(values <= value + 1e-12) >= percent - 0.1


@parametrize_jobs(distances.distance_quantiles)
def test_distance_quantiles_are_within_rank_tolerance(rows, data_dir):
    assert len(rows) == (20 if len(brute.purchases(data_dir)) > 1 else 0)
    for metric, actual in rows.sort_values("percent").groupby("metric"):
        matrix = brute.purchase_distances(data_dir, metric)
        values = matrix[np.tri(len(matrix), k=-1, dtype=bool)].round(9)
        assert actual.distance.is_monotonic_increasing
        for percent, distance in zip(actual.percent, actual.distance.round(9)):
            assert 100 * np.mean(values < distance) <= percent + 1
            assert 100 * np.mean(values <= distance) >= percent - 1


@parametrize_jobs(distances.purchase_mahalanobis)
def test_purchase_mahalanobis_is_exact(result, data_dir):
    flags = brute.common_purchases(data_dir)
    whitened = dict(zip(flags.index, brute.whiten(flags)))
    query_pairs = run_sql(
        data_dir, "SELECT * FROM customer_pairs ORDER BY pair_id"
    ).to_pylist()
    for pair, actual in zip(
        query_pairs, result.sort_by("pair_id").to_pylist(), strict=True
    ):
        a = whitened.get(pair["id_a"])
        b = whitened.get(pair["id_b"])
        both_exist = a is not None and b is not None
        distance = (
            pytest.approx(np.linalg.norm(a - b), rel=1e-9, abs=1e-9)
            if both_exist
            else None
        )
        assert actual == {**pair, "distance": distance}


@parametrize_jobs(neighbours.approx_mahalanobis_neighbours)
def test_profile_neighbours_meet_recall_threshold(rows, data_dir):
    ids = brute.profiles(data_dir).index
    matrix = brute.profile_distances(data_dir, "mahalanobis")
    approx_distances, exact_distances = validate_and_get_neighbour_distances(
        rows, "user_id", ids, matrix
    )
    assert (
        np.sum(approx_distances <= exact_distances[:, -1:] + 1e-9)
        >= 0.9 * approx_distances.size
    )


@parametrize_jobs(neighbours.approx_jaccard_neighbours)
def test_purchase_neighbour_similarity_is_close_to_exact_knn(rows, data_dir):
    ids = brute.purchases(data_dir).index
    matrix = brute.purchase_distances(data_dir, "jaccard")
    approx_distances, exact_distances = validate_and_get_neighbour_distances(
        rows, "user_id", ids, matrix
    )
    assert np.sum(1 - approx_distances) >= 0.8 * np.sum(1 - exact_distances)


@parametrize_jobs(uploads.approx_cosine_neighbours)
def test_upload_neighbours_meet_recall_threshold(rows, data_dir):
    valid_uploads = brute.load_uploads(data_dir)
    assert set(rows.upload_id) <= set(valid_uploads)
    for upload_id, vectors in valid_uploads.items():
        actual = rows[rows.upload_id == upload_id]
        matrix = brute.distances(vectors, "cosine")
        approx_distances, exact_distances = validate_and_get_neighbour_distances(
            actual, "row_id", vectors.index, matrix
        )
        assert (
            np.sum(approx_distances <= exact_distances[:, -1:] + 1e-9)
            >= 0.8 * approx_distances.size
        )


@parametrize_jobs(neighbours.approx_similar_pairs)
def test_approx_similar_pairs_have_high_recall_and_no_false_positives(rows, data_dir):
    keys = ["id_a", "id_b"]
    expected = (
        run_sql(data_dir, neighbours_sql.SIMILAR_PAIRS)
        .to_pandas()
        .set_index(keys)
        .distance
    )
    actual = rows.set_index(keys).distance
    assert actual.index.is_unique and len(actual) >= 0.9 * len(expected)
    assert_allclose(actual, expected[actual.index], atol=1e-12)


@parametrize_jobs(
    segments.kmeans_segments, segments.manhattan_segments, segments.mahalanobis_segments
)
def test_profile_segments_converge_with_low_cost(job, rows, data_dir):
    vectors = brute.profiles(data_dir)
    actual = sort_and_check_keys(rows, vectors)
    if job is segments.mahalanobis_segments:
        vectors = brute.whiten(vectors)
    assigned_distances = assert_kmeans_quality(
        vectors, actual.cluster, job is segments.manhattan_segments
    )
    assert_allclose(actual.distance, assigned_distances, atol=1e-9)


@parametrize_jobs(segments.cosine_segments)
def test_cosine_segments_converge_with_high_similarity(rows, data_dir):
    flags = brute.purchases(data_dir)
    actual = sort_and_check_keys(rows, flags)
    cosines = 1 - brute.purchase_distances(data_dir, "cosine")
    assert_all_clusters_used(
        np.packbits(flags.to_numpy(bool), axis=1), actual.cluster.to_numpy()
    )
    similarities = brute.direction_similarities(cosines, actual.cluster.to_numpy())
    assigned_similarities = similarities[np.arange(len(actual)), actual.cluster]
    assert_allclose(actual.distance, 1 - assigned_similarities, atol=1e-9)
    assert np.mean(assigned_similarities >= similarities.max(axis=1) - 1e-9) >= 0.98
    assert assigned_similarities.sum() >= 0.9 * brute.best_direction_similarity(
        cosines, NUM_CLUSTERS
    )


@parametrize_jobs(segments.jaccard_segments, stream_segment_assignment)
def test_jaccard_medoids_are_near_optimal(job, rows, data_dir):
    flags = brute.purchases(data_dir)
    matrix = brute.purchase_distances(data_dir, "jaccard")
    actual = sort_and_check_keys(rows, flags)
    assert_allclose(
        actual.distance, assert_medoid_quality(matrix, actual, "jaccard"), atol=1e-12
    )
    if job is segments.jaccard_segments:
        assert list(actual.cluster) == list(
            np.unique(actual.medoid_id, return_inverse=True)[1]
        )
    else:
        assert list(actual.product_count) == list(flags.sum(axis=1))


@parametrize_jobs(segments.segment_top_products)
def test_top_products_are_ranked_by_share_gap(rows, data_dir):
    flags = brute.purchases(data_dir)
    medoids = np.unique(rows.medoid_id)
    matrix = brute.purchase_distances(data_dir, "jaccard")
    labels = matrix[:, flags.index.get_indexer(medoids)].argmin(axis=1)
    catalog = run_sql(
        data_dir, "SELECT product_id, product_name FROM products"
    ).to_pydict()
    product_names = dict(zip(*catalog.values()))
    for cluster, actual in rows.sort_values("product_rank").groupby("cluster"):
        buyers = flags[labels == cluster].sum().astype(int)
        gaps = buyers / np.sum(labels == cluster) - flags.sum().astype(int) / len(flags)
        top_ids = (-gaps[buyers > 0]).round(9).sort_values(kind="stable").index[:10]
        assert list(actual.product_id) == list(top_ids) and list(actual.buyers) == list(
            buyers[top_ids]
        )
        assert list(actual.product_name) == [
            product_names.get(product) for product in top_ids
        ]
        assert set(actual.medoid_id) == {medoids[cluster]}
        assert_allclose(actual.share_gap, gaps[top_ids], atol=1e-12)


@parametrize_jobs(segments.segment_profiles, stream_segment_learning)
def test_segment_centres_and_sizes_cover_all_customers(job, rows, data_dir):
    vectors = brute.profiles(data_dir)
    centres = rows[list(DEFAULT_FEATURES)]
    assert sorted(rows.cluster) == list(
        range(min(NUM_CLUSTERS, len(vectors.drop_duplicates())))
    )
    assert rows.customers.sum() == len(vectors)
    assert_allclose(rows.customers @ centres, vectors.sum(), rtol=1e-9)
    scale = (
        vectors.std().where(lambda s: s > 0, 1)
        if job is segments.segment_profiles
        else 1
    )
    centre_distances = brute.distances(centres / scale, "euclidean", vectors / scale)
    sizes = np.bincount(centre_distances.argmin(axis=0), minlength=len(rows))
    assert (abs(sizes - rows.customers) <= 0.02 * len(vectors)).all()
    best_cost = brute.best_kmeans_cost((vectors / scale).to_numpy(), NUM_CLUSTERS)
    assert np.sum(centre_distances.min(axis=0) ** 2) <= 1.25 * best_cost + 1e-9


@parametrize_jobs(segments.cluster_count_sweep)
def test_cluster_count_sweep_costs_are_exact_and_near_optimal(rows, data_dir):
    vectors = brute.profiles(data_dir)
    assert set(rows.k) == set(range(2, min(10, len(vectors.drop_duplicates())) + 1))
    for k, actual in rows.sort_values("cluster").groupby("k"):
        squared_distances = (
            brute.distances(actual[list(DEFAULT_FEATURES)], "euclidean", vectors) ** 2
        )
        labels = squared_distances.argmin(axis=0)
        assert list(actual.cluster) == list(range(k))
        assert list(actual.customers) == list(np.bincount(labels, minlength=k))
        assert_allclose(
            actual.cost,
            np.bincount(labels, squared_distances.min(axis=0), k),
            atol=1e-9,
        )
        assert (
            actual.cost.sum()
            <= 1.25 * brute.best_kmeans_cost(vectors.to_numpy(), k) + 1e-9
        )


@parametrize_jobs(segments.sample_model_scoring)
def test_scoring_with_full_sample_yields_valid_kmeans_clustering(rows, data_dir):
    actual = sort_and_check_keys(rows, brute.profiles(data_dir))
    assigned_distances = assert_kmeans_quality(brute.profiles(data_dir), actual.cluster)
    assert actual.in_sample.all()
    assert_allclose(actual.distance, assigned_distances, atol=1e-9)


@parametrize_jobs(segments.segment_migration)
def test_migration_assigns_customers_to_nearest_existing_centre(rows, data_dir):
    old_profiles = brute.profiles(data_dir)
    new_profiles = (
        run_sql(data_dir, features_sql.REFRESHED_FEATURES)
        .to_pandas()
        .set_index("user_id")
    )
    new_profiles = new_profiles.sort_index()[list(DEFAULT_FEATURES)].fillna(
        old_profiles.mean()
    )
    actual = sort_and_check_keys(rows, new_profiles)
    old_labels = sort_and_check_keys(
        actual.dropna().reset_index(), old_profiles
    ).cluster_before
    assert_kmeans_quality(old_profiles, old_labels)
    new_labels = brute.distances(
        old_profiles.groupby(old_labels).mean(), "euclidean", new_profiles
    ).argmin(axis=0)
    assert list(actual.cluster_after) == list(new_labels)
    assert actual.moved.equals(
        actual.cluster_before.notna() & (actual.cluster_before != new_labels)
    )


@parametrize_jobs(atlas.atlas_projection)
def test_atlas_projection_matches_pca(rows, data_dir):
    vectors = brute.profiles(data_dir)
    assert_allclose(
        sort_and_check_keys(rows, vectors),
        brute.principal_coordinates(vectors),
        atol=1e-8,
    )


@parametrize_jobs(atlas.atlas_density)
def test_atlas_density_matches_grid_cell_counts_and_means(rows, data_dir):
    points = pd.DataFrame(brute.principal_coordinates(brute.profiles(data_dir)))
    cells = points.groupby([np.floor(points[0]), np.floor(points[1])])
    actual = rows.set_index(["cell_x", "cell_y"]).sort_index()
    assert actual.customers.to_dict() == cells.size().to_dict()
    assert_allclose(actual[["mean_x", "mean_y"]], cells.mean(), atol=1e-8)


@parametrize_jobs(atlas.atlas_extract)
def test_atlas_extract_returns_first_customers_in_sampling_order(rows, data_dir):
    vectors = brute.profiles(data_dir)
    sql = f"SELECT user_id FROM ({features_sql.CUSTOMER_FEATURES}) ORDER BY "
    sampled_ids = run_sql(data_dir, f"{sql}{shared_sql.draw_order()} LIMIT 5000")[
        "user_id"
    ].to_numpy()
    expected = pd.DataFrame(brute.principal_coordinates(vectors), vectors.index).loc[
        np.sort(sampled_ids)
    ]
    assert_allclose(
        sort_and_check_keys(rows, expected)[["x", "y"]], expected, atol=1e-8
    )


@parametrize_jobs(atlas.purchase_atlas)
def test_purchase_atlas_matches_pca_up_to_sign(rows, data_dir):
    flags = brute.purchases(data_dir)
    centred = (flags - flags.mean()).to_numpy()
    gram = (centred @ centred.T).astype(float)
    basis = np.random.default_rng(0).normal(size=(len(gram), 20))
    for _ in range(40):
        basis = np.linalg.qr(gram @ basis)[0]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram @ basis)
    pca_scores = (basis @ eigenvectors * np.sqrt(eigenvalues.clip(0))).T[::-1]
    for actual, expected in zip(
        sort_and_check_keys(rows, flags).to_numpy().T, pca_scores
    ):
        error = min(
            np.linalg.norm(actual - expected), np.linalg.norm(actual + expected)
        )
        assert (
            abs(actual.mean()) < 1e-9
            and error <= 0.02 * np.linalg.norm(expected) + 1e-9
        )


@parametrize_jobs(atlas.tsne_atlas)
def test_tsne_embedding_preserves_neighbourhoods(rows, data_dir):
    vectors = brute.profiles(data_dir)
    embedding = sort_and_check_keys(rows, vectors).to_numpy()
    matrix = brute.distances(brute.standardize(vectors), "euclidean")
    assert np.isfinite(embedding).all()
    assert brute.mean_map_rank(matrix, embedding) <= 10 + 0.05 * len(vectors)


@parametrize_jobs(uploads.segment_uploads)
def test_each_upload_is_clustered_and_embedded_with_its_recommended_metric(
    rows, data_dir
):
    advice = (
        run_sql(data_dir, uploads_sql.UPLOAD_METRICS).to_pandas().set_index("upload_id")
    )
    assert list(rows.metric) == list(advice.metric[rows.upload_id])
    for upload_id, vectors in brute.load_uploads(data_dir).items():
        actual = sort_and_check_keys(
            rows[rows.upload_id == upload_id], vectors, "row_id"
        )
        matrix = brute.distances(vectors, advice.metric[upload_id])
        embedding = actual[["x", "y"]]
        assert np.isfinite(embedding).all(axis=None)
        assert (
            actual.cluster.groupby(vectors.apply(tuple, axis=1)).nunique() == 1
        ).all()
        assert_clustering_reduces_cost(matrix, actual.cluster)
        assert brute.mean_map_rank(matrix, embedding.to_numpy()) <= 10 + 0.25 * len(
            actual
        )
