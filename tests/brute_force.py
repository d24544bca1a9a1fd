"""Brute-force reference implementations of the vector computations, following the definitions."""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import pandas as pd

from basketspace.plans import features_sql, shared_sql, uploads_sql
from tests.comparing import run_sql

RIDGE = 1e-5


@cache
def features(data_dir: str) -> pd.DataFrame:
    df = run_sql(data_dir, features_sql.CUSTOMER_FEATURES).to_pandas()
    return df.set_index("user_id").sort_index().astype(float)


def profiles(data_dir: str) -> pd.DataFrame:
    return features(data_dir).fillna(features(data_dir).mean()).fillna(0)


@cache
def purchases(data_dir: str) -> pd.DataFrame:
    """Return the dense binary user-product purchase matrix."""
    pairs = run_sql(data_dir, f"WITH {shared_sql.SETS} SELECT * FROM bought")
    users, rows = np.unique(pairs["user_id"], return_inverse=True)
    products, columns = np.unique(pairs["product_id"], return_inverse=True)
    matrix = np.zeros((len(users), len(products)), np.float32)
    matrix[rows, columns] = 1
    return pd.DataFrame(matrix, users, products)


def common_purchases(data_dir: str) -> pd.DataFrame:
    matrix = purchases(data_dir)
    return matrix.loc[:, matrix.sum() * 100 >= len(matrix)].astype(float)


def favourite_departments(data_dir: str) -> pd.Series:
    sql = f"""
        WITH {shared_sql.LINES}
        SELECT user_id, department FROM lines
        WHERE user_id IS NOT NULL AND department IS NOT NULL GROUP BY user_id, department
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, department) = 1
    """
    return (
        run_sql(data_dir, sql).to_pandas().set_index("user_id").department.sort_index()
    )


def load_uploads(data_dir: str) -> dict[int, pd.DataFrame]:
    sql = f"WITH {uploads_sql.USABLE_ROWS} SELECT * FROM usable ORDER BY row_id"
    groups = run_sql(data_dir, sql).to_pandas().groupby("upload_id")
    return {
        upload_id: pd.DataFrame(np.stack(rows.vec), rows.row_id)
        for upload_id, rows in groups
    }


def standardize(vectors) -> np.ndarray:
    vectors = pd.DataFrame(vectors)
    stddevs = vectors.std().where(vectors.max() > vectors.min())
    return ((vectors - vectors.mean()) / stddevs).fillna(0).to_numpy()


def covariance(vectors) -> np.ndarray:
    centred = np.asarray(vectors - vectors.mean(axis=0))
    return centred.T @ centred / max(len(centred) - 1, 1)


def whiten(vectors) -> np.ndarray:
    cholesky_factor = np.linalg.cholesky(
        covariance(vectors) + RIDGE * np.eye(vectors.shape[1])
    )
    return np.linalg.solve(
        cholesky_factor, np.asarray(vectors - vectors.mean(axis=0)).T
    ).T


def distances(vectors, metric: str, targets=None) -> np.ndarray:
    """Return pairwise distances from dense ``vectors`` to ``targets`` (default: ``vectors``)."""
    if metric == "mahalanobis":
        return distances(whiten(vectors), "euclidean")
    vectors = np.asarray(vectors, float)
    targets_t = np.ascontiguousarray(
        np.asarray(vectors if targets is None else targets, float).T
    )
    nonzero = targets_t != 0
    norms = np.linalg.norm(targets_t, axis=0)

    def compute_row(a: np.ndarray) -> np.ndarray:
        if metric == "euclidean":
            return np.sqrt(((targets_t - a) ** 2).sum(axis=0))
        if metric == "manhattan":
            return np.abs(targets_t - a).sum(axis=0)
        if metric == "jaccard":
            return ((a != 0) ^ nonzero).sum(axis=0) / ((a != 0) | nonzero).sum(
                axis=0
            ).clip(1)
        if not a.any():
            return (norms > 0).astype(float)
        scale = np.linalg.norm(a) * np.where(norms > 0, norms, 1)
        return (1 - (targets_t * a).sum(axis=0) / scale).round(14)

    return np.array([compute_row(a[:, None]) for a in vectors])


@lru_cache(maxsize=6)
def profile_distances(data_dir: str, metric: str) -> np.ndarray:
    return distances(profiles(data_dir), metric)


@cache
def _overlaps(data_dir: str) -> np.ndarray:
    matrix = purchases(data_dir).to_numpy()
    return (matrix @ matrix.T).astype(float)


def purchase_distances(data_dir: str, metric: str) -> np.ndarray:
    if metric == "mahalanobis":
        whitened = whiten(common_purchases(data_dir))
        gram = whitened @ whitened.T
        squared_dists = np.diag(gram)[:, None] + np.diag(gram) - 2 * gram
        return np.sqrt(np.where(squared_dists > 1e-8, squared_dists, 0))
    intersection_sizes = _overlaps(data_dir)
    p = np.diag(intersection_sizes)[:, None]
    q = np.diag(intersection_sizes)
    if metric == "cosine":
        return 1 - intersection_sizes / np.sqrt(p * q)
    if metric == "jaccard":
        return 1 - intersection_sizes / (p + q - intersection_sizes)
    return (p + q - 2 * intersection_sizes) ** (0.5 if metric == "euclidean" else 1)


def silhouettes(dist_matrix: np.ndarray, labels) -> np.ndarray:
    """Return each point's silhouette score, or NaN if there are fewer than two clusters."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    if len(clusters) < 2:
        return np.full(len(assignments), np.nan)
    membership = np.eye(len(clusters))[assignments]
    sums = dist_matrix @ membership
    sizes = membership.sum(axis=0)
    scores = []
    for row, cluster in zip(sums, assignments):
        a = row[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(row / sizes, cluster).min()
        scores.append(
            (b - a) / max(a, b) if sizes[cluster] > 1 and max(a, b) > 0 else 0
        )
    return np.array(scores)


def best_kmeans_cost(vectors: np.ndarray, count: int, manhattan: bool = False) -> float:
    """Return the lowest cost across multiple k-means++ initializations."""

    def compute_costs(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [(abs(vectors - c) ** (1 if manhattan else 2)).sum(1) for c in centroids]
        )

    rng = np.random.default_rng(0)
    centroid_fn = np.median if manhattan else np.mean
    best_cost = np.inf
    for _ in range(12):
        centroids = [rng.choice(vectors)]
        while (
            len(centroids) < count
            and (min_costs := compute_costs(centroids).min(axis=0)).any()
        ):
            centroids.append(rng.choice(vectors, p=min_costs / min_costs.sum()))
        for _ in range(20):
            labels = compute_costs(centroids).argmin(axis=0)
            centroids = [
                centroid_fn(vectors[labels == label], axis=0)
                for label in np.unique(labels)
            ]
        best_cost = min(best_cost, compute_costs(centroids).min(axis=0).sum())
    return best_cost


def best_direction_similarity(cosines: np.ndarray, count: int) -> float:
    """Return the highest total cosine similarity across random restarts of spherical k-means."""
    rng = np.random.default_rng(0)
    best_similarity = 0.0
    for _ in range(4):
        labels = cosines[rng.choice(len(cosines), count)].argmax(axis=0)
        for _ in range(25):
            similarities = direction_similarities(cosines, labels)
            labels = similarities.argmax(axis=1)
        best_similarity = max(best_similarity, similarities.max(axis=1).sum())
    return best_similarity


def direction_similarities(cosines: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each unit vector's cosine similarity to each cluster centroid."""
    membership = (labels[:, None] == np.unique(labels)).astype(float)
    dot_products = cosines @ membership
    return dot_products / np.sqrt((dot_products * membership).sum(axis=0))


def best_medoid_cost(dist_matrix: np.ndarray, count: int) -> float:
    """Return the k-medoids cost at a local optimum, where no single medoid swap improves it."""
    dist_matrix = dist_matrix.astype(np.float32)
    medoids = []
    cost = np.inf
    while True:
        for _ in range(count):
            medoids = medoids[-(count - 1) :]
            swap_costs = np.minimum(
                dist_matrix, dist_matrix[medoids].min(axis=0, initial=np.inf)
            ).sum(axis=1)
            medoids.append(swap_costs.argmin())
        if swap_costs.min() >= cost * (1 - 1e-4):
            return float(swap_costs.min())
        cost = swap_costs.min()


def medoid_cost(dist_matrix: np.ndarray, labels) -> float:
    """Return the total distance from each point to the medoid of its cluster."""
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    return (
        np.where(membership, dist_matrix @ membership.astype(float), np.inf)
        .min(axis=0)
        .sum()
    )


def mean_map_rank(dist_matrix: np.ndarray, embedding: np.ndarray) -> float:
    """Return the mean original-distance rank of each point's ten nearest embedding neighbours."""
    ranks = []
    for point in range(len(embedding)):
        embedded_dists = np.delete(np.hypot(*(embedding - embedding[point]).T), point)
        original_dists = np.delete(dist_matrix[point], point).round(9)
        neighbour_dists, sorted_dists = original_dists[
            np.argsort(embedded_dists, kind="stable")[:10]
        ], np.sort(original_dists)
        left, right = (
            np.searchsorted(sorted_dists, neighbour_dists, side)
            for side in ("left", "right")
        )
        ranks.extend((left + right + 1) / 2)
    return float(np.mean(ranks or [0]))


def principal_coordinates(vectors) -> np.ndarray:
    components = np.linalg.eigh(covariance(vectors))[1][:, [-1, -2]]
    components *= np.sign(
        components[np.abs(components).round(12).argmax(axis=0), [0, 1]]
    )
    return np.asarray(vectors - vectors.mean(axis=0)) @ components


def adjusted_rand(labels_a, labels_b) -> float:
    """Compute the adjusted Rand index from the pairs co-clustered by each labelling and by both."""

    def same_cluster_fraction(*labels) -> float:
        sizes = np.unique(np.column_stack(labels), axis=0, return_counts=True)[1]
        return (sizes * (sizes - 1)).sum() / max(len(labels_a) * (len(labels_a) - 1), 1)

    a = same_cluster_fraction(labels_a)
    b = same_cluster_fraction(labels_b)
    both = same_cluster_fraction(labels_a, labels_b)
    return 1.0 if a == b == both else (both - a * b) / ((a + b) / 2 - a * b)
