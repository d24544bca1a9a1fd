"""Test the no-random-access (NRA) top-k search against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from basketspace.llm.top_k import find_top_k_rows, quantize, top_k
from tests.llm.corpora import to_row_multiset

SCHEMA = "vec_id bigint, embedding array<float>, score string"
matrices = arrays(
    np.int64, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(-2, 2)
)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(matrices, matrices, st.integers(1, 5), st.sampled_from([1, 30_001, 700_000_001]))
def test_top_k_is_exact_with_ties_and_large_magnitudes(queries, vectors, k, scale):
    queries, vectors, k = queries * scale, vectors * scale, min(k, len(vectors))
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k]
    assert np.array_equal(
        np.sort(find_top_k_rows(queries, vectors, k)[0]), np.sort(expected)
    )


def test_scan_terminates_early_when_top_scores_are_well_separated():
    vectors = np.random.default_rng(0).integers(-5, 6, (800, 4))
    vectors[[7, 400]] = [60, -60, 60, 0]
    top_indices, scan_depths = find_top_k_rows(np.array([[3, -1, 2, 0]]), vectors, 2)
    assert top_indices.tolist() == [[7, 400]] and scan_depths.tolist() == [100]


@pytest.mark.parametrize("k", [4, 500])
def test_merged_shards_and_blocks_match_brute_force_ranking(spark, k):
    valid_vectors = (
        np.random.default_rng(1).normal(0, 0.05, (90, 5)).astype(np.float32).tolist()
    )
    valid_vectors += [[0.25] * 5] * 45 + [[], [0.0] * 5, [-1.5, 1024.0], [0.5] * 7]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0], [1e30]]
    rows = [
        *enumerate([*valid_vectors, *invalid_vectors], -9),
        (None, [1.0]),
        (-9, valid_vectors[0]),
        (-6, [9.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    )
    actual_df = top_k(vectors_df.filter("vec_id % 3 = 0"), vectors_df, k, 20, 15)

    quantized = {
        n: [math.floor(64 * x) for x in vector]
        for n, vector in enumerate(valid_vectors, -9)
    }
    expected = Counter()
    for query_id in (n for n in quantized if n % 3 == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in quantized
        }
        del scores[query_id]
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        expected.update(
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        )
    assert to_row_multiset(actual_df) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0], None)]], ids=["no rows", "one row"])
def test_query_without_candidates_returns_no_rows(spark, rows):
    vectors_df = quantize(spark.createDataFrame(rows, SCHEMA))
    assert top_k(vectors_df, vectors_df, 3).collect() == []
