"""Test the Jaccard join and substring deduplication against reference implementations."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketspace.llm import corpus, jaccard_join, parcels, substring_dedup
from basketspace.llm.jaccard_join import JaccardJoin, symmetric_difference_lower_bound
from basketspace.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import (
    Rows,
    to_row_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_texts,
    windows,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture
def small_parts(monkeypatch):
    """Simulate a large corpus by forcing many chunks per task and a two-stage shuffle."""
    monkeypatch.setattr(corpus, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)


def make_near_duplicate_rows() -> Rows:
    """Generate near-duplicates of a few base texts using edits, deletions and a shared passage."""
    rng = random.Random(5)
    passage = generate_texts(9, 20)
    texts = [
        generate_texts(seed, length)
        for seed, length in enumerate([3, 9, 14, 40, 60, 90, 150], 10)
    ]
    while len(texts) < 220:
        text = list(rng.choice(texts))
        pos = rng.randrange(len(text) + 1)
        edits = [
            [],
            [],
            [f"edit{len(texts)}"],
            [word.upper() for word in text[pos : pos + 1]],
        ]
        text[pos : pos + rng.choice([0, 1, 1, 3])] = rng.choice([*edits, passage])
        texts.append(text)
    return list(zip(rng.sample(range(100, 1000), len(texts)), map(" ".join, texts)))


def get_shingles(text: str | None, width: int) -> frozenset:
    lowercase_words = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        windows(lowercase_words, min(width, len(lowercase_words)))
        if lowercase_words
        else []
    )


def find_similar_pairs(
    rows: list[tuple[int, frozenset]], threshold_pct: int
) -> list[tuple[int, int, int]]:
    """Return (lower id, higher id, overlap) for each pair that meets the Jaccard threshold."""
    pairs = (
        (a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in combinations(rows, 2)
    )
    matches = (
        (a, b, n)
        for a, b, n, total_size in pairs
        if n and 100 * n >= threshold_pct * (total_size - n)
    )
    return [(min(a, b), max(a, b), n) for a, b, n in matches]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_connected_components_match_brute_force(spark, small_parts, width, percent):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicate_rows(),
        (60, "TWO words"),
        (61, "É"),
        (62, "é"),
        (63, ""),
    ]
    shingle_sets = [
        (doc_id, get_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for a, b, _ in find_similar_pairs(shingle_sets, percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            doc_id: low if old == high else old for doc_id, old in component_ids.items()
        }
    actual_df = JaccardJoin(
        create_documents_df(spark, rows), width, percent
    ).components()
    expected = Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )
    assert (
        to_row_multiset(actual_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_emits_each_edge_between_distinct_shingle_sets_once(spark):
    boundary_rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g"),
    ]
    rows = [*boundary_rows, *make_near_duplicate_rows()]
    canonical_ids = {}
    for doc_id, text in sorted(rows):
        canonical_ids.setdefault(get_shingles(text, 5) or doc_id, doc_id)
    join = JaccardJoin(create_documents_df(spark, rows))
    expected = find_similar_pairs(
        [(i, shingles) for shingles, i in canonical_ids.items() if shingles != i], 80
    )
    assert (1, 2, 4) in expected and to_row_multiset(
        join.links(), "a", "b", "overlap"
    ) == Counter(expected)
    expected_members = Counter(
        (doc_id, canonical_ids[get_shingles(text, 5) or doc_id])
        for doc_id, text in rows
    )
    assert to_row_multiset(join.members(), "doc_id", "set_id") == expected_members


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_map_batches = jaccard_join.map_batches

    def map_batches_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_map_batches(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "map_batches", map_batches_spy)
    text = generate_texts(4, 200)
    rows = [
        (n, " ".join([*text[: n % 200], f"own{n}", *text[n % 200 :]]))
        for n in range(1500)
    ]
    actual_df = JaccardJoin(create_documents_df(spark, rows)).components()
    assert to_row_multiset(actual_df, "component_id") == {(0,): 1500} and sum(
        candidate_counts
    ) < 10 * len(rows)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(x=st.sets(st.integers(0, 30)), y=st.sets(st.integers(0, 30)))
def test_suffix_filter_lower_bound_converges_to_symmetric_difference(x, y):
    bounds = [
        symmetric_difference_lower_bound(np.array(sorted(x)), np.array(sorted(y)), n)
        for n in range(7)
    ]
    assert bounds == sorted(bounds) and bounds[-1] == len(x ^ y)


def remove_repeated_spans(rows: Rows, window: int) -> Counter:
    first_doc_ids, expected = {}, Counter()
    for doc_id, text in sorted(row for row in rows if row[0] is not None and row[1]):
        for ngram in windows(words(text), window):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        ngrams = enumerate(windows(words(text), window) if doc_id is not None else [])
        duplicate_starts = (
            start for start, ngram in ngrams if first_doc_ids[ngram] < doc_id
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        )
        expected[doc_id, len(words(text)), len(removed_positions), kept_text] += 1
    return expected


@pytest.mark.parametrize("window", [13, 6, 1])
def test_removes_only_ngrams_seen_in_earlier_documents(spark, small_parts, window):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicate_rows(),
        (70, "echo " * 13),
        (71, "echo\n" * 12),
    ]
    actual_rows = deduplicate_substrings(
        create_documents_df(spark, rows), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in actual_rows
    )
    assert actual == remove_repeated_spans(rows, window)
    for row in actual_rows:
        remaining_words = words(row.document.text)
        for span in reversed(row.removed):
            del remaining_words[span.start : span.end]
        assert remaining_words == words(row.kept_text)


def test_detects_skew_from_common_phrase_and_deduplicates_exactly(spark):
    def make_text(doc_id: int) -> str:
        context_words = [f"w{doc_id % 290}_{pos}" for pos in range(9)]
        return " ".join(
            [
                *context_words[:4],
                "one very common line of words in them all",
                *context_words[4:],
            ]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    documents_df = create_documents_df(spark, rows)
    assert len(
        substring_dedup._find_skewed_buckets(
            documents_df, substring_dedup._RunSplitter(13, 8)
        )
    )
    actual = to_row_multiset(
        deduplicate_substrings(documents_df),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_text",
    )
    assert actual == remove_repeated_spans(rows, 13)


def test_distinguishes_ngrams_differing_only_in_middle_word(spark):
    prefix = " ".join(generate_texts(1, 6))
    suffix = " ".join(generate_texts(2, 6))
    rows = [(doc_id, f"{prefix} w{doc_id % 80:02} {suffix}") for doc_id in range(100)]
    actual = to_row_multiset(
        deduplicate_substrings(create_documents_df(spark, rows)), "doc_id", "n_removed"
    )
    assert actual == Counter((doc_id, 13 * (doc_id >= 80)) for doc_id in range(100))


def test_keep_layout_preserves_whitespace_outside_removed_spans(spark):
    rows = [
        (1, "b c d"),
        (2, "  a\n\nb  c\nd e\té\n"),
        (3, "b c d "),
        (4, None),
        (5, " x"),
    ]
    actual_df = deduplicate_substrings(
        create_documents_df(spark, rows), window=3, keep_layout=True
    )
    expected = {1: "b c d", 2: "  a\n\ne\té\n", 3: "", 4: "", 5: " x"}
    assert dict(actual_df.select("doc_id", "kept_text").collect()) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_or_blank_corpus(spark, rows):
    documents_df = create_documents_df(spark, rows)
    components = to_row_multiset(
        JaccardJoin(documents_df).components(), "doc_id", "n_shingles", "component_id"
    )
    assert components == Counter((doc_id, 0, doc_id) for doc_id, _ in rows)
    deduplicated = to_row_multiset(
        deduplicate_substrings(documents_df), "doc_id", "kept_text"
    )
    assert deduplicated == Counter((doc_id, "") for doc_id, _ in rows)
