"""The set similarity join finds all matching pairs with shuffle volume linear in its input size."""

import numpy as np
import pyarrow as pa
import pytest

from basketspace.functions.batches import SetBatch
from basketspace.functions.prefixes import PrefixSearch, JaccardThreshold
from basketspace.operators import set_join
from basketspace.sources.workspace import materialize


def generate_overlapping_sets(count: int) -> list[list[int]]:
    """Generate distinct sets over a small catalog, sorted by size, with many near-duplicates."""
    rng = np.random.default_rng(5)
    base_sets = [rng.integers(0, 90, size) for size in rng.integers(1, 45, count // 4)]
    subsets = (base[rng.random(len(base)) < 0.8].tolist() for base in base_sets * 4)
    sets = {frozenset([*items, int(rng.integers(90))]) for items in subsets}
    return sorted(map(sorted, sets), key=lambda items: (len(items), items))


def compute_expected_pairs(
    sets: list[list[int]], similarity: float
) -> set[tuple[int, int, int]]:
    indicators = np.array([np.isin(np.arange(90), items) for items in sets]).astype(
        float
    )
    overlaps = indicators @ indicators.T
    sizes = indicators.sum(axis=1)
    a, b = np.nonzero(
        np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= similarity, 1)
    )
    return set(zip(a, b, overlaps[a, b]))


@pytest.mark.parametrize(("similarity", "min_size"), [(0.5, 10), (0.8, 4), (0.3, 1)])
def test_splitting_buckets_within_task_finds_all_pairs(similarity, min_size):
    sets = [items for items in generate_overlapping_sets(700) if len(items) >= min_size]
    batch = SetBatch.from_arrow(pa.array(sets))
    search = PrefixSearch(
        batch, batch.sizes, JaccardThreshold(similarity, min_size), 4, 0.1
    )
    for chunks in (search.starting_below(90), search.within(np.zeros(len(sets), int))):
        assert {
            pair for chunk in chunks for pair in zip(*chunk)
        } == compute_expected_pairs(sets, similarity)


def test_slicing_hot_products_finds_all_pairs_without_materializing_entries(
    spark, monkeypatch
):
    sets = [items for items in generate_overlapping_sets(400) if len(items) >= 10]
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(set_join, "materialize", materialize_spy)
    monkeypatch.setattr(set_join, "ENTRIES_PER_GROUP", 16)
    sets_df = spark.createDataFrame(list(enumerate(sets)), ["user_id", "items"])
    pairs = set_join.exact_lookalikes(sets_df, 0.5, 10).links.collect()
    assert sorted(pair[:3] for pair in pairs) == sorted(
        compute_expected_pairs(sets, 0.5)
    )
    assert sum(row_counts) == len(sets)


def test_slicing_hot_lsh_bands_preserves_results(spark, monkeypatch):
    sets = [items for items in generate_overlapping_sets(60) if len(items) >= 10]
    sets_df = spark.createDataFrame(list(enumerate(sets)), ["user_id", "items"])
    baseline = set_join.approximate_lookalikes(sets_df, 0.5, 10, seed=1).links.collect()
    monkeypatch.setattr(set_join, "ENTRIES_PER_GROUP", 2)
    sliced = set_join.approximate_lookalikes(sets_df, 0.5, 10, seed=1).links.collect()
    expected = compute_expected_pairs(sets, 0.5)
    assert sorted(sliced) == sorted(baseline)
    assert {pair[:3] for pair in baseline} <= expected and len(baseline) >= 0.9 * len(
        expected
    )


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of set replicas that each search shuffles to its groups."""
    counts, original_entries = [], set_join._entries

    def entries_spy(*args):
        entries_df = original_entries(*args)
        counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(set_join, "_entries", entries_spy)
    return counts


def test_replication_factor_does_not_grow_with_product_frequency(
    spark, monkeypatch, sent
):
    monkeypatch.setattr(set_join, "ENTRIES_PER_GROUP", 16)
    rng = np.random.default_rng(2)
    sets = [sorted(rng.choice(300, 4, replace=False).tolist()) for _ in range(40_000)]
    for count in (10_000, 40_000):
        sets_df = spark.createDataFrame(
            pa.table({"user_id": range(count), "items": sets[:count]})
        )
        set_join.exact_lookalikes(sets_df, 0.5, 4)
    assert sent[1] < 1.2 * 4 * sent[0]


@pytest.mark.parametrize(("similarity", "min_size"), [(0.5, 10), (0.8, 2), (0.3, 1)])
def test_splitting_hot_product_buckets_finds_all_pairs(
    spark, monkeypatch, similarity, min_size
):
    monkeypatch.setattr(set_join, "ENTRIES_PER_GROUP", 12)
    monkeypatch.setattr(set_join, "MAX_SLICES", 1)
    sets = [items for items in generate_overlapping_sets(240) if len(items) >= min_size]
    sets_df = spark.createDataFrame(list(enumerate(sets)), ["user_id", "items"])
    pairs = set_join.exact_lookalikes(sets_df, similarity, min_size).links.collect()
    assert sorted(pair[:3] for pair in pairs) == sorted(
        compute_expected_pairs(sets, similarity)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_duplicate_sets_are_detected_without_materializing_items(
    spark, monkeypatch, broadcasts
):
    session, has_items_column = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k" if broadcasts else -1)

    def materialize_spy(df):
        has_items_column.append("items" in df.columns)
        return materialize(df)

    monkeypatch.setattr(set_join, "materialize", materialize_spy)
    sets = [items for items in generate_overlapping_sets(80) if len(items) >= 10]
    all_sets = [*sets, *sets[:9], [1], [1]]
    sets_df = session.createDataFrame(list(enumerate(all_sets)), ["user_id", "items"])
    result = set_join.exact_lookalikes(sets_df, 0.5, 10, list_everyone=True)
    expected_members = [
        (i, all_sets.index(items), len(items)) for i, items in enumerate(all_sets)
    ]
    assert sorted(map(tuple, result.members.collect())) == expected_members
    assert sorted(pair[:3] for pair in result.links.collect()) == sorted(
        compute_expected_pairs(sets, 0.5)
    )
    assert has_items_column == ([False] if broadcasts else [False, True])


def test_lsh_bands_share_one_set_replica_per_group(spark, sent):
    sets = [items for items in generate_overlapping_sets(200) if len(items) >= 10]
    sets_df = spark.createDataFrame(list(enumerate(sets)), ["user_id", "items"])
    pairs = set_join.approximate_lookalikes(sets_df, 0.5, 10, seed=1).links.collect()
    expected = compute_expected_pairs(sets, 0.5)
    assert {pair[:3] for pair in pairs} <= expected and len(pairs) >= 0.9 * len(
        expected
    )
    assert sent == [len(sets)]
