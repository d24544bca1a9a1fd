"""Test the array helpers against pure Python and check bucket routing in the packed shuffle."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketspace.llm import corpus, parcels
from basketspace.llm.words import WordCache, Words, hash_strings, window_hashes
from tests.llm.corpora import windows, words

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
texts = st.lists(st.text("ab \n\t\x00é ", max_size=40), max_size=8)


@deterministic_settings
@given(texts=texts)
def test_splits_words_on_ascii_whitespace(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenized.flat.to_pylist() == [
        word for text in texts for word in words(text)
    ]
    assert list(tokenized.counts) == [len(words(text)) for text in texts]


@deterministic_settings
@given(
    blocks=st.lists(st.lists(st.sampled_from(["aaaaaaaa", "bbbbbbbb", "\x00", "a"])))
)
def test_string_and_window_hashes_are_equal_iff_inputs_are_equal(blocks):
    strings = list(map("".join, blocks))
    hashes = hash_strings(pa.array(strings, pa.string()))
    for keys, values in (
        (hashes, strings),
        (window_hashes(hashes, 3), windows(strings, 3)),
    ):
        assert len(set(keys)) == len(set(values)) == len(set(zip(keys, values)))


def test_cache_computes_each_word_once_until_capacity_is_exceeded():
    cache_misses = []

    def to_uppercase(uncached_words: pa.Array) -> pa.Array:
        cache_misses.extend(uncached_words.to_pylist())
        return pa.compute.utf8_upper(uncached_words)

    cache = WordCache(to_uppercase, capacity=2)
    for letters in ("abab", "bca", "", "ab"):
        actual = cache.look_up(pa.array(list(letters), pa.string()))
        assert actual.to_pylist() == list(letters.upper())
    assert cache_misses == list("abcab")


def test_chunks_cover_every_row_once(monkeypatch):
    monkeypatch.setattr(corpus, "CHUNK_BYTES", 10)
    rows = ["", "a" * 50, "", "bb", "c" * 9, "", ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in corpus.iter_chunks(pa.record_batch({"text": rows}))
    ]
    assert sum(chunks, []) == rows and len(chunks) > 2 and all(chunks)


@pytest.mark.parametrize("fan_out", [512, 4], ids=["one hop", "three hops"])
def test_shuffle_routes_each_record_to_its_bucket(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    shuffle = parcels.PackedShuffle("id bigint", 37)

    def pack_batches(batches):
        for batch in batches:
            packed = shuffle.pack(
                {"id": batch["id"], "bucket": batch["id"].to_numpy() % 37}
            )
            yield pa.record_batch(packed, schema=schema)

    def collect_sorted_ids(records: pa.RecordBatch) -> dict:
        return {"ids": [np.sort(records["id"])]}

    schema = corpus.arrow_schema(parcels.PACKED_RECORDS_SCHEMA)
    packed_df = spark.range(1000, numPartitions=3).mapInArrow(
        pack_batches, parcels.PACKED_RECORDS_SCHEMA
    )
    actual = shuffle.deliver(
        packed_df, collect_sorted_ids, "ids array<bigint>"
    ).collect()
    assert sorted(row.ids for row in actual) == [
        list(range(n, 1000, 37)) for n in range(37)
    ]
