"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its *minimiser* is the smallest hash among its
short word n-grams. Identical windows share a minimiser, as do most adjacent ones. Each *run* of
windows with the same minimiser is shuffled to that minimiser's bucket as a single string. Within a
bucket, windows are sorted to group duplicates and compared as text, so the result is exact.

Two measures limit skew from frequent text. First, identical runs are deduplicated before the
shuffle, so only the earliest document's string is sent. Second, an initial pass detects buckets
overloaded by a minimiser that occurs in many distinct runs; their windows are partitioned by the
full window hash instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from basketspace.llm.corpus import (
    apply_chunked_udf,
    document_id,
    sort_documents_within_partitions,
    map_chunks,
    store,
    count_text_bytes,
    text_or_empty,
)
from basketspace.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    PackedShuffle,
    bucket_count,
    assign_buckets,
)
from basketspace.llm.words import (
    SpacedWords,
    Words,
    counts_to_offsets,
    covered,
    to_binary_array,
    hash_strings,
    join_strings,
    build_list_array,
    owners,
    concat_ranges,
    raw_bytes,
    duplicate_mask,
    run_offsets,
    segment_sums,
    window_hashes,
)
from basketspace.operators.tasks import Arrays, to_column_dict
from basketspace.sources.workspace import materialize

WINDOW = 13
MINIMISER = 4
# Bytes of input text per bucket. Runs overlap, so a bucket receives about three times as much.
BUCKET_BYTES = 5 << 19
# A bucket is skewed if its estimated load exceeds this multiple of the mean.
CROWDED = 2
# ``variant`` is a hash of the text, used to distinguish rows with the same id.
RUNS_SCHEMA = "doc_id bigint, variant int, start int, windows int, words binary"
SPANS_SCHEMA = "doc_id bigint, variant int, start int, end int"
DEDUP_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>, kept_text string"


def deduplicate_substrings(
    documents: DataFrame, window: int = WINDOW, keep_layout: bool = False
) -> DataFrame:
    """Remove every word covered by a window that also occurs under a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    half-open word spans, ``kept_text`` and the original row as ``document``. Remaining words are
    joined with single spaces, or retain their trailing whitespace if ``keep_layout`` is set.

    Windows are matched against the original input, not the deduplicated text. Duplicates within a
    document or between rows with the same id are kept. Nothing is removed from texts shorter than a
    window, and null text is treated as empty. Rows with a null id are excluded from matching.
    """
    spans = _find_duplicate_spans(documents, window).groupBy("doc_id", "variant")
    spans = store(spans.agg(collect_set(struct("start", "end")).alias("spans")))
    text_hash = F.hash(text_or_empty()).alias("variant")
    keyed_df = documents.select(document_id(), text_hash, struct("*").alias("document"))
    input_cols = text_or_empty("document.text"), col("spans")
    result_col = apply_chunked_udf(
        partial(_cut, keep_layout), DEDUP_RESULT_SCHEMA, *input_cols
    ).alias("cut")
    joined_df = keyed_df.join(spans, ["doc_id", "variant"], "left")
    return joined_df.select("doc_id", result_col, "document").select(
        "doc_id", "cut.*", "document"
    )


def _find_duplicate_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping spans that cover all words to remove."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    num_buckets = bucket_count(
        documents.sparkSession, count_text_bytes(documents), BUCKET_BYTES
    )
    splitter = _RunSplitter(window, num_buckets)
    splitter = replace(splitter, crowded=_find_skewed_buckets(documents, splitter))
    shuffle = PackedShuffle(RUNS_SCHEMA, num_buckets, combine=_deduplicate_runs)
    keyed_df = sort_documents_within_partitions(documents).withColumn(
        "variant", F.hash("text")
    )
    packed_df = map_chunks(
        keyed_df,
        lambda chunk: shuffle.pack(splitter.runs(chunk)),
        PACKED_RECORDS_SCHEMA,
    )
    return shuffle.deliver(
        packed_df, partial(_find_bucket_duplicates, window), SPANS_SCHEMA
    )


def _find_skewed_buckets(documents: DataFrame, splitter: _RunSplitter) -> np.ndarray:
    """Collect the skewed bucket ids, always fewer than 1/``CROWDED`` of the capped bucket count."""
    loads_df = map_chunks(
        documents.select(text_or_empty()), splitter.loads, "bucket int, load double"
    )
    loads_df = materialize(loads_df.groupBy("bucket").agg(F.sum("load").alias("load")))
    mean_load = (loads_df.agg(F.sum("load")).first()[0] or 0) / splitter.buckets
    return (
        loads_df.filter(col("load") > CROWDED * mean_load)
        .toArrow()["bucket"]
        .to_numpy()
    )


@dataclass(frozen=True)
class _RunSplitter:
    """Splits a chunk of documents into runs and assigns each run to a bucket."""

    window: int
    buckets: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def runs(self, chunk: pa.RecordBatch) -> Arrays:
        words = Words.of(chunk["text"])
        rows, starts, window_counts, bucket_ids = self._cut(
            words, hash_strings(words.flat)
        )
        spaced_words = SpacedWords.of(words.flat)
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "variant": chunk["variant"].take(rows),
            "start": starts - words.offsets[rows],
            "windows": window_counts,
            "words": spaced_words.stretches(
                starts, window_counts + self.window - 1, layers=self.window
            ),
            "bucket": bucket_ids,
        }

    def loads(self, chunk: pa.RecordBatch) -> Arrays:
        """Estimate the number of words per bucket, counting identical runs once."""
        words = Words.of(chunk["text"])
        hashes = hash_strings(words.flat)
        _, starts, window_counts, bucket_ids = self._cut(words, hashes)
        lengths = window_counts + self.window - 1
        prefix_sums = np.cumsum(hashes)
        run_hashes = (
            prefix_sums[starts + lengths - 1] - prefix_sums[starts] + hashes[starts]
        )
        distinct_runs = np.unique(run_hashes, return_index=True)[1]
        distinct_buckets, inverse = np.unique(
            bucket_ids[distinct_runs], return_inverse=True
        )
        return {
            "bucket": distinct_buckets,
            "load": np.bincount(inverse, lengths[distinct_runs]),
        }

    def _cut(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row index, first word index, window count and bucket of each run."""
        rows, starts = words.windows(self.window)
        ngram_size = min(MINIMISER, self.window)
        ngram_hashes = window_hashes(hashes, ngram_size)
        num_positions = max(len(hashes) - self.window + 1, 0)
        shifted = (
            ngram_hashes[shift : shift + num_positions]
            for shift in range(self.window - ngram_size + 1)
        )
        keys = reduce(np.minimum, shifted)[starts]
        if len(self.crowded):
            is_skewed = np.isin(assign_buckets(keys, self.buckets), self.crowded)
            keys[is_skewed] = window_hashes(hashes, self.window)[starts[is_skewed]]
        boundaries = run_offsets(rows, keys)
        run_starts = boundaries[:-1]
        return (
            rows[run_starts],
            starts[run_starts],
            np.diff(boundaries),
            assign_buckets(keys[run_starts], self.buckets),
        )


def _deduplicate_runs(runs: pa.RecordBatch, reach: int) -> Arrays:
    """Clear the text of runs that also occur in an earlier document.

    These runs need no further comparison, so any bucket in the current range can emit their spans.
    """
    doc_ids = runs["doc_id"].to_numpy()
    bucket_ids = runs["bucket"].to_numpy()
    is_duplicate = _has_earlier_duplicate(
        pc.dictionary_encode(runs["words"]).indices, doc_ids
    )
    rebalanced_buckets = (
        bucket_ids - bucket_ids % reach + assign_buckets(doc_ids, reach)
    )
    return to_column_dict(runs) | {
        "words": pc.if_else(is_duplicate, b"", runs["words"]),
        "bucket": np.where(is_duplicate, rebalanced_buckets, bucket_ids),
    }


def _has_earlier_duplicate(codes: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Flag texts, identified by integer ``codes``, that also occur under a smaller ``doc_id``."""
    codes = codes.to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(codes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_bucket_duplicates(window: int, runs: pa.RecordBatch) -> Arrays:
    """Return one bucket's duplicate spans: already deduplicated runs, plus matches in the rest.

    Windows are sorted by fingerprint, and those that share a fingerprint are then sorted by text.
    """
    words = SpacedWords.from_stretches(runs["words"])
    has_words = pc.binary_length(runs["words"]).to_numpy() > 0
    counts = runs["windows"].to_numpy() * has_words
    run_indices = owners(counts)
    positions = concat_ranges(0, counts)
    window_starts = (
        counts_to_offsets(counts + (window - 1) * has_words)[run_indices] + positions
    )
    candidates = np.flatnonzero(
        duplicate_mask(words.fingerprints(window_starts, window))
    )
    ranks = pc.rank(
        words.stretches(window_starts[candidates], window, layers=window),
        tiebreaker="dense",
    )
    duplicates = candidates[
        _has_earlier_duplicate(
            ranks, runs["doc_id"].to_numpy()[run_indices[candidates]]
        )
    ]
    run_indices = run_indices[duplicates]
    positions = positions[duplicates]
    boundaries = run_offsets(run_indices, positions - np.arange(len(positions)))
    duplicate_runs = np.flatnonzero(~has_words)
    run_indices = np.concatenate([run_indices[boundaries[:-1]], duplicate_runs])
    window_counts = np.concatenate(
        [np.diff(boundaries), runs["windows"].to_numpy()[duplicate_runs]]
    )
    starts = runs["start"].to_numpy()[run_indices] + np.pad(
        positions[boundaries[:-1]], (0, len(duplicate_runs))
    )
    return {
        "doc_id": runs["doc_id"].take(run_indices),
        "variant": runs["variant"].take(run_indices),
        "start": starts,
        "end": starts + window_counts + window - 1,
    }


def _cut(keep_layout: bool, texts: pa.Array, spans: pa.ListArray) -> Arrays:
    words = Words.of(texts)
    text_offsets = words.offsets[owners(spans.value_lengths().fill_null(0).to_numpy())]
    starts, ends = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    is_removed = covered(starts, ends, len(words.flat))
    rows = words.rows
    n_removed = segment_sums(is_removed, words.offsets)
    boundaries = run_offsets(rows, is_removed)
    merged_starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    merged_ends = boundaries[1:][is_removed[boundaries[:-1]]]
    span_bounds = [
        pa.array(bound - words.offsets[rows[merged_starts]], pa.int32())
        for bound in (merged_starts, merged_ends)
    ]
    merged_spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    if keep_layout:
        deduped_texts = _remove_words(texts, is_removed)
    else:
        deduped_texts = join_strings(
            words.flat.filter(~is_removed), words.counts - n_removed, " "
        )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": build_list_array(
            merged_spans, np.bincount(rows[merged_starts], minlength=len(texts))
        ),
        "kept_text": deduped_texts,
    }


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from each text."""
    data, offsets = raw_bytes(texts)
    in_word = np.append((data != 0x20) & ((data < 0x09) | (data > 0x0D)), False)
    is_boundary = in_word & ~np.roll(in_word, 1)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    keep_mask = np.ones(len(boundaries) - 1, bool)
    keep_mask[in_word[boundaries[:-1]]] = ~is_removed
    new_offsets = counts_to_offsets(np.diff(boundaries) * keep_mask)[
        np.searchsorted(boundaries, offsets)
    ]
    return to_binary_array(
        data[np.repeat(keep_mask, np.diff(boundaries))], new_offsets
    ).view(pa.string())
