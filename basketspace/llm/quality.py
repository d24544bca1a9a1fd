"""Quality filtering with count heuristics and a hashed n-gram likelihood ratio (Xie et al., 2023).

Word unigrams, word bigrams and word-shape bigrams are hashed into a fixed number of buckets. One
multinomial over the buckets is fitted on trusted texts and another on the full raw corpus. A
document's score is the mean log-likelihood ratio of its n-grams: near zero if it resembles the
trusted texts, and more negative the more it uses n-grams they lack. Only bucket counts are
shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketspace.llm.corpus import (
    apply_chunked_udf,
    iter_chunks,
    document_id,
    sample_labelled_texts,
    configure_arrow_batch_size,
    map_texts,
    text_or_empty,
)
from basketspace.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    covered,
    hash_strings,
    mix64,
    raw_bytes,
    duplicate_mask,
    segment_sums,
    window_hashes,
)
from basketspace.operators.tasks import Arrays

NUM_HASH_BUCKETS = 1 << 16
MAX_TRUSTED_DOCUMENTS = 50_000
# Smooth the trusted distribution with the raw one. The mixture weight caps the penalty for any one
# n-gram, and the per-bucket pseudocount stops a small trusted sample from rejecting all other text.
RAW_FRACTION = 0.01
PRIOR_PER_BUCKET = 2
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# A word's shape is the class of its first and last byte. Unlisted bytes share a default class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    SYMBOLS,
)
QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """Scores documents using per-bucket log ratios of trusted to raw corpus probability."""

    log_ratios: np.ndarray
    limits: QualityThresholds = QualityThresholds()

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        thresholds: QualityThresholds = QualityThresholds(),
    ) -> QualityModel:
        """Fit on all texts in both DataFrames. With no trusted texts, all log ratios are zero."""
        raw_counts = _count_hashed_ngrams(raw_df) + 1
        trusted_counts = _count_hashed_ngrams(trusted_df)
        raw_probs = raw_counts / raw_counts.sum()
        prior = PRIOR_PER_BUCKET * NUM_HASH_BUCKETS
        ratios = (trusted_counts / raw_probs + prior) / (trusted_counts.sum() + prior)
        return cls(np.log(RAW_FRACTION + (1 - RAW_FRACTION) * ratios), thresholds)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the :meth:`verdict` per row, including duplicates and null ids."""
        return map_texts(documents, self._judge_chunk, QUALITY_RESULT_SCHEMA)

    def verdict(self, text: str | Column = "text") -> Column:
        """Return a struct column with the text's quality metrics and ``kept`` flag.

        ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
        duplicate an earlier line, and ``n_repeat_words`` counts words covered by a 5-gram that
        occurs more than once in the text. ``base_failed`` flags texts that are too short or too
        repetitive. Other texts are kept if ``log_ratio`` meets the threshold. Null or blank text
        has all-zero metrics and fails.
        """
        return apply_chunked_udf(
            self._judge_chunk, QUALITY_RESULT_SCHEMA, text_or_empty(text)
        )

    def _judge_chunk(self, texts: pa.Array) -> Arrays:
        words, thresholds = Words.of(texts), self.limits
        hashes = hash_strings(words.flat)
        n_words = words.counts
        rows, bucket_ids = _hash_ngrams(words, hashes)
        log_ratio_sums = np.bincount(rows, self.log_ratios[bucket_ids], len(texts))
        log_ratio = log_ratio_sums / np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )
        n_repeat_words = _count_repeated_words(words, hashes)
        is_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        data, offsets = raw_bytes(texts)
        symbol_positions = np.flatnonzero(_build_byte_class_table([SYMBOLS])[data])
        return {
            "n_words": n_words,
            "word_chars": segment_sums(
                pc.utf8_length(words.flat).to_numpy(), words.offsets
            ),
            "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= thresholds.min_log_ratio),
            "log_ratio": log_ratio,
        }


def sample_trusted_texts(
    documents: DataFrame, labels: DataFrame, limit: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Sample up to ``limit`` documents whose ``quality`` label is 1."""
    trusted_ids_df = labels.filter(col("quality") == 1).select(document_id()).distinct()
    return sample_labelled_texts(documents, trusted_ids_df, limit)


def _count_hashed_ngrams(documents: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASH_BUCKETS, np.int64)
        for batch in filter(len, batches):
            for chunk in iter_chunks(batch):
                words = Words.of(chunk["text"])
                _, bucket_ids = _hash_ngrams(words, hash_strings(words.flat))
                counts += np.bincount(bucket_ids, minlength=NUM_HASH_BUCKETS)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    configure_arrow_batch_size(documents.sparkSession)
    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_partition, "slot bigint, count bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["slot"].to_numpy(), totals["count"].to_numpy(), NUM_HASH_BUCKETS
    )


def _hash_ngrams(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each unigram, bigram and word-shape bigram."""
    data, offsets = raw_bytes(words.flat)
    classes = _build_byte_class_table(BYTE_CLASSES)
    shape_hashes = mix64(
        classes[data[offsets[:-1]]] * 16 + classes[data[offsets[1:] - 1]] + 1
    )
    rows, starts = words.windows(2)
    bigram_hashes = [
        window_hashes(unigrams, 2)[starts] for unigrams in (hashes, shape_hashes)
    ]
    bucket_ids = np.concatenate([hashes, *bigram_hashes]) & NUM_HASH_BUCKETS - 1
    return np.concatenate([words.rows, rows, rows]), bucket_ids.view(np.int64)


def _build_byte_class_table(classes: tuple[bytes, ...] | list[bytes]) -> np.ndarray:
    """Build a lookup table mapping each byte to its 1-based class id, or 0 if it has none."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    rows, starts = words.windows(REPEAT_WINDOW)
    keys = (
        window_hashes(hashes, REPEAT_WINDOW)[starts]
        + rows.view(np.uint64) * GOLDEN_RATIO_64
    )
    starts = starts[duplicate_mask(keys)]
    return segment_sums(
        covered(starts, starts + REPEAT_WINDOW, len(hashes)), words.offsets
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.values), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = pc.dictionary_encode(lines.values.filter(has_word)).indices.to_numpy()
    keys = np.sort(rows << 32 | codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
