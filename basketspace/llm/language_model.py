"""Score documents by cross-entropy difference (Moore and Lewis 2010).

Two bigram models are trained, one on the target texts and one on the whole corpus. Both use the
same vocabulary, count cut-off and interpolated absolute discounting. A document's score is its mean
per-token loss under the target model minus that under the background model, so lower scores mean
closer to the target. The background model is trained on the documents it scores, so it uses
leave-one-out bigram counts.

Frequent words and bigrams are capped in number and sent to every task, which also keeps hot keys
out of the shuffle. The remaining words and bigrams stay in distributed tables that grow with the
corpus; each block of documents looks up only the distinct words and bigrams it contains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright, when

from basketspace.llm.corpus import (
    iter_chunks,
    document_id,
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
    Words,
    to_binary_array,
    hash_strings,
    raw_bytes,
    run_offsets,
    segment_sums,
)
from basketspace.operators.ranking import with_running_total
from basketspace.operators.tasks import (
    Arrays,
    to_column_dict,
    map_batches,
    map_cogroups,
    schema_ddl,
)
from basketspace.sources.workspace import materialize, temporary_table

MAX_WORDS = 1_000_000
MAX_FREQUENT_BIGRAMS = 1_000_000
MIN_COUNT = 2
DISCOUNT = 0.7
# Bytes of input text per bigram shuffle bucket.
BUCKET_BYTES = 4 << 20
# Reserved word ids. ``RARE_WORD_ID`` replaces the second word of bigrams too rare to be modelled.
BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
WORD_BITS = 31
RARE_WORD_ID = (1 << WORD_BITS) - 1
MODELS = ("target", "background")
BIGRAM_COUNTS_SCHEMA = "bigram bigint, target bigint, background bigint"
WORD_IDS_SCHEMA = "hash bigint, word int"
WORD_STATS_SCHEMA = "word bigint, target bigint, target_kept double, background bigint, background_kept double"
ENCODED_SCHEMA = "ids binary, doc_id bigint, address bigint"
SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"
SENTINEL_ID = -1
# Parquet's default codec compresses word ids poorly.
ID_CODEC = "zstd"


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    max_words: int = MAX_WORDS,
    max_frequent_bigrams: int = MAX_FREQUENT_BIGRAMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both losses (nats per token) and their difference, ``score``.

    Tokens are the lowercased words plus an end-of-text token. The vocabulary contains every word
    that occurs at least twice in ``target``, however many there are; both models treat other words
    as unknown. ``max_words`` and ``max_frequent_bigrams`` cap the lookup data sent to every task.
    They affect how the work is distributed, not the result.

    Every row is counted and scored, including duplicates and rows with a null id. A null or blank
    text consists of the end-of-text token only. If ``target`` is empty, its model is uniform.
    """
    if not 0 < max_words <= RARE_WORD_ID - FIRST_WORD:
        raise ValueError(f"max_words must be 1 to {RARE_WORD_ID - FIRST_WORD}")
    target = store(
        target.select(text_or_empty(), lit(None).cast("bigint").alias("doc_id"))
    )
    total_bytes = count_text_bytes(documents) + count_text_bytes(target)
    buckets = bucket_count(documents.sparkSession, total_bytes, BUCKET_BYTES)
    vocabulary = _vocabulary(target, max_words)
    corpus = _encode(
        documents.select(text_or_empty(), document_id()), vocabulary, buckets
    )
    counts = store(
        _count_bigrams(_encode(target, vocabulary, buckets), corpus, buckets)
    )
    word_stats = materialize(_compute_word_stats(counts))
    first_rare = FIRST_WORD + len(vocabulary.frequent)
    token_totals = [total or 0 for total in word_stats.agg(*map(F.sum, MODELS)).first()]
    frequent_word_stats = word_stats.where(col("word") < first_rare).toArrow()
    models = [
        _BigramModel.of(name, frequent_word_stats, first_rare, total + vocabulary.size)
        for name, total in zip(MODELS, token_totals)
    ]
    modelled = counts.where(col("bigram").bitwiseAND(RARE_WORD_ID) != RARE_WORD_ID)
    is_frequent = col("background") > token_totals[1] / max_frequent_bigrams
    frequent_bigrams = modelled.where(is_frequent).toArrow()
    get_rare_words = partial(_rare_words, first_rare)
    get_rare_bigrams = partial(
        _rare_bigrams, pd.Index(frequent_bigrams["bigram"].to_numpy())
    )
    word_shuffle = PackedShuffle(WORD_STATS_SCHEMA, buckets)
    bigram_shuffle = PackedShuffle(BIGRAM_COUNTS_SCHEMA, buckets, by_byte=True)
    blocks = corpus.select("ids", "address")
    word_responses = _lookup_by_block(
        blocks,
        get_rare_words,
        word_stats.where(col("word") >= first_rare),
        word_shuffle,
    )
    bigram_responses = _lookup_by_block(
        blocks, get_rare_bigrams, modelled.where(~is_frequent), bigram_shuffle
    )
    responses = word_responses.withColumn("is_word", lit(True)).union(
        bigram_responses.select("*", lit(False))
    )

    def score(block: pa.Table, packed: pa.Table) -> Arrays:
        rare_word_stats = word_shuffle.open(packed.filter(packed["is_word"]))
        rare_bigrams = pa.table(
            bigram_shuffle.open(packed.filter(pc.invert(packed["is_word"])))
        )
        bigram_counts = pa.concat_tables(
            [frequent_bigrams, rare_bigrams.select(frequent_bigrams.column_names)]
        )
        return _score_block(block, bigram_counts, rare_word_stats, models)

    return map_cogroups(corpus, responses, ["address"], score, SCORES_SCHEMA)


def _word_hashes(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts))
    return words, hash_strings(words.flat).view(np.int64)


@dataclass(frozen=True)
class _Vocabulary:
    """Hashes of the ``frequent`` words in id order, and a hash-to-id table for the ``rare`` words.

    ``size`` is the total number of ids, including reserved ones.
    """

    frequent: pd.Index
    rare: DataFrame
    size: int


def _vocabulary(target: DataFrame, max_words: int) -> _Vocabulary:
    """Assign ids to words seen at least ``MIN_COUNT`` times; at most ``max_words`` are frequent."""

    def count_words(chunk: pa.RecordBatch) -> Arrays:
        words, counts = np.unique(_word_hashes(chunk["text"])[1], return_counts=True)
        return {"word": words, "count": counts}

    counts = map_chunks(target, count_words, "word bigint, count bigint").groupBy(
        "word"
    )
    counts = store(counts.agg(F.sum("count").alias("count")))
    threshold = max((counts.agg(F.sum("count")).first()[0] or 0) / max_words, MIN_COUNT)
    frequent = counts.where(col("count") >= threshold).toArrow()
    ordered = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    rare = counts.where((col("count") >= MIN_COUNT) & (col("count") < threshold))
    size = FIRST_WORD + len(frequent) + rare.count()
    if size > RARE_WORD_ID:
        raise OverflowError(f"{size} words do not fit into ids of {WORD_BITS} bits")
    rare = rare.select(lit(0).alias("all"), col("word").alias("hash"))
    word_id = (FIRST_WORD + len(frequent) + col("before")).cast("int").alias("word")
    rare = with_running_total(rare, ["all"], ["hash"], lit(1)).select("hash", word_id)
    return _Vocabulary(pd.Index(ordered["word"].to_numpy()), rare, size)


def _encode(texts: DataFrame, vocabulary: _Vocabulary, buckets: int) -> DataFrame:
    """Encode each text as word ids plus an end token; ``address`` identifies its scoring block."""
    response_shuffle = PackedShuffle(WORD_IDS_SCHEMA, buckets)

    def resolve_rare_ids(block: pa.Table, packed: pa.Table) -> Arrays:
        lookup = response_shuffle.open(packed)
        hashes, first_indices = np.unique(lookup["hash"].to_numpy(), return_index=True)
        word_ids = np.append(lookup["word"].to_numpy()[first_indices], UNKNOWN)
        index, parts = pd.Index(hashes), []
        for batch in filter(len, block.to_batches()):
            ids, offsets = _ids(batch)
            ids = ids.copy()
            ids[ids == UNKNOWN] = word_ids[
                index.get_indexer(_get_pending_hashes(batch))
            ]
            parts.append(to_binary_array(ids, offsets))
        return to_column_dict(block.drop_columns("pending")) | {
            "ids": pa.chunked_array(parts)
        }

    encode_frequent = partial(_encode_frequent, vocabulary.frequent, buckets)
    with temporary_table(
        map_chunks(texts, encode_frequent, f"{ENCODED_SCHEMA}, pending binary"),
        ID_CODEC,
    ) as staged:
        responses = _lookup_by_block(
            staged.select("pending", "address"),
            _get_pending_hashes,
            vocabulary.rare,
            response_shuffle,
        )
        return store(
            map_cogroups(
                staged, responses, ["address"], resolve_rare_ids, ENCODED_SCHEMA
            ),
            ID_CODEC,
        )


def _encode_frequent(frequent: pd.Index, buckets: int, chunk: pa.RecordBatch) -> Arrays:
    """Return ``ENCODED_SCHEMA`` rows with infrequent words as unknown and their hashes in ``pending``."""
    words, hashes = _word_hashes(chunk["text"])
    indices = frequent.get_indexer(hashes)
    ids = np.where(indices < 0, UNKNOWN, indices + FIRST_WORD).astype(np.int32)
    ids = np.insert(ids, words.offsets[1:], BOUNDARY)
    missing = np.flatnonzero(indices < 0)
    return {
        "ids": to_binary_array(ids, words.offsets + np.arange(len(chunk) + 1)),
        "doc_id": chunk["doc_id"],
        "address": np.repeat(
            assign_buckets(hashes.sum(keepdims=True), buckets), len(chunk)
        ),
        "pending": to_binary_array(
            hashes[missing], np.searchsorted(missing, words.offsets)
        ),
    }


def _get_pending_hashes(chunk: pa.RecordBatch) -> np.ndarray:
    return raw_bytes(chunk["pending"])[0].view(np.int64)


def _ids(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(chunk["ids"])
    return data.view(np.int32), offsets // 4


def _bigrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed bigrams and text offsets. An end token also starts the next text."""
    ids, offsets = _ids(chunk)
    return np.roll(ids, 1).astype(np.int64) << WORD_BITS | ids, offsets


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[run_offsets(keys)[:-1]]


def _rare_words(first_rare: int, chunk: pa.RecordBatch) -> np.ndarray:
    ids, _ = _ids(chunk)
    return ids[ids >= first_rare].astype(np.int64)


def _rare_bigrams(frequent: pd.Index, chunk: pa.RecordBatch) -> np.ndarray:
    bigrams = _distinct(_bigrams(chunk)[0])
    return bigrams[frequent.get_indexer(bigrams) < 0]


def _count_bigrams(target: DataFrame, corpus: DataFrame, buckets: int) -> DataFrame:
    """Count bigrams for both models and return ``BIGRAM_COUNTS_SCHEMA`` rows.

    Bigrams too rare for both models are aggregated under ``RARE_WORD_ID`` as partial sums.
    """

    def sum_counts(records: Arrays, reach: int = 0) -> Arrays:
        bigrams, inverse = np.unique(records["bigram"], return_inverse=True)
        totals = {
            name: np.bincount(inverse, records[name]).astype(np.int64)
            for name in MODELS
        }
        return {"bigram": bigrams, **totals, "bucket": assign_buckets(bigrams, buckets)}

    shuffle = PackedShuffle(
        BIGRAM_COUNTS_SCHEMA, buckets, combine=sum_counts, by_byte=True
    )

    def count_chunk(model: str, chunk: pa.RecordBatch) -> Arrays:
        bigrams, counts = np.unique(_bigrams(chunk)[0], return_counts=True)
        columns = {name: counts * (name == model) for name in MODELS}
        return shuffle.pack(
            {"bigram": bigrams, **columns, "bucket": assign_buckets(bigrams, buckets)}
        )

    def reduce_counts(records: pa.RecordBatch) -> Arrays:
        totals = sum_counts(records)
        totals["bigram"][
            np.maximum(totals["target"], totals["background"]) < MIN_COUNT
        ] |= RARE_WORD_ID
        return sum_counts(totals)

    target_counts, corpus_counts = (
        map_chunks(
            encoded.select("ids"), partial(count_chunk, model), PACKED_RECORDS_SCHEMA
        )
        for model, encoded in zip(MODELS, (target, corpus))
    )
    return shuffle.deliver(
        target_counts.union(corpus_counts), reduce_counts, BIGRAM_COUNTS_SCHEMA
    )


@dataclass(frozen=True)
class _BigramModel:
    """Context counts and the bigram count mass kept after discounting, for a subset of words.

    ``mass`` is the total token count plus the full vocabulary size (add-one smoothing).
    """

    name: str
    contexts: np.ndarray
    kept: np.ndarray
    mass: int

    @classmethod
    def of(
        cls, name: str, word_stats: pa.Table, num_words: int, mass: int
    ) -> _BigramModel:
        """Build the model for the first ``num_words`` ids, with arrays indexed by word id."""
        ids = word_stats["word"].to_numpy()
        columns = (word_stats[name], word_stats[f"{name}_kept"])
        return cls(
            name,
            *(np.bincount(ids, column.to_numpy(), num_words) for column in columns),
            mass,
        )

    def extended(self, word_stats: pa.RecordBatch) -> _BigramModel:
        """Return a copy of the model with the given words appended to its arrays."""
        contexts = np.append(self.contexts, word_stats[self.name].to_numpy())
        kept = np.append(self.kept, word_stats[f"{self.name}_kept"].to_numpy())
        return _BigramModel(self.name, contexts, kept, self.mass)

    def losses(self, word_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        totals = np.maximum(self.contexts, 1)
        unigrams = (self.contexts + 1) / self.mass
        previous = np.roll(word_indices, 1)
        discounted = np.where(counts >= MIN_COUNT, counts - DISCOUNT, 0)
        return -np.log(
            (discounted + (totals - self.kept)[previous] * unigrams[word_indices])
            / totals[previous]
        )


def _compute_word_stats(counts: DataFrame) -> DataFrame:
    """Return one ``WORD_STATS_SCHEMA`` row per observed word."""
    columns = []
    for name in MODELS:
        is_modelled = (col("bigram").bitwiseAND(RARE_WORD_ID) != RARE_WORD_ID) & (
            col(name) >= MIN_COUNT
        )
        discounted_total = F.sum(
            when(is_modelled, col(name)).otherwise(0)
        ) - DISCOUNT * count_if(is_modelled)
        columns += [F.sum(name).alias(name), discounted_total.alias(f"{name}_kept")]
    return counts.groupBy(shiftright("bigram", WORD_BITS).alias("word")).agg(*columns)


def _lookup_by_block(
    corpus: DataFrame,
    get_keys: Callable[[pa.RecordBatch], np.ndarray],
    table: DataFrame,
    response_shuffle: PackedShuffle,
) -> DataFrame:
    """Look up each block's keys in the first column of ``table`` and return the packed matches."""
    request_shuffle = PackedShuffle(
        f"{schema_ddl(table)}, asker int", response_shuffle.buckets, by_byte=True
    )
    key_col, *value_cols = table.columns

    def pack_requests(chunk: pa.RecordBatch) -> Arrays:
        addresses = chunk["address"].to_numpy()
        blocks = np.unique(addresses)
        keys_per_block = [
            _distinct(get_keys(chunk.filter(addresses == block))) for block in blocks
        ]
        keys = np.concatenate(keys_per_block)
        # Each block also sends itself a placeholder, so it gets a response even with no matches.
        requesters = np.concatenate(
            [np.repeat(blocks, list(map(len, keys_per_block))), blocks]
        )
        buckets = np.concatenate(
            [assign_buckets(keys, request_shuffle.buckets), blocks]
        )
        keys = np.concatenate([keys, np.full(len(blocks), RARE_WORD_ID)])
        zeros = dict.fromkeys(value_cols, np.zeros_like(keys))
        return request_shuffle.pack(
            {key_col: keys, **zeros, "asker": requesters, "bucket": buckets}
        )

    def pack_table_rows(batch: pa.RecordBatch) -> list[Arrays]:
        columns = to_column_dict(batch)
        buckets = assign_buckets(batch[key_col].to_numpy(), request_shuffle.buckets)
        return [
            request_shuffle.pack(
                {
                    **columns,
                    "asker": np.full(len(batch), SENTINEL_ID),
                    "bucket": buckets,
                }
            )
        ]

    def resolve_requests(records: pa.RecordBatch) -> Arrays:
        requesters = records["asker"].to_numpy()
        keys = records[key_col].to_numpy()
        table_indices = np.flatnonzero(requesters == SENTINEL_ID)
        match_indices = pd.Index(keys[table_indices]).get_indexer(keys)
        matched_requests = np.flatnonzero(
            (requesters != SENTINEL_ID) & (match_indices >= 0)
        )
        placeholders = np.flatnonzero(keys == RARE_WORD_ID)
        rows = records.take(
            np.concatenate(
                [table_indices[match_indices[matched_requests]], placeholders]
            )
        )
        columns = to_column_dict(rows)
        return response_shuffle.pack(
            {
                **columns,
                "bucket": requesters[np.concatenate([matched_requests, placeholders])],
            }
        )

    packed = map_chunks(corpus, pack_requests, PACKED_RECORDS_SCHEMA).union(
        map_batches(table, pack_table_rows, PACKED_RECORDS_SCHEMA)
    )
    return response_shuffle.route(
        request_shuffle.deliver(packed, resolve_requests, PACKED_RECORDS_SCHEMA)
    )


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    rare_word_stats: pa.RecordBatch,
    models: list[_BigramModel],
) -> Arrays:
    rare_ids, first_indices = np.unique(
        rare_word_stats["word"].to_numpy(), return_index=True
    )
    first_rare = len(models[0].contexts)
    models = [model.extended(rare_word_stats.take(first_indices)) for model in models]
    known_bigrams, first_indices = np.unique(
        counts["bigram"].to_numpy(), return_index=True
    )
    index, parts = pd.Index(known_bigrams), []
    target_counts, corpus_counts = (
        np.append(counts[name].to_numpy()[first_indices], 0) for name in MODELS
    )
    counts_per_model = target_counts, corpus_counts - 1
    for batch in filter(len, block.to_batches()):
        for chunk in iter_chunks(batch):
            bigrams, offsets = _bigrams(chunk)
            bigram_indices, n_tokens, word_indices = (
                index.get_indexer(bigrams),
                np.diff(offsets),
                bigrams & RARE_WORD_ID,
            )
            is_rare = word_indices >= first_rare
            word_indices[is_rare] = first_rare + np.searchsorted(
                rare_ids, word_indices[is_rare]
            )
            losses = (
                model.losses(word_indices, model_counts[bigram_indices])
                for model, model_counts in zip(models, counts_per_model)
            )
            parts.append(
                [
                    n_tokens,
                    *(
                        segment_sums(loss, offsets, np.float64) / n_tokens
                        for loss in losses
                    ),
                ]
            )
    n_tokens, target_loss, background_loss = map(np.concatenate, zip(*parts))
    return {
        "doc_id": block["doc_id"],
        "n_tokens": n_tokens,
        "target_loss": target_loss,
        "background_loss": background_loss,
        "score": target_loss - background_loss,
    }
