"""Bin-pack tokenized documents into training sequences without splitting documents that fit.

A sequence holds at most two pieces longer than a third of its capacity, so those pieces are paired
by greedy matching. The remaining pieces are placed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram and
its size is bounded by the capacity rather than the corpus size. Spark then numbers the pieces of
each length and joins them to their slots. The result is the same as packing on a single node.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from basketspace.llm.corpus import (
    document_id,
    map_chunks,
    share_cache_per_worker,
    text_or_empty,
)
from basketspace.llm.words import (
    WordCache,
    Words,
    counts_to_offsets,
    to_binary_array,
    join_strings,
    build_list_array,
    owners,
    concat_ranges,
    raw_bytes,
)
from basketspace.operators.tasks import Arrays, arrays_to_dataframe
from basketspace.sources.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Words are encoded in batches of this size, separated by a special token no word can contain.
WORDS_PER_CALL = 256
SEPARATOR = "\n"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces one piece containing only ``eos_id``.
    Every row is treated as a document, including duplicates and rows with a null id.
    """
    get_encoder = share_cache_per_worker(
        documents.sparkSession, _TextEncoder(Tokenizer.from_file(tokenizer_path))
    )

    def split_into_pieces(chunk: pa.RecordBatch) -> Arrays:
        encoded = get_encoder().encode(chunk["text"])
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts), eos_id
        )
        piece_counts = token_counts // capacity + 1
        row_indices = owners(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] + 1 - piece_indices * capacity, capacity
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(ids, counts_to_offsets(lengths)),
        }

    return map_chunks(
        documents.select(text_or_empty(), document_id()),
        split_into_pieces,
        PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each
    get their own slot.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"the length of every piece must be 1 to {capacity}")
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
    slots = arrays_to_dataframe(
        pieces.sparkSession, dict(zip(SlotAllocation._fields, plan.T)), schema
    )
    slot_index = col("number") - col("first_number")
    joined = _number_by_length(pieces).join(broadcast(slots), "length")
    return joined.filter(
        slot_index.between(0, col("sequences") * col("each") - 1)
    ).select(
        "row.*",
        (col("first_sequence") + floor(slot_index / col("each"))).alias("sequence_id"),
        (col("first_offset") + slot_index % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id`` and collect its ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


class SlotAllocation(NamedTuple):
    """Assignment of consecutive equal-length pieces to a range of sequences, ``each`` per sequence."""

    length: int
    first_number: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Compute slot allocations for all pieces from their length histogram."""
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for i, length in enumerate(large_lengths):
        for other_length in large_lengths[i:]:
            if length + other_length <= capacity:
                plan.pair(length, other_length)
        plan.leave_single(length)
    for length in lengths[len(large_lengths) :]:
        plan.best_fit(length)
    return plan.slots


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


class _PackingPlan:
    """Tracks the allocated slots and the open sequence groups, sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[SlotAllocation] = []
        self._waiting = dict(histogram)
        self._capacity = capacity
        self._shelves: list[_SequenceGroup] = []
        self._opened = 0

    def pair(self, length: int, other_length: int) -> None:
        pending = self._waiting
        num_pairs = min(pending[length], pending[other_length]) // (
            2 if other_length == length else 1
        )
        if num_pairs:
            self._keep(
                self._put(self._put(self._open(num_pairs), length), other_length)
            )

    def leave_single(self, length: int) -> None:
        self._keep(self._put(self._open(self._waiting[length]), length))

    def best_fit(self, length: int) -> None:
        """Place all pending pieces of ``length`` using best fit.

        The best-fitting sequence remains the best until no more pieces fit, so it is filled in bulk.
        """
        while num_pending := self._waiting[length]:
            best_index = bisect_left(self._shelves, (length,))
            if best_index < len(self._shelves):
                free_space, first_sequence, num_sequences = self._shelves.pop(
                    best_index
                )
            else:
                free_space, first_sequence, num_sequences = self._open(
                    -(-num_pending // (self._capacity // length))
                )
            per_sequence = min(free_space // length, num_pending)
            num_used = min(num_sequences, num_pending // per_sequence)
            self._keep(
                self._put(
                    _SequenceGroup(free_space, first_sequence, num_used),
                    length,
                    per_sequence,
                )
            )
            self._keep(
                _SequenceGroup(
                    free_space, first_sequence + num_used, num_sequences - num_used
                )
            )

    def _open(self, num_sequences: int) -> _SequenceGroup:
        self._opened += num_sequences
        return _SequenceGroup(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _put(
        self, group: _SequenceGroup, length: int, per_sequence: int = 1
    ) -> _SequenceGroup:
        if group.sequences:
            self._waiting[length] -= group.sequences * per_sequence
            first_number = self._waiting[length]
            offset = self._capacity - group.room
            self.slots.append(
                SlotAllocation(
                    length,
                    first_number,
                    group.first,
                    group.sequences,
                    per_sequence,
                    offset,
                )
            )
        return group._replace(room=group.room - per_sequence * length)

    def _keep(self, group: _SequenceGroup) -> None:
        if group.room and group.sequences:
            insort(self._shelves, group)


def _number_by_length(pieces: DataFrame) -> DataFrame:
    """Assign each ``row`` a zero-based ``number`` among the pieces of the same ``length``.

    Lengths can be heavily skewed, so rows are numbered per shard and offset by earlier shard sizes.
    """
    num_shards = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard")
    sharded = pieces.select("length", shard, struct("*").alias("row"))
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("earlier", shard_offset)
    )
    index_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("row")) - 1
    )
    number = (col("earlier") + index_in_shard).alias("number")
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "length", number, "row"
    )


class _TextEncoder:
    """Encodes texts, caching token ids per word if the tokenizer ignores case and whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._words = tokenizer, None
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = (
            "|".join(rf"\Q{token.content.lower()}\E" for token in special_tokens)
            or "^$"
        )
        probe = pa.array(
            [" It's A\tprobe,\n\nOF  1 2\r\x0b\x0cspaces... and; marks: all! Yes? "]
        )
        words = Words.of(self._simplified(probe)).flat.to_pylist()
        if [id_ for word in words for id_ in self._ids(word)] == self._ids(
            probe[0].as_py()
        ):
            tokenizer.add_special_tokens([SEPARATOR])
            self._words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words is None:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
            )
        words = Words.of(self._simplified(texts))
        return words.concatenate(self._words.look_up(words.flat))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and split off punctuation to reduce the number of distinct words."""
        lowered = pc.ascii_lower(texts)
        data, offsets = raw_bytes(lowered)
        word_ends = 1 + np.flatnonzero(
            (data[:-1] - ord("a") < 26) & (data[1:] < ord("A"))
        )
        punct_positions = word_ends[np.isin(data[word_ends], list(b".,;:!?"))]
        spaced = to_binary_array(
            np.insert(data, punct_positions, ord(" ")),
            offsets + punct_positions.searchsorted(offsets),
        )
        has_special = pc.match_substring_regex(lowered, self._special)
        return pc.if_else(has_special, texts, spaced.view(pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = array("I")
        batch_sizes = np.bincount(np.arange(len(words)) // WORDS_PER_CALL)
        for batch_text in join_strings(words, batch_sizes, SEPARATOR).to_pylist():
            ids.extend(self._ids(batch_text + SEPARATOR))
        separator_positions = np.flatnonzero(
            np.asarray(ids) == self._tokenizer.token_to_id(SEPARATOR)
        )
        return build_list_array(
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )
