"""Vectorized word splitting, sliding windows and hashing for a chunk of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of several texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. Null and blank texts have no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start index of every ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return owners(counts), concat_ranges(self.offsets[:-1], counts)

    def join(self, start_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join each span of ``counts`` words from ``start_idx`` into a space-separated string."""
        return join_strings(
            self.flat.take(concat_ranges(start_idx, counts)), counts, " "
        )

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate per-word lists into one list per text."""
        return pa.ListArray.from_arrays(lists.offsets.take(self.offsets), lists.values)


@dataclass(frozen=True)
class SpacedWords:
    """Space-terminated words in a single buffer; word ``i`` spans ``starts[i]:starts[i + 1]``.

    A span of words is a contiguous byte range, so it can be read without iterating over its words.
    """

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> SpacedWords:
        padded = pa.concat_arrays([words, pa.array([""], words.type)])
        data, _ = raw_bytes(join_strings(padded, np.array([len(padded)]), " "))
        return cls(data, raw_bytes(words)[1] + np.arange(len(padded)))

    @classmethod
    def from_stretches(cls, spans: pa.Array) -> SpacedWords:
        """Build a word buffer by concatenating spans returned by :meth:`stretches`."""
        data, _ = raw_bytes(spans)
        return cls(data, np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1]))

    def stretches(
        self, start_idx: np.ndarray, counts: np.ndarray | int, layers: int
    ) -> pa.Array:
        """Return the bytes of each ``counts``-word span; ``start_idx`` must be sorted ascending.

        Spans ``layers`` positions apart must not overlap, as each layer is sliced in a single pass.
        """
        bounds = np.column_stack(
            [self.starts[start_idx], self.starts[start_idx + counts]]
        )
        spans_by_layer = [
            np.arange(layer, len(bounds), layers) for layer in range(layers)
        ]
        layer_offsets = (
            np.append(bounds[span_idx], len(self.data)) for span_idx in spans_by_layer
        )
        parts = [
            to_binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))
            for offsets in layer_offsets
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate(spans_by_layer), kind="stable")
        )

    def fingerprints(self, start_idx: np.ndarray, count: int) -> np.ndarray:
        """Fingerprint spans by length and leading and trailing bytes; equal spans always match."""
        starts = self.starts[start_idx]
        ends = self.starts[start_idx + count]
        blocks = _sliding_uint64(self.data)
        n_bytes = np.minimum(ends - starts, 8)
        head, tail = (
            blocks[pos] & LEADING_BYTE_MASKS[n_bytes]
            for pos in (starts, ends - n_bytes)
        )
        return (head * GOLDEN_RATIO_64 + tail) * GOLDEN_RATIO_64 + (ends - starts).view(
            np.uint64
        )


class WordCache:
    """Memoizes ``compute`` per distinct word, resetting once it exceeds ``capacity`` words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = self._results = None

    def look_up(self, words: pa.Array) -> pa.Array:
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._results = words[:0], self._compute(words[:0])
        encoded = pc.dictionary_encode(words)
        cache_hits = pc.index_in(self._words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[cache_hits.drop_null().to_numpy()] = np.flatnonzero(cache_hits.is_valid())
        uncached_words = encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(uncached_words))
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._results.take(slots).take(encoded.indices)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, including the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment delimited by ``offsets``; empty segments sum to zero."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once, computed by sorting."""
    order = np.argsort(values)
    counts = np.diff(run_offsets(values[order]))
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def join_strings(strings: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        build_list_array(strings, counts), pa.scalar(separator, strings.type)
    )


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``strings``, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment of ``values`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and lengths of ``strings``, which must not contain nulls."""
    utf32 = raw_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return (
        np.frombuffer(utf32, "<u4").astype(np.int64),
        pc.utf8_length(strings).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string, in 8-byte blocks."""
    data, offsets = raw_bytes(strings)
    blocks = _sliding_uint64(data)

    def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        leading = blocks[starts] & LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(leading + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = hash_block(starts, lengths)
    multi_block_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[multi_block_idx] - 1) >> 3
    string_idx = np.repeat(multi_block_idx, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_block(
        starts[string_idx] + block_offsets, lengths[string_idx] - block_offsets
    )
    hashes[multi_block_idx] += segment_sums(
        tail_hashes, counts_to_offsets(n_tail_blocks), np.uint64
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes, indexed by the window's start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + count]
    return mix64(combined)
