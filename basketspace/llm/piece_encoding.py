"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each pre-token is split into characters, and every adjacent pair that forms a piece is a merge
candidate. The highest-scoring pair is merged (leftmost on ties), and the two new adjacent pairs
become candidates. Each worker encodes a distinct pre-token only once. No shuffle is required.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from basketspace.llm.corpus import (
    apply_chunked_udf,
    document_id,
    map_texts,
    share_cache_per_worker,
)
from basketspace.llm.piece_vocabulary import SPACE, PieceVocabulary, utf8_lengths
from basketspace.llm.words import (
    WordCache,
    counts_to_offsets,
    code_points,
    join_strings,
    build_list_array,
    owners,
    run_offsets,
    segment_sums,
)
from basketspace.operators.tasks import Arrays

# Pre-tokens up to this length use the vectorized merge; longer ones each use a separate heap.
MAX_VECTORIZED_SYMBOLS = 64
NO_SYMBOL = -1


class LibraryMismatchError(RuntimeError):
    """Raised when output differs from the sentencepiece library, e.g. for user-defined symbols."""


def encode_documents(
    documents: DataFrame, model_file: str, check: bool = True
) -> DataFrame:
    """Return ``doc_id``, each full text's token ``ids`` (no BOS or EOS) and their ``decoded`` text.

    If ``check`` is set, the pre-token ids and decoded texts of every Arrow batch are validated
    against the sentencepiece library. A mismatch fails the job with :class:`LibraryMismatchError`.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    produces no token ids and decodes to an empty string.
    """
    vocabulary = PieceVocabulary(model_file)
    encoder = Encoder(vocabulary, check)
    decoder = Decoder(vocabulary, check)
    get_cache = share_cache_per_worker(
        documents.sparkSession, WordCache(encoder.encode)
    )

    def encode_and_decode(texts: pa.Array) -> Arrays:
        words = vocabulary.pre_tokens(texts)
        ids = words.concatenate(get_cache().look_up(words.flat))
        return {"ids": ids, "decoded": decoder.decode(ids)}

    return map_texts(documents, encode_and_decode, "ids array<int>, decoded string")


def decode_documents(
    encoded_df: DataFrame, model_file: str, check: bool = True
) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null arrays, null ids and control ids produce no text. Each byte that is not part of a valid
    UTF-8 character is replaced with U+FFFD. Out-of-vocabulary ids decode as the unknown piece.
    """
    decoder = Decoder(PieceVocabulary(model_file), check)
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    decoded = apply_chunked_udf(
        lambda id_lists: {"text": decoder.decode(id_lists)}, "text string", ids
    )
    return encoded_df.select(document_id(), decoded["text"].alias("text"))


class Encoder:
    """BPE encoder for pre-tokens. Unknown characters get symbol id vocabulary size + code point."""

    def __init__(self, vocabulary: PieceVocabulary, check: bool):
        self._vocabulary, self._check = vocabulary, check
        char_ids = {
            ord(piece): id_ for piece, id_ in vocabulary.ids.items() if len(piece) == 1
        }
        self._letters = pd.Index(char_ids)
        self._letter_ids = np.array(list(char_ids.values()))
        symbols = {
            char: vocabulary.size + ord(char) for char in set("".join(vocabulary.ids))
        }
        symbols |= vocabulary.ids
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: id_
            for piece, id_ in vocabulary.ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._merges = merges
        self._pairs = pd.Index(merges)
        self._merged = np.array([*merges.values(), NO_SYMBOL])
        # Merge priority is the dense rank by descending score, with NO_SYMBOL ranked last.
        merge_ranks = np.unique(-vocabulary.scores, return_inverse=True)[1]
        self._turns = np.append(merge_ranks, vocabulary.size)

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        char_codes, lengths = code_points(pre_tokens)
        char_idx = self._letters.get_indexer(char_codes)
        symbols = np.where(
            char_idx < 0, self._vocabulary.size + char_codes, self._letter_ids[char_idx]
        )
        offsets = counts_to_offsets(lengths)
        word_indices = owners(lengths)
        is_short = lengths[word_indices] <= MAX_VECTORIZED_SYMBOLS
        symbols[is_short] = self._merge_in_step(
            symbols[is_short], word_indices[is_short]
        )
        for word_idx in np.flatnonzero(lengths > MAX_VECTORIZED_SYMBOLS):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span] = self._merge_with_heap(symbols[span].tolist())
        ids = self._spell(symbols, offsets)
        if self._check:
            self._compare(pre_tokens, ids)
        return ids

    def _merge_in_step(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Merge each word's best pair until none remain; set consumed symbols to ``NO_SYMBOL``."""
        sentinel = len(symbols)
        symbols = np.append(symbols, NO_SYMBOL)
        active = np.arange(sentinel)
        prev_idx = np.arange(-1, sentinel)
        next_idx = np.append(active + 1, sentinel)
        boundaries = run_offsets(word_indices)
        prev_idx[boundaries[:-1]] = next_idx[boundaries[1:] - 1] = sentinel
        candidates = self._piece_of(symbols, symbols[next_idx])
        while len(active):
            boundaries = run_offsets(word_indices[active])
            best = np.minimum.reduceat(
                self._turns[candidates[active]] << 32 | active, boundaries[:-1]
            )
            best &= 0xFFFFFFFF
            can_merge = candidates[best] != NO_SYMBOL
            left = best[can_merge]
            symbols[left], symbols[next_idx[left]] = candidates[left], NO_SYMBOL
            next_idx[left] = next_idx[next_idx[left]]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate([prev_idx[left], left])
            candidates[changed] = self._piece_of(
                symbols[changed], symbols[next_idx[changed]]
            )
            active = active[
                np.repeat(can_merge, np.diff(boundaries))
                & (symbols[active] != NO_SYMBOL)
            ]
        return symbols[:-1]

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word in O(n log n) time using a priority queue."""
        size = len(symbols)
        symbols = [*symbols, NO_SYMBOL]
        prev_idx = list(range(-1, size))
        next_idx = [*range(1, size + 1), size]
        candidates: list[tuple[int, int, int]] = []

        def get_merged_id(left: int) -> int | None:
            return self._merges.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_candidate(left: int) -> None:
            if (piece_id := get_merged_id(left)) is not None:
                heapq.heappush(candidates, (int(self._turns[piece_id]), left, piece_id))

        for left in range(size):
            push_candidate(left)
        while candidates:
            _, left, piece_id = heapq.heappop(candidates)
            if get_merged_id(left) == piece_id:
                symbols[left], symbols[next_idx[left]] = piece_id, NO_SYMBOL
                next_idx[left] = next_idx[next_idx[left]]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[:-1]

    def _spell(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Convert the remaining symbols to token ids, with byte fallback for unknown characters."""
        vocab_size = self._vocabulary.size
        oov_code_points = symbols[symbols >= vocab_size] - vocab_size
        token_counts = (symbols != NO_SYMBOL).astype(np.int64)
        token_counts[symbols >= vocab_size] = utf8_lengths(oov_code_points)
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        oov_bytes = oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= vocab_size] = self._vocabulary.byte_ids[
            np.frombuffer(oov_bytes, np.uint8)
        ]
        return build_list_array(ids, segment_sums(token_counts, offsets))

    def _compare(self, pre_tokens: pa.Array, ids: pa.ListArray) -> None:
        processor = self._vocabulary.library
        # SentencePiece adds the leading space back, unless the remaining text is empty.
        texts = pc.utf8_slice_codeunits(
            pre_tokens, processor.normalize("a").count(SPACE)
        )
        is_nonempty = pc.not_equal(texts, "")
        expected = processor.encode(
            texts.filter(is_nonempty).to_pylist(), num_threads=1
        )
        _require_equal(ids.filter(is_nonempty), pa.array(expected, ids.type), "encodes")


class Decoder:
    """Decodes lists of token ids into text."""

    def __init__(self, vocabulary: PieceVocabulary, check: bool):
        self._library = vocabulary.library
        self._size = vocabulary.size
        self._check = check
        piece_bytes = [b""] * vocabulary.size
        piece_bytes[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for byte, id_ in enumerate(vocabulary.byte_ids):
            piece_bytes[id_] = bytes([byte])
        leading_piece_bytes = list(piece_bytes)
        dummy_prefix = self._library.normalize("a").removesuffix("a")
        for piece, id_ in vocabulary.ids.items():
            piece_bytes[id_] = piece.replace(SPACE, " ").encode()
            leading_piece_bytes[id_] = (
                piece.removeprefix(dummy_prefix).replace(SPACE, " ").encode()
            )
        self._is_spelled = np.array([bool(value) for value in piece_bytes])
        self._spellings = pa.array(piece_bytes + leading_piece_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        counts = id_lists.value_lengths().to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._library.unk_id(), ids)
        offsets = counts_to_offsets(counts)
        nonempty_positions = np.flatnonzero(np.append(self._is_spelled[ids], True))
        first_positions = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        lookup_indices = ids.copy()
        lookup_indices[first_positions[first_positions < offsets[1:]]] += self._size
        # A multi-byte character cannot span a control id.
        boundaries = np.union1d(offsets, np.flatnonzero(~self._is_spelled[ids]))
        segments = _decode_utf8(
            join_strings(self._spellings.take(lookup_indices), np.diff(boundaries), "")
        )
        texts = join_strings(
            segments, np.diff(np.searchsorted(boundaries, offsets)), ""
        )
        if self._check:
            rows = np.split(ids, offsets[1:-1])
            expected = [
                self._library.decode(row.tolist()) if len(row) else "" for row in rows
            ]
            _require_equal(texts, pa.array(expected, pa.string()), "decodes")
        return texts


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in byte_strings.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _require_equal(actual: pa.Array, reference: pa.Array, verb: str) -> None:
    if not actual.equals(reference):
        found, expected = next(
            pair for pair in zip(actual, reference) if pair[0] != pair[1]
        )
        raise LibraryMismatchError(
            f"the library {verb} to {expected!s:.200}, not {found!s:.200}"
        )
