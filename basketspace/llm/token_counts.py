"""Token counting under a unigram model, using Viterbi decoding over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it, so each task inserts its
distinct pre-tokens into a trie level by level and computes one forward score per node rather than
per character. A pre-token's terminal node holds its token count. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from basketspace.llm.corpus import map_texts, share_cache_per_worker
from basketspace.llm.piece_vocabulary import PieceVocabulary, utf8_lengths
from basketspace.llm.words import (
    WordCache,
    counts_to_offsets,
    code_points,
    segment_sums,
)
from basketspace.operators.tasks import Arrays

TOKEN_COUNTS_SCHEMA = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
CODE_POINT_BITS = 21
# Log-probability penalty for unknown characters, relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# Longer pre-tokens are scored individually, as most of their trie levels would have a single node.
TRIE_DEPTH = 1024


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each document.

    Uses the most likely segmentation, breaking ties by the longer last piece. An out-of-vocabulary
    character counts as one token per UTF-8 byte. Each input row produces one output row, including
    duplicates and rows with a null id. Null or empty text yields zeros.
    """
    vocabulary = PieceVocabulary(model_file)
    model = UnigramModel(log_probabilities(vocabulary))
    get_cache = share_cache_per_worker(
        documents.sparkSession, WordCache(model.terminals)
    )

    def count_chunk(texts: pa.Array) -> Arrays:
        words = vocabulary.pre_tokens(texts)
        token_counts, scores = (
            field.to_numpy() for field in get_cache().look_up(words.flat).flatten()
        )
        return {
            "n_pre_tokens": words.counts,
            "n_tokens": segment_sums(token_counts, words.offsets),
            "log_probability": segment_sums(scores, words.offsets, np.float64),
        }

    return map_texts(documents, count_chunk, TOKEN_COUNTS_SCHEMA)


def log_probabilities(vocabulary: PieceVocabulary) -> dict[str, float]:
    """Return the log probability of each piece.

    Unigram models store these directly. BPE-style models store integer scores that rank pieces by
    frequency, which are converted to probabilities using Zipf's law.
    """
    scores = vocabulary.scores[list(vocabulary.ids.values())]
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / pd.Series(scores).rank(ascending=False).to_numpy()
        scores = np.log(weights / weights.sum())
    return dict(zip(vocabulary.ids, scores.tolist()))


class UnigramModel:
    """A unigram tokenizer model, stored as an automaton with one state per piece prefix."""

    def __init__(self, scores: Mapping[str, float]):
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        )
        state_ids = {prefix: i for i, prefix in enumerate([*prefixes, ""])}
        self._start = state_ids[""]
        self._steps = pd.Index(
            [state_ids[p[:-1]] << CODE_POINT_BITS | ord(p[-1]) for p in prefixes]
        )
        self._scores = np.array(
            [*(scores.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._prefix_scores = dict(zip(prefixes, self._scores.tolist()))

    def terminals(self, pre_tokens: pa.Array) -> pa.StructArray:
        """Return the token count (``tokens``) and ``score`` at each pre-token's terminal node.

        Each trie level has one row per node. Column k of ``scores`` and ``counts`` refers to the
        node's k-th ancestor. Column k of ``states`` tracks the piece starting there, or is -1.
        """
        codes, lengths = code_points(pre_tokens)
        final_counts = np.zeros(len(lengths), np.int64)
        final_scores = np.zeros(len(lengths))
        for i in np.flatnonzero(lengths > TRIE_DEPTH):
            final_scores[i], final_counts[i] = self._lone_branch(pre_tokens[i].as_py())
        starts = counts_to_offsets(lengths)
        active = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
        nodes = np.zeros(len(active), np.int64)
        states = np.array([[self._start]])
        scores = np.zeros((1, 1))
        counts = np.array([[0]])
        for depth in range(lengths[active].max(initial=0)):
            nodes, edges = pd.factorize(
                nodes << CODE_POINT_BITS | codes[starts[active] + depth]
            )
            parents, chars = np.divmod(edges, 1 << CODE_POINT_BITS)
            states, scores, counts = self._extend(
                states[parents], scores[parents], counts[parents], chars
            )
            is_terminal = lengths[active] == depth + 1
            final_counts[active[is_terminal]] = counts[nodes[is_terminal], 0]
            final_scores[active[is_terminal]] = scores[nodes[is_terminal], 0]
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]
        return pa.StructArray.from_arrays(
            [final_counts, final_scores], ["tokens", "score"]
        )

    def _lone_branch(self, pre_token: str) -> tuple[float, int]:
        """Return the score and token count of one pre-token, using a scalar forward pass."""
        best, active = (0.0, 0), []
        for char in pre_token:
            extended = (
                (prefix + char, score, n) for prefix, score, n in [*active, ("", *best)]
            )
            active = [piece for piece in extended if piece[0] in self._prefix_scores]
            candidates = [
                (score + self._prefix_scores[prefix], n + 1)
                for prefix, score, n in active
            ]
            if self._prefix_scores.get(char, -np.inf) == -np.inf:
                candidates.append(
                    (best[0] + self._unknown, best[1] + len(char.encode()))
                )
            best = max(candidates, key=itemgetter(0))
        return best

    def _extend(
        self,
        states: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        chars: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the next trie level from each node's parent row and its own character."""
        rows, cols = np.nonzero(states >= 0)
        next_states = self._steps.get_indexer(
            states[rows, cols] << CODE_POINT_BITS | chars[rows]
        )
        states[rows, cols] = next_states
        piece_scores = self._scores[states]
        is_unknown = np.isinf(piece_scores[:, 0])
        piece_scores[is_unknown, 0] = self._unknown
        totals = scores + piece_scores
        nodes = np.arange(len(chars))
        best = totals.shape[1] - 1 - totals[:, ::-1].argmax(axis=1)
        added_tokens = np.where(is_unknown & (best == 0), utf8_lengths(chars), 1)
        width = cols[next_states >= 0].max(initial=-1) + 1
        return (
            np.column_stack([np.full(len(chars), self._start), states[:, :width]]),
            np.column_stack([totals[nodes, best], scores[:, :width]]),
            np.column_stack([counts[nodes, best] + added_tokens, counts[:, :width]]),
        )
