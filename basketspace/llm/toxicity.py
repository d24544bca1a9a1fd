"""Toxicity scoring based on clauses matched by a weighted pattern grammar.

A clause's weight is the sum of its cue weights, each multiplied by its context factors. Clauses are
modelled as independent sources of toxicity, so a text with total weight w scores 1 - exp(-w).

The built-in lexicon is English. Training on labels adds insults in any language, both as whole
words and as stems that cover unseen forms. All weights are then fitted by expectation maximisation,
which assigns no weight to a word whose documents are already explained by other cues. A word also
inherits the weight of its stems, so evidence is pooled across its forms. Since a learned cue may
also have a benign meaning, training estimates how much it counts when it has no target and the text
has few other cues. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    when,
)

from basketspace.llm import clause_grammar
from basketspace.llm.clause_grammar import (
    CUE_WEIGHTS,
    LEXICON,
    ClauseGrammar,
    Factor,
    Symbol,
)
from basketspace.llm.corpus import (
    apply_chunked_udf,
    document_id,
    sample_labelled_texts,
    map_chunks,
    map_texts,
    text_or_empty,
)
from basketspace.llm.words import Words, run_offsets
from basketspace.operators.tasks import Arrays, to_column_dict
from basketspace.sources.workspace import materialize

MAX_EXAMPLES = 50_000
MAX_NEW_CUES = 2048
# A word is a candidate cue if at least this many, and at least half, of its examples are toxic.
MIN_TOXIC_EXAMPLES = 2
# Stems of these lengths, written "stem*", also qualify if they have enough toxic word forms.
STEM_LENGTHS = range(3, 11)
MIN_TOXIC_FORMS = 4
# Prior strength of the built-in weights, as pseudo-counts of matches; new cues shrink towards zero.
CUE_PRIOR = 1.0
FACTOR_PRIOR = 5.0
FIT_STEPS = 300
MIN_WEIGHT = 0.01
# Baseline weight of a text with no matches.
BASE_WEIGHT = 0.01
# Two extra factors, neutral until fitted, apply to untargeted learned cues: "lone" if the cue is the
# only hit in its text, and "sparse" if the text has more than ``SPARSE_TOKENS`` tokens per hit.
FACTORS = clause_grammar.FACTORS | {"lone": 1.0, "sparse": 1.0}
LONE, SPARSE = (1 << list(FACTORS).index(name) for name in ("lone", "sparse"))
SPARSE_TOKENS = 200

SYMBOL_OF = {
    word: symbol for symbol, words in LEXICON.items() for word in words.split()
}
BUILT_IN_CUES = {
    word: CUE_WEIGHTS[kind] for word, kind in SYMBOL_OF.items() if kind in CUE_WEIGHTS
}
TOXICITY_RESULT_SCHEMA = (
    "score double, predicted int, n_clauses bigint, worst_clause string"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Cue weights and context factors for toxicity scoring, defaulting to the built-in values."""

    cues: Mapping[str, float] = field(default_factory=BUILT_IN_CUES.copy)
    factors: Mapping[str, float] = field(default_factory=FACTORS.copy)

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit the model on at most ``max_examples`` documents whose ``toxic`` label is 0 or 1.

        Conflicting labels resolve to toxic. With no examples, the built-in weights are kept.
        """
        valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
            document_id()
        )
        valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
        examples = materialize(
            sample_labelled_texts(documents, valid_labels, max_examples)
        )
        priors = dict.fromkeys(_find_candidate_cues(examples), 0.0) | BUILT_IN_CUES
        matcher = _Matcher(list(priors))
        matches = map_chunks(
            examples, matcher.label, "doc_id long, toxic int, cue int, bits int"
        )
        # Only totals matter for non-toxic examples, so aggregate them under a single key.
        example_key = (
            when(col("toxic") == 1, col("doc_id")).otherwise(0).alias("example")
        )
        counts = matches.groupBy("toxic", example_key, "cue", "bits").count().toArrow()
        weights, factors = _fit_map_estimate(counts, priors)
        cues = {
            word: weight
            for word, weight in zip(priors, weights)
            if weight >= MIN_WEIGHT
        }
        return cls(cues, dict(zip(FACTORS, factors)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and :meth:`verdict` fields per row, keeping duplicates and null ids."""
        return map_texts(documents, self._judge(), TOXICITY_RESULT_SCHEMA)

    def verdict(self, text: str | Column = "text") -> Column:
        """Return a struct of ``score`` (0 to 1), ``predicted`` (score >= 0.5) and match details.

        ``n_clauses`` counts the matched clauses. ``worst_clause`` holds the tokens of the first one
        with the highest weight. Text with no matches, such as null or empty text, scores about 0.01.
        """
        return apply_chunked_udf(
            self._judge(), TOXICITY_RESULT_SCHEMA, text_or_empty(text)
        )

    def _judge(self) -> Callable[[pa.Array], Arrays]:
        matcher = _Matcher(list(self.cues))
        weights = np.array(list(self.cues.values()))
        factors = np.array([self.factors[name] for name in FACTORS])

        def score_chunk(texts: pa.Array) -> Arrays:
            matches = matcher.match(texts)
            clause_weights = np.bincount(
                matches.clause,
                weights[matches.cue] * _factor_products(factors)[matches.bits],
            )
            score = -np.expm1(
                -BASE_WEIGHT - np.bincount(matches.rows, clause_weights, len(texts))
            )
            order = np.lexsort((-clause_weights, matches.rows))
            worst_idx = order[run_offsets(matches.rows[order])[:-1]]
            n_clauses = np.bincount(matches.rows, minlength=len(texts))
            excerpts = matches.tokens.join(
                matches.starts[worst_idx], (matches.ends - matches.starts)[worst_idx]
            )
            excerpt_idx = pa.array(np.cumsum(n_clauses > 0) - 1, mask=n_clauses == 0)
            return {
                "score": score,
                "predicted": (score >= 0.5).astype(np.int32),
                "n_clauses": n_clauses,
                "worst_clause": excerpts.take(excerpt_idx),
            }

        return score_chunk


class _Matches(NamedTuple):
    """Matched clauses (text index, token start, end) and their hits (clause, cue, factor bitmask)."""

    tokens: Words
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    clause: np.ndarray
    cue: np.ndarray
    bits: np.ndarray


class _Matcher:
    """Runs the grammar only on clauses that contain a cue, since no other clause can match."""

    def __init__(self, cues: list[str]):
        symbols = {word: SYMBOL_OF.get(word, Symbol.INSULT) for word in cues}
        symbols |= {
            word: kind for word, kind in SYMBOL_OF.items() if kind not in CUE_WEIGHTS
        }
        self._words = pa.array(list(symbols), pa.string())
        self._symbols = np.array([*symbols.values(), Symbol.OTHER], np.int8)
        self._is_learned = np.array([cue not in SYMBOL_OF for cue in cues], bool)
        self._stem_lengths = sorted({len(cue) - 1 for cue in cues if cue.endswith("*")})
        self._grammar = ClauseGrammar()

    def match(self, texts: pa.Array) -> _Matches:
        tokens = _tokens(texts)
        lexicon_idx = self._entries(tokens.flat)
        symbols = self._symbols[lexicon_idx]
        boundaries = np.union1d(
            np.flatnonzero(symbols == Symbol.END) + 1, tokens.offsets
        )
        hits = np.flatnonzero(np.isin(symbols, list(CUE_WEIGHTS)))
        end_idx, clause_idx = np.unique(
            np.searchsorted(boundaries, hits, "right"), return_inverse=True
        )
        starts = boundaries[end_idx - 1]
        ends = boundaries[end_idx]
        clauses = (symbols[start:end].tolist() for start, end in zip(starts, ends))
        bits = np.array(
            [bits for clause in clauses for bits in self._grammar.hits(clause)],
            np.int32,
        )
        rows = np.searchsorted(tokens.offsets, starts, "right") - 1
        cue_idx = lexicon_idx[hits]
        text_idx = rows[clause_idx]
        hits_in_text = np.bincount(text_idx)[text_idx]
        is_ambiguous = self._is_learned[cue_idx] & (bits & Factor.TARGETED == 0)
        bits[is_ambiguous & (hits_in_text == 1)] |= LONE
        bits[
            is_ambiguous & (hits_in_text * SPARSE_TOKENS < tokens.counts[text_idx])
        ] |= SPARSE
        return _Matches(tokens, rows, starts, ends, clause_idx, cue_idx, bits)

    def _entries(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's lexicon index by exact match, then longest stem, or -1 if absent."""
        encoded = pc.dictionary_encode(tokens)
        stems = (
            pc.utf8_slice_codeunits(encoded.dictionary, 0, n)
            for n in self._stem_lengths[::-1]
        )
        forms = [
            encoded.dictionary,
            *(pc.binary_join_element_wise(s, "*", "") for s in stems),
        ]
        lexicon_idx = pc.coalesce(*(pc.index_in(form, self._words) for form in forms))
        return lexicon_idx.fill_null(-1).to_numpy()[encoded.indices]

    def label(self, examples: pa.RecordBatch) -> Arrays:
        matches = self.match(examples["text"])
        hit_labels = examples.select(["doc_id", "toxic"]).take(
            matches.rows[matches.clause]
        )
        return to_column_dict(hit_labels) | {"cue": matches.cue, "bits": matches.bits}


def _tokens(texts: pa.Array) -> Words:
    """Tokenize into lowercase words and single punctuation marks; newlines become full stops."""
    words = Words.of(pc.replace_substring(texts, "\n", " . "))
    encoded = pc.dictionary_encode(words.flat)
    normalized = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "’", "'")
    needs_split = pc.invert(pc.utf8_is_alnum(normalized))
    token_pattern = r"[\pL\pM\pN]+(?:'\pL+)*|."
    spaced = pc.replace_substring_regex(
        normalized.filter(needs_split), token_pattern, r"\0 "
    )
    parts = Words.of(pc.replace_with_mask(normalized, needs_split, spaced))
    tokens_by_word = pa.ListArray.from_arrays(parts.offsets, parts.flat)
    tokens = words.concatenate(tokens_by_word.take(encoded.indices))
    return Words(tokens.values, tokens.offsets.to_numpy().astype(np.int64))


def _find_candidate_cues(examples: DataFrame) -> list[str]:
    """Return the out-of-lexicon words and stems most associated with toxic labels."""

    def count_by_label(chunk: pa.RecordBatch) -> Arrays:
        tokens = _tokens(chunk["text"])
        encoded = pc.dictionary_encode(tokens.flat)
        pairs = np.sort(tokens.rows << 32 | encoded.indices.to_numpy())
        rows, codes = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
        toxic = np.bincount(codes, chunk["toxic"].to_numpy()[rows])
        return {
            "word": encoded.dictionary,
            "toxic": toxic,
            "clean": np.bincount(codes) - toxic,
        }

    counts = map_chunks(
        examples, count_by_label, "word string, toxic double, clean double"
    ).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    counts = counts.filter(word.rlike(r"^[\p{L}\p{N}]") & ~word.isin(*SYMBOL_OF))
    stems = (
        expr(f"if(length(word) < {n}, null, left(word, {n}) || '*')")
        for n in STEM_LENGTHS
    )
    stem_counts = (
        counts.withColumn("word", explode(array_compact(array(*stems))))
        .groupBy(word)
        .agg(F.sum(toxic), F.sum(clean), count_if(toxic > clean).alias("forms"))
        .filter(col("forms") >= MIN_TOXIC_FORMS)
    )
    candidates = counts.union(stem_counts.drop("forms"))
    candidates = candidates.filter((toxic >= MIN_TOXIC_EXAMPLES) & (toxic >= clean))
    return (
        candidates.orderBy(clean - toxic, word)
        .limit(MAX_NEW_CUES)
        .toArrow()["word"]
        .to_pylist()
    )


def _factor_products(factors: np.ndarray) -> np.ndarray:
    """Return the product of the active factors for every possible bitmask."""
    is_active = np.arange(1 << len(factors))[:, None] >> np.arange(len(factors)) & 1
    return np.where(is_active, factors, 1.0).prod(axis=1)


def _cue_stem_indices(cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel index arrays pairing each cue with itself and with each of its stems."""
    index_by_cue = {cue: i for i, cue in enumerate(cues)}
    pairs = {
        (i, index_by_cue[source])
        for i, cue in enumerate(cues)
        for source in (cue, *(f"{cue[:length]}*" for length in STEM_LENGTHS))
        if source in index_by_cue
    }
    target_idx, source_idx = np.array(sorted(pairs)).T
    return target_idx, source_idx


def _fit_map_estimate(
    matches: pa.Table, cues: Mapping[str, float]
) -> tuple[list[float], list[float]]:
    """Compute MAP estimates of the weights and factors from training matches and cue priors.

    Each match generates a Poisson number of toxic events, and an example is toxic if it has at
    least one. A cue's weight is the sum of its own coefficient and those of its stems.
    """
    matches = matches.sort_by([(name, "ascending") for name in matches.column_names])
    toxic, example, cue, bits, count = (column.to_numpy() for column in matches.columns)
    example = np.unique(example, return_inverse=True)[1]
    priors, (target_idx, source_idx) = np.array(list(cues.values())), _cue_stem_indices(
        list(cues)
    )

    def sum_by_coef(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            source_idx, np.bincount(cue, values, len(priors))[target_idx]
        )

    coefs = np.maximum(priors, MIN_WEIGHT)
    factors = np.array(list(FACTORS.values()))
    weights = np.bincount(target_idx, coefs[source_idx])
    rows_by_factor = [np.flatnonzero(bits >> bit & 1) for bit in range(len(FACTORS))]
    for _ in range(FIT_STEPS):
        exposure = count * _factor_products(factors)[bits]
        example_rates = np.bincount(example, toxic * exposure * weights[cue])
        posterior_exposure = (
            toxic * exposure / -np.expm1(-BASE_WEIGHT - example_rates)[example]
        )
        expected_events = posterior_exposure * weights[cue]
        coefs = (coefs * sum_by_coef(posterior_exposure) + CUE_PRIOR * priors) / (
            sum_by_coef(exposure) + CUE_PRIOR
        )
        weights = np.bincount(target_idx, coefs[source_idx])
        for bit, (rows, prior) in enumerate(zip(rows_by_factor, FACTORS.values())):
            rates_without_factor = (
                count[rows]
                * weights[cue[rows]]
                * _factor_products(factors)[bits[rows] ^ 1 << bit]
            )
            factors[bit] = (expected_events[rows].sum() + FACTOR_PRIOR * prior) / (
                rates_without_factor.sum() + FACTOR_PRIOR
            )
    return weights.tolist(), factors.tolist()
