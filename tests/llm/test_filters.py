"""Test the quality and toxicity filters: rule counts, clause scoring and held-out accuracy."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from basketspace.llm import jobs
from basketspace.llm.clause_grammar import ClauseGrammar, Factor, Symbol
from basketspace.llm.quality import (
    QualityThresholds,
    QualityModel,
    sample_trusted_texts,
)
from basketspace.llm.toxicity import BASE_WEIGHT, SYMBOL_OF, ToxicityModel
from tests.llm.corpora import (
    to_row_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_texts,
    windows,
    words,
)

# The abusive sentences are synthetic test data.
ABUSIVE_TEXTS = [
    "You are an IDIOT.",
    "Nice weather,you moron!",
    "I will kill you",
    "You’re such a loser",
    "I am not sure, you idiot",
    "She said nothing. You pathetic fool.",
    "It is not fair but you are scum",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you",
    'The sign read "you idiot"',
    "He said that you are a loser",
    "Take out the trash.",
    "We will kill the process",
    "Thank you.\nStupid weather",
]


def compute_reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 5))
    duplicate_starts = (
        start
        for start, ngram in enumerate(windows(tokens, 5))
        if ngram_counts[ngram] > 1
    )
    n_repeated = len(
        {pos for start in duplicate_starts for pos in range(start, start + 5)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_uses_only_exact_counts_without_trusted_texts(spark):
    unique_words = [f"w{i}" for i in range(40)]
    boundary_texts = [
        unique_words[:9],
        unique_words[:10],
        [*"abcde", *unique_words, *"abcde"],
        [*"abcde", *unique_words[1:], *"abcde"],
    ]
    rows = [*make_edge_case_rows(), *((90, " ".join(text)) for text in boundary_texts)]
    documents_df = create_documents_df(spark, rows)
    scored_df = QualityModel.fit(documents_df, create_documents_df(spark, [])).judge(
        documents_df
    )
    expected_counts = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    ]
    assert to_row_multiset(scored_df) == Counter(
        (*row, not row[-1], 0.0) for row in expected_counts
    )
    assert [row[-1] for row in expected_counts[-4:]] == [True, False, False, True]


def test_rejects_out_of_distribution_texts_regardless_of_length(spark):
    def make_spam_text(seed: int, n_words: int) -> str:
        return "!! ".join(generate_texts(seed, n_words)).upper()

    trusted_df = create_documents_df(
        spark, [(seed, " ".join(generate_texts(seed, 900))) for seed in range(100)]
    )
    clean_rows = [
        (0, " ".join(generate_texts(seed, 12 * (seed - 99))))
        for seed in range(100, 160)
    ]
    raw_df = create_documents_df(
        spark,
        [*clean_rows, *((1, make_spam_text(seed, 20 * seed)) for seed in range(1, 25))],
    )
    model = QualityModel.fit(raw_df, trusted_df)
    assert to_row_multiset(model.judge(raw_df), "doc_id", "kept") == {
        (0, True): 60,
        (1, False): 24,
    }
    lenient_model = QualityModel(model.log_ratios, QualityThresholds(min_log_ratio=-9))
    assert to_row_multiset(lenient_model.judge(raw_df), "kept") == {(True,): 84}


def test_quality_model_is_accurate_on_held_out_labels(spark, data_dirs):
    documents_df, labels_df = (
        jobs.read(spark, data_dirs["medium"], t) for t in ("documents", "labels")
    )
    trusted_df = sample_trusted_texts(
        documents_df, labels_df.filter("doc_id % 2 = 0"), limit=150
    )
    scored_df = (
        QualityModel.fit(documents_df, trusted_df)
        .judge(documents_df)
        .filter("not base_failed")
    )
    counts = to_row_multiset(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert trusted_df.count() == 150
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.1 * counts[0, False]
    )


@pytest.mark.parametrize(
    ("clause", "expected"),
    [
        ("idiot", [0]),
        ("total idiot and fool", [Factor.INTENSIFIED, 0]),
        ("i'll find and hurt you", [Factor.INTENDED | Factor.TARGETED]),
        ("you a b c d fool", [0]),
        ("not a fool , a clown", [Factor.NEGATED, 0]),
        ("never not stupid", [0]),
        ('" fool " wrote the clown', [Factor.REPORTED, Factor.REPORTED]),
        ('" hello " fool', [0]),
    ],
)
def test_clause_grammar_assigns_context_factors_to_each_cue(clause, expected):
    assert (
        ClauseGrammar().hits(SYMBOL_OF.get(w, Symbol.OTHER) for w in clause.split())
        == expected
    )


def test_toxicity_prediction_depends_on_clause_context(spark):
    rows = [
        *((1, text) for text in ABUSIVE_TEXTS),
        *((0, text) for text in HARMLESS_TEXTS),
    ]
    actual = ToxicityModel().score(create_documents_df(spark, rows)).collect()
    assert [row.predicted for row in actual] == [label for label, _ in rows]
    assert (actual[0].n_clauses, actual[0].worst_clause) == (1, "you are an idiot .")
    assert actual[0].score == pytest.approx(1 - math.exp(-BASE_WEIGHT - 0.4 * 4))


def test_flags_toxicity_at_end_of_long_text_but_not_in_edge_case_rows(spark):
    labels_df = spark.createDataFrame(
        [(None, 1), (3, None), (4, 7)], "doc_id bigint, toxic int"
    )
    rows = [
        *make_edge_case_rows(),
        (99, " ".join([*generate_texts(1, 60_000), ABUSIVE_TEXTS[0]])),
    ]
    documents_df = create_documents_df(spark, rows)
    actual = ToxicityModel.fit(documents_df, labels_df).score(documents_df).collect()
    assert [(row.doc_id, row.predicted) for row in actual] == [
        (i, i == 99) for i, _ in rows
    ]
    assert all(0 < row.score < 1 for row in actual)


def test_learns_new_insults_but_not_co_occurring_words(spark):
    def make_text(doc_id: int) -> str:
        # Two synthetic insults; the first often co-occurs with a rare, harmless word.
        injected_words = (
            ["grumbok", "tulip", "grumbok"] if doc_id % 20 else ["snarfel", "grumbok"]
        )
        return " ".join(
            [*generate_texts(doc_id, 60), *injected_words * (doc_id % 10 == 0)]
        )

    labels_df = spark.range(500).selectExpr("id as doc_id", "int(id % 10 = 0) as toxic")
    model = ToxicityModel.fit(
        create_documents_df(spark, [(n, make_text(n)) for n in range(500)]), labels_df
    )
    held_out_df = create_documents_df(
        spark, [*((n, make_text(n)) for n in range(500, 700)), (1, "a tulip")]
    )
    assert all(
        row.predicted == (row.doc_id % 10 == 0)
        for row in model.score(held_out_df).collect()
    )


def test_word_form_never_seen_alone_inherits_stem_weight(spark):
    def make_text(doc_id: int) -> str:
        # Variants of a synthetic insult; the -ish form always co-occurs with another variant.
        injected_words = [
            f"grumbok{'aeiou'[doc_id // 10 % 5]}",
            *["grumbokish"] * (doc_id < 30),
        ]
        return " ".join(
            [*generate_texts(doc_id, 60), *injected_words * (doc_id % 10 == 0)]
        )

    labels_df = spark.range(500).selectExpr("id as doc_id", "int(id % 10 = 0) as toxic")
    model = ToxicityModel.fit(
        create_documents_df(spark, [(n, make_text(n)) for n in range(500)]), labels_df
    )
    held_out_df = create_documents_df(
        spark, [(1, "a grumbokish"), (1, "a grumbokling"), (0, "not a grumbokish")]
    )
    assert all(
        row.predicted == row.doc_id for row in model.score(held_out_df).collect()
    )


def test_ambiguous_learned_word_is_toxic_only_when_repeated_or_targeted(spark):
    def make_text(doc_id: int) -> str:
        # A synthetic word that repeats in toxic texts and appears once in equally many clean texts.
        return " ".join(
            [
                *generate_texts(doc_id, 300),
                *["grumbok"] * {0: 4, 1: 1}.get(doc_id % 10, 0),
            ]
        )

    labels_df = spark.range(500).selectExpr("id as doc_id", "int(id % 10 = 0) as toxic")
    model = ToxicityModel.fit(
        create_documents_df(spark, [(n, make_text(n)) for n in range(500)]), labels_df
    )
    targeted_row = (1000, f"{make_text(502)} . you grumbok")
    actual = model.score(
        create_documents_df(
            spark, [*((n, make_text(n)) for n in range(500, 600)), targeted_row]
        )
    ).collect()
    assert all(
        row.score > 0.9 if row.doc_id % 10 == 0 else row.score < 0.2 for row in actual
    )


def test_toxicity_job_is_accurate_on_held_out_labels_without_leakage(
    spark, data_dirs, tmp_path
):
    source_dir = data_dirs["large"]
    labels_df = jobs.read(spark, source_dir, "labels")
    flipped_label = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    rows = (
        jobs.toxicity_scores(spark, str(tmp_path)).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    counts = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] <= 0.01 * counts[0, 0]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    labels_df = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert QualityModel.fit(empty_df, empty_df).judge(empty_df).collect() == []
    assert ToxicityModel.fit(empty_df, labels_df).score(empty_df).collect() == []
