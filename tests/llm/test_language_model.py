"""Test the cross-entropy difference against two pure-Python reference bigram models."""

import math
from collections import Counter
from collections.abc import Callable
from itertools import pairwise

import pytest
from pyspark.sql.functions import median

from basketspace.llm import corpus, jobs, parcels
from basketspace.llm.language_model import DISCOUNT, cross_entropy_difference
from tests.llm.corpora import (
    Rows,
    create_documents_df,
    make_edge_case_rows,
    generate_texts,
    words,
)


def build_reference_model(
    rows: Rows, vocabulary: set[str], leave_out_count: int
) -> Callable[[str | None], float]:
    def get_bigrams(text: str | None) -> list[tuple]:
        tokens = (
            word if word in vocabulary else "" for word in words((text or "").lower())
        )
        return list(pairwise([None, *tokens, None]))

    bigram_counts = Counter(bigram for _, text in rows for bigram in get_bigrams(text))
    discounted_counts = {
        bigram: count - DISCOUNT
        for bigram, count in bigram_counts.items()
        if count >= 2
    }
    unigram_counts = Counter()
    discounted_totals = Counter()
    for bigram, count in bigram_counts.items():
        unigram_counts[bigram[0]] += count
        discounted_totals[bigram[0]] += discounted_counts.get(bigram, 0)
    smoothed_total = unigram_counts.total() + len(vocabulary) + 2

    def get_probability(previous, word, excluded_count: int = leave_out_count) -> float:
        context_count = max(unigram_counts[previous], 1)
        count = bigram_counts[previous, word] - excluded_count
        backoff_mass = (
            (context_count - discounted_totals[previous])
            * (unigram_counts[word] + 1)
            / smoothed_total
        )
        return ((count - DISCOUNT) * (count >= 2) + backoff_mass) / context_count

    assert sum(
        get_probability(None, word, 0) for word in [*vocabulary, "", None]
    ) == pytest.approx(1)
    return lambda text: -sum(
        math.log(get_probability(*bigram)) for bigram in get_bigrams(text)
    ) / len(get_bigrams(text))


@pytest.mark.parametrize(
    ("targets", "max_words", "max_frequent"),
    [(30, 1_000_000, 1_000_000), (30, 500, 300), (0, 500, 1)],
    ids=["all bigrams at hand", "most bigrams looked up", "no target"],
)
def test_losses_match_reference_models(
    spark, monkeypatch, targets, max_words, max_frequent
):
    monkeypatch.setattr(corpus, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    target_rows = [
        (seed, " ".join(generate_texts(seed, 100, 300)).title())
        for seed in range(100, 100 + targets)
    ]
    rows = [
        *make_edge_case_rows(),
        *target_rows[:5],
        *((n, " ".join(generate_texts(n, 90))) for n in range(200, 260)),
    ]
    word_counts = Counter(
        word for _, text in target_rows for word in words(text.lower())
    )
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    target_loss = build_reference_model(target_rows, vocabulary, 0)
    corpus_loss = build_reference_model(rows, vocabulary, 1)
    expected = [
        (
            doc_id,
            len(words(text)) + 1,
            target_loss(text),
            corpus_loss(text),
            target_loss(text) - corpus_loss(text),
        )
        for doc_id, text in rows
    ]
    input_dfs = create_documents_df(spark, rows), create_documents_df(
        spark, target_rows
    )
    actual = cross_entropy_difference(*input_dfs, max_words, max_frequent).collect()
    sorted_results = (
        sorted(map(tuple, result), key=lambda row: str(row[:2]))
        for result in (actual, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:2] == expected_row[:2] and row[2:] == pytest.approx(
            expected_row[2:], abs=1e-9
        )


def test_vocabulary_includes_words_seen_twice_regardless_of_max_words(spark):
    target_rows = [(0, "common " * 50 + "scarce word scarce word")]
    rows = [(1, "scarce word"), (2, "never seen")]
    reference_loss = build_reference_model(target_rows, {"common", "scarce", "word"}, 0)
    actual_df = cross_entropy_difference(
        create_documents_df(spark, rows),
        create_documents_df(spark, target_rows),
        max_words=2,
    )
    losses = [row.target_loss for row in sorted(actual_df.collect())]
    assert (
        losses == pytest.approx([reference_loss(text) for _, text in rows])
        and losses[0] < losses[1]
    )


def test_low_quality_documents_score_worse_than_unlabelled_documents(spark, data_dirs):
    scores_df = jobs.language_model_scores(spark, data_dirs["medium"])
    labelled_df = scores_df.join(
        jobs.read(spark, data_dirs["medium"], "labels"), "doc_id", "left"
    )
    medians = dict(labelled_df.groupBy("quality").agg(median("score")).collect())
    assert medians[1] < medians[None] < medians[0] - 0.1 and scores_df.count() == 1000


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(
            create_documents_df(spark, []), create_documents_df(spark, [])
        ).collect()
        == []
    )
