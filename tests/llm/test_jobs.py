"""Test the corpus jobs against their reference SQL and check each pipeline stage's output."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from basketspace.llm import jobs, jobs_sql
from basketspace.sources.workspace import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    to_row_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_texts,
)

SQL_BY_JOB = {
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.quality_verdicts: jobs_sql.QUALITY_COUNTS,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
}


def write_corpus(spark, corpus_dir, rows) -> str:
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = documents_df.filter("doc_id >= 100").selectExpr(
        "doc_id", "1 as quality", "0 as toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("data_set", ["medium", "dirty"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(job, result, data_dir):
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert_same_rows(result.select(range(expected.num_columns)), expected)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    texts = {
        doc_id: "\n".join(generate_texts(doc_id, 1000)) for doc_id in range(100, 160)
    }
    duplicate_passage = " ".join(generate_texts(100, 1000)[200:260])
    unique_text = "\n".join(generate_texts(7, 300))
    # The low-quality text and the insult are synthetic test data.
    injected_texts = {
        1: "!! ".join(generate_texts(1, 3000)).upper(),
        2: None,
        3: f"{' '.join(generate_texts(3, 200))}. You are an idiot",
        160: texts[101],
        161: f"{texts[102]} one more line",
        162: f"{duplicate_passage} {unique_text}",
    }
    rows = [*(texts | injected_texts).items(), (103, texts[103]), (None, texts[104])]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    documents_df, dropped_ids_by_stage = jobs.read(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, documents_df, corpus_dir))
        assert output_df.schema == documents_df.schema
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in to_row_multiset(documents_df, "doc_id")
                - to_row_multiset(output_df, "doc_id")
            }
        )
        documents_df = output_df
    assert dropped_ids_by_stage == [{1, 2}, {3}, {160, 161, 103, None}, set()]
    expected = Counter(
        (doc_id, text, len(text))
        for doc_id, text in (texts | {162: unique_text}).items()
    )
    assert to_row_multiset(documents_df, "doc_id", "text", "n_chars") == expected
    assert to_row_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_row_multiset(
        jobs.packing_layout(documents_df)
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, make_edge_case_rows())
    documents_df = jobs.read(spark, corpus_dir)
    input_ids = Counter((doc_id,) for doc_id, _ in make_edge_case_rows())
    stages = corpus_pipeline.STAGES
    output_ids = {
        name: to_row_multiset(stage(spark, documents_df, corpus_dir), "doc_id")
        for name, stage in stages
    }
    assert set(input_ids - output_ids["quality_rules"]) == {
        (doc_id,) for doc_id in range(11) if doc_id != 6
    }
    assert output_ids["toxicity"] == output_ids["substring_dedup"] == input_ids
    assert output_ids["ngram_jaccard_join"] == Counter(
        (doc_id,) for doc_id in [*range(11), -(2**63), 50]
    )
    assert output_ids["best_fit_packing"] >= input_ids


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
