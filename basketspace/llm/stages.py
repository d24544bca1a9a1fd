"""Pipeline stages from raw corpus to training sequences. Each takes (spark, docs, data_dir).

Every stage except the last preserves its input columns, whatever their names, and passes nulls
through. Null text is treated as empty, and empty input produces empty output. Labels and their
corresponding texts are read from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when

from basketspace.llm.jaccard_join import JaccardJoin
from basketspace.llm.jobs import (
    packing_layout,
    train_quality_model,
    train_toxicity_model,
)
from basketspace.llm.substring_dedup import deduplicate_substrings


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Empty texts fail; duplicates get the same result."""
    return docs.filter(train_quality_model(spark, docs, data_dir).verdict()["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows with toxicity below 0.5. Empty texts pass; duplicates get the same result."""
    return docs.filter(
        train_toxicity_model(spark, data_dir).verdict()["predicted"] == 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by ``doc_id`` and then text.

    Texts with no words never match and are kept. Rows with a null id are dropped.
    """
    components = JaccardJoin(docs).components()
    canonical_ids_df = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_df = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and update ``n_chars`` if present.

    All rows are kept, even if every word is removed. Rows with nothing to remove are unchanged.
    """
    deduped_df = deduplicate_substrings(docs, keep_layout=True)
    document = col("document")
    updated_document = document.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_document = updated_document.withField("n_chars", length("kept_text"))
    row = when(col("n_removed") > 0, updated_document).otherwise(document)
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each piece of each row a sequence position. Empty text yields only the EOS token."""
    return packing_layout(docs)
