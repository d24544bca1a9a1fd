"""Pipeline that filters and deduplicates raw documents and packs them into training sequences.

The cheap filters run first to reduce the amount of data shuffled during deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketspace.llm import stages
from basketspace.llm.corpus import store
from basketspace.llm.jobs import read

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("toxicity", stages.drop_toxic),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, data_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs
