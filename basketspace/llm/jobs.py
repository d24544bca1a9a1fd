"""Jobs that run the corpus operators on a data directory with production parameters.

Token ids and texts are reported as digests, so that runs can be compared without storing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, btrim, col, crc32, lit, sha2, size, to_json

from basketspace.llm.corpus import resolve_tokenizer_path
from basketspace.llm.jaccard_join import JaccardJoin
from basketspace.llm.language_model import cross_entropy_difference
from basketspace.llm.packing import tokenize_and_split, pack_pieces
from basketspace.llm.piece_encoding import encode_documents
from basketspace.llm.quality import QualityModel, sample_trusted_texts
from basketspace.llm.substring_dedup import deduplicate_substrings
from basketspace.llm.token_counts import count_tokens
from basketspace.llm.top_k import quantize, top_k
from basketspace.llm.toxicity import ToxicityModel

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
NUM_FOLDS = 5
# Maximum number of ids to broadcast when selecting documents; larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents whose toxicity labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def train_quality_model(
    spark: SparkSession, raw_df: DataFrame, data_dir: str
) -> QualityModel:
    """Train a model to distinguish ``raw_df`` from documents labelled as high quality."""
    trusted_df = sample_trusted_texts(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )
    return QualityModel.fit(raw_df, trusted_df)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir`` that are not held out."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read(spark, data_dir), labels)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and decode it again."""
    encoded = encode_documents(
        read(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under the unigram model of the SentencePiece vocabulary."""
    return count_tokens(
        read(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between high-quality and full-corpus models."""
    documents = read(spark, data_dir)
    trusted_ids = (
        read(spark, data_dir, "labels").filter(col("quality") == 1).select("doc_id")
    )
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        trusted_ids = broadcast(trusted_ids)
    return cross_entropy_difference(
        documents, documents.join(trusted_ids, "doc_id", "left_semi")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return top_k(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin(read(spark, data_dir)).components().drop("set_id")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing_layout(read(spark, data_dir), tokenizer_dir)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scores = train_toxicity_model(spark, data_dir).score(read(spark, data_dir))
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as passing or failing the quality filter."""
    documents = read(spark, data_dir)
    return train_quality_model(spark, documents, data_dir).judge(documents)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that already occur in an earlier document."""
    deduplicated = deduplicate_substrings(read(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
