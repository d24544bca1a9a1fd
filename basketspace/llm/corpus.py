"""Helpers for processing documents in size-bounded chunks and materializing intermediate tables."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketspace.operators.tasks import Arrays, map_batches
from basketspace.sources.workspace import materialize

Cache = TypeVar("Cache")

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = CHUNK_BYTES = 3 << 20


def text_or_empty(column: str | Column = "text") -> Column:
    """Return ``column`` as a string column named ``text``, replacing nulls with empty strings."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sort_documents_within_partitions(documents: DataFrame) -> DataFrame:
    """Select ``text`` and ``doc_id``, drop null ids and sort within each partition.

    Sorting keeps chunks deterministic when a task is retried after an executor is lost.
    """
    valid_df = documents.select(text_or_empty(), document_id()).where(
        col("doc_id").isNotNull()
    )
    return valid_df.sortWithinPartitions("doc_id", "text")


def count_text_bytes(documents: DataFrame) -> int:
    return (
        documents.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``labels`` by ``doc_id`` hash and join them to their texts.

    The limit bounds the size of the broadcast, which avoids shuffling the corpus.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id"), *labels.columns).limit(limit)
    texts = documents.select(text_or_empty(), document_id())
    return texts.join(broadcast(sampled_labels), "doc_id").select(
        "text", *labels.columns
    )


def disable_huge_pages() -> None:
    """Disable huge pages for this worker's arrays; they are too costly for short-lived ones."""
    np._core.multiarray._set_madvise_hugepage(False)
    pa.set_memory_pool(pa.system_memory_pool())


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to about one chunk, unless the session already configures it."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with up to roughly ``CHUNK_BYTES`` in their first column."""
    disable_huge_pages()
    first_column = batch.column(0)
    is_list = pa.types.is_list(first_column.type)
    sizes = (
        pc.list_value_length(first_column)
        if is_list
        else pc.binary_length(first_column)
    )
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy() * (4 if is_list else 1) + 1)
    boundaries = np.linspace(
        0, end_offsets[-1], max(round(end_offsets[-1] / CHUNK_BYTES), 1) + 1
    )
    for start, end in pairwise(
        np.unique(np.searchsorted(end_offsets, boundaries, side="right"))
    ):
        yield _replace_invalid_utf8(batch.slice(start, end - start))


def _replace_invalid_utf8(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 in the first column, since Spark does not validate it."""
    try:
        chunk.column(0).validate(full=True)
    except pa.ArrowInvalid:
        raw = chunk.column(0).cast(pa.binary()).to_pylist()
        sanitized = pa.array([text.decode(errors="replace") for text in raw])
        return chunk.set_column(0, chunk.field(0).name, sanitized)
    return chunk


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Arrays], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. Chunks are sized by the first (large) column."""
    configure_arrow_batch_size(df.sparkSession)
    return map_batches(df, lambda batch: map(func, iter_chunks(batch)), schema)


def map_texts(
    documents: DataFrame, func: Callable[[pa.Array], Arrays], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of texts, returning ``doc_id`` and one result row per document."""
    return map_chunks(
        documents.select(text_or_empty(), document_id()),
        lambda chunk: {"doc_id": chunk["doc_id"], **func(chunk["text"])},
        f"doc_id bigint, {schema}",
    )


def apply_chunked_udf(
    func: Callable[..., Arrays], schema: str, *inputs: Column
) -> Column:
    """Apply ``func`` to chunks of ``inputs`` (largest column first) and return a struct column."""
    output_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            for chunk in iter_chunks(pa.RecordBatch.from_struct_array(batch)):
                yield pa.record_batch(
                    func(*chunk.columns), schema=output_schema
                ).to_struct_array()

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()(
        struct(*inputs)
    )


def share_cache_per_worker(spark: SparkSession, cache: Cache) -> Callable[[], Cache]:
    """Return a getter for a copy of ``cache`` shared by all tasks on the same Python worker."""
    worker_state = spark.sparkContext.broadcast({})
    return lambda: worker_state.value.setdefault("cache", cache)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def store(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize the result of a large shuffle and trigger cleanup of its shuffle files.

    Spark deletes them only when the JVM garbage-collects their plan, which can take half an hour.
    """
    materialized_df = materialize(df, compression)
    # Spark's listeners briefly retain a reference to the plan after the write.
    for delay in (0.1, 0.2):
        time.sleep(delay)
        df.sparkSession._jvm.System.gc()
    return materialized_df


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
