"""Shuffle small per-word corpus records by packing them into compressed rows.

Storing each record as a Spark row would multiply its size several times. Instead, a task
serializes all of its records for a bucket into one row, called a *block*. If every chunk wrote to
each of a million buckets, blocks would degenerate to single records. With more than ``FAN_OUT``
buckets, blocks are therefore keyed by bucket range and repartitioned in stages, as in a radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketspace.llm.corpus import arrow_schema, disable_huge_pages
from basketspace.llm.words import mix64, run_offsets, segment_sums
from basketspace.operators.tasks import Arrays, map_groups

PACKED_RECORDS_SCHEMA = "address bigint, lane bigint, size bigint, payload binary"
FAN_OUT = 512
MAX_BUCKETS = 1 << 25


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Return enough buckets for ``total``: at least one per shuffle partition, up to the cap."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(math.ceil(total / per_bucket), num_partitions), MAX_BUCKETS)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % buckets).astype(np.int32)


class PackedShuffle:
    """Packs and shuffles records that have ``record_schema`` plus an integer ``bucket`` column.

    ``combine(records, reach)`` pre-aggregates records each time they are packed. Its input falls in
    one aligned range of ``reach`` buckets, and it may reassign records within that range.

    ``by_byte`` transposes the payload, storing the first byte of every 64-bit word, then the second
    and so on. This greatly improves compression for small counts and sorted ids, but not for text.
    """

    def __init__(
        self,
        record_schema: str,
        buckets: int,
        combine: Callable[[pa.RecordBatch, int], Arrays] | None = None,
        by_byte: bool = False,
    ):
        self.buckets = buckets
        self._combine = combine
        self._by_byte = by_byte
        self._schema = arrow_schema(f"{record_schema}, bucket int")
        num_hops = max(math.ceil(math.log(buckets, FAN_OUT)), 1)
        radix = math.ceil(buckets ** (1 / num_hops))
        self._hops = list(
            pairwise([buckets, *(radix**hop for hop in reversed(range(num_hops)))])
        )

    def pack(self, records: Arrays) -> Arrays:
        """Pack one task's records into blocks with ``PACKED_RECORDS_SCHEMA``."""
        return self._split(
            pa.record_batch(records, schema=self._schema), *self._hops[0]
        )

    def open(self, blocks: pa.Table) -> pa.RecordBatch:
        """Unpack blocks with ``PACKED_RECORDS_SCHEMA`` into a single record batch."""
        disable_huge_pages()
        codec = pa.Codec("zstd")
        batches = [
            self._read(codec.decompress(payload.as_buffer(), size))
            for payload, size in zip(blocks["payload"], blocks["size"].to_pylist())
        ]
        return pa.concat_batches(
            batches or [pa.RecordBatch.from_pylist([], self._schema)]
        )

    def route(self, packed_df: DataFrame) -> DataFrame:
        """Repartition blocks until each ``address`` identifies a single bucket."""
        for hop in self._hops[1:]:
            packed_df = map_groups(
                packed_df,
                ["address", "lane"],
                partial(self._relay, hop),
                PACKED_RECORDS_SCHEMA,
            )
        return packed_df

    def deliver(
        self,
        packed_df: DataFrame,
        reducer: Callable[[pa.RecordBatch], Arrays],
        schema: str,
    ) -> DataFrame:
        """Shuffle blocks to their buckets and apply ``reducer`` to each bucket's records."""
        routed_df = self.route(packed_df)
        return map_groups(
            routed_df, ["address"], lambda group: reducer(self.open(group)), schema
        )

    def _write(self, records: pa.RecordBatch) -> pa.Buffer:
        return (
            _transpose_bytes(records.serialize(), -1, 8)
            if self._by_byte
            else records.serialize()
        )

    def _read(self, buffer: pa.Buffer) -> pa.RecordBatch:
        buffer = _transpose_bytes(buffer, 8, -1) if self._by_byte else buffer
        return pa.ipc.read_record_batch(buffer, self._schema)

    def _relay(self, hop: tuple[int, int], blocks: pa.Table) -> Arrays:
        return self._split(self.open(blocks), *hop)

    def _split(self, records: pa.RecordBatch, reach: int, next_reach: int) -> Arrays:
        if self._combine:
            records = pa.record_batch(
                self._combine(records, reach), schema=self._schema
            )
        records = records.sort_by("bucket")
        bucket_ids = records["bucket"].to_numpy()
        offsets = run_offsets(bucket_ids // next_reach)
        serialized = [
            self._write(records[start:end]) for start, end in pairwise(offsets)
        ]
        codec = pa.Codec("zstd", 1)
        return {
            "address": bucket_ids[offsets[:-1]] // next_reach,
            # Salt a range of n buckets across n lanes. The salt must not depend on row order.
            "lane": assign_buckets(segment_sums(bucket_ids, offsets), next_reach),
            "size": [len(buffer) for buffer in serialized],
            "payload": [codec.compress(buffer, asbytes=True) for buffer in serialized],
        }


def _transpose_bytes(buffer: pa.Buffer, num_rows: int, num_columns: int) -> pa.Buffer:
    return pa.py_buffer(
        np.frombuffer(buffer, np.uint8).reshape(num_rows, num_columns).T.ravel()
    )
