"""Build each document's set of word shingles, sorted by ascending exact document frequency.

Shingles are counted in hash buckets, and only those shared by multiple documents are retained.
Unique shingles would sort first and can never match, so only their count is needed. Each chunk
pre-aggregates its shingle counts before the shuffle, so a shingle's bucket receives one record per
chunk regardless of how many documents contain it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from basketspace.llm.corpus import (
    sort_documents_within_partitions,
    map_chunks,
    store,
    count_text_bytes,
)
from basketspace.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    PackedShuffle,
    bucket_count,
    assign_buckets,
)
from basketspace.llm.words import (
    Words,
    hash_strings,
    build_list_array,
    owners,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from basketspace.operators.tasks import Arrays, to_column_dict

# Target bytes of input text per shingle bucket.
BUCKET_BYTES = 4 << 20
# A token holds the shingle hash in its low bits and log2(frequency), in steps of 1/3, above them.
HASH_BITS = 56
STEPS_PER_DOUBLING = 3
# A positive ``count`` is a partial count for the shingle in ``value``. Two other record types go
# straight to the chunk's ``home`` bucket: FURTHER marks an additional row containing the shingle,
# and HEADER is a per-row header whose ``value`` is the document id.
RECORDS_SCHEMA = "home int, row bigint, value bigint, count bigint, size int"
FURTHER, HEADER = 0, -1
SETS_SCHEMA = "row bigint, doc_id bigint, size bigint, tokens array<bigint>"


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, percent: int
) -> DataFrame:
    """Return a unique ``row`` id, ``doc_id``, set ``size`` and the shared shingles as ``tokens``.

    ``tokens`` is empty if less than ``percent`` of the set is shared, because such a set cannot
    reach that similarity threshold with any other.
    """
    num_buckets = bucket_count(
        documents.sparkSession, count_text_bytes(documents), BUCKET_BYTES
    )
    shuffle = PackedShuffle(RECORDS_SCHEMA, num_buckets)
    indexed_df = sort_documents_within_partitions(documents).withColumn(
        "row", monotonically_increasing_id()
    )
    packed_df = map_chunks(
        indexed_df,
        lambda chunk: shuffle.pack(
            _build_shingle_records(chunk, shingle_size, num_buckets)
        ),
        PACKED_RECORDS_SCHEMA,
    )
    counted_df = shuffle.deliver(
        packed_df,
        lambda records: shuffle.pack(_count_shingles(records)),
        PACKED_RECORDS_SCHEMA,
    )
    return store(
        shuffle.deliver(counted_df, partial(_assemble_sets, percent), SETS_SCHEMA)
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and hash, padding short non-blank texts to one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    starts = words.offsets + (shingle_size - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.flat)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = window_hashes(padded, shingle_size)[concat_ranges(starts[:-1], counts)]
    return owners(counts), (hashes >> 64 - HASH_BITS).view(np.int64)


def _build_shingle_records(
    chunk: pa.RecordBatch, shingle_size: int, num_buckets: int
) -> Arrays:
    text_indices, hashes = _hash_shingles(chunk["text"], shingle_size)
    codes, shingles = pd.factorize(hashes)
    pair_keys = np.sort(text_indices << 32 | codes)
    text_indices, codes = np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], 1 << 32)
    # Codes are assigned in order of appearance, so each first occurrence raises the running max.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    counts = np.where(is_first, np.bincount(codes)[codes], FURTHER)
    counts = np.concatenate([counts, np.full(len(chunk), HEADER)])
    values = np.concatenate([shingles[codes], chunk["doc_id"].to_numpy()])
    row_ids = chunk["row"].to_numpy()
    home_bucket = assign_buckets(row_ids[:1], num_buckets)
    return {
        "home": np.repeat(home_bucket, len(values)),
        "row": np.concatenate([row_ids[text_indices], row_ids]),
        "value": values,
        "count": counts,
        "size": np.pad(
            np.bincount(text_indices, minlength=len(chunk)), (len(text_indices), 0)
        ),
        "bucket": np.where(
            counts > 0, assign_buckets(values, num_buckets), home_bucket
        ),
    }


def _count_shingles(records: pa.RecordBatch) -> Arrays:
    """Replace partial counts with totals, drop unique shingles and route the rest to ``home``."""
    counts = records["count"].to_numpy()
    codes = pd.factorize(records["value"].to_numpy())[0]
    totals = np.bincount(codes, np.maximum(counts, 0)).astype(np.int64)
    counts = np.where(counts > 0, totals[codes], counts)
    retained = records.filter(counts != 1)
    return to_column_dict(retained) | {
        "count": counts[counts != 1],
        "bucket": retained["home"],
    }


def _assemble_sets(percent: int, records: pa.RecordBatch) -> Arrays:
    is_header = records["count"].to_numpy() == HEADER
    headers = records.filter(is_header).sort_by("row")
    shingle_records = records.filter(~is_header)
    row_ids, values, counts = (
        shingle_records[name].to_numpy() for name in ("row", "value", "count")
    )
    codes, shingles = pd.factorize(values)
    frequencies = np.ones(len(shingles), np.int64)
    np.maximum.at(frequencies, codes, counts)
    frequency_bins = (STEPS_PER_DOUBLING * np.log2(frequencies + 0.5)).astype(np.int64)
    tokens = (
        np.minimum(frequency_bins, (1 << 63 - HASH_BITS) - 1) << HASH_BITS | shingles
    )[codes]
    set_indices = np.searchsorted(headers["row"].to_numpy(), row_ids)
    shared_counts = np.bincount(set_indices, minlength=len(headers))
    sizes = headers["size"].to_numpy().astype(np.int64)
    is_candidate = 100 * shared_counts >= percent * sizes
    tokens = tokens[is_candidate[set_indices]]
    set_indices = set_indices[is_candidate[set_indices]]
    return {
        "row": headers["row"],
        "doc_id": headers["value"],
        "size": sizes,
        "tokens": build_list_array(
            tokens[np.lexsort((tokens, set_indices))], shared_counts * is_candidate
        ),
    }
