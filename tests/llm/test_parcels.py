"""Test that byte-wise encoding losslessly reduces the size of shuffle payloads of counts."""

import numpy as np
import pyarrow as pa

from basketspace.llm.parcels import PackedShuffle, assign_buckets


def test_by_byte_encoding_is_lossless_and_reduces_payload_size(spark):
    rng = np.random.default_rng(1)
    first_ids, second_ids = rng.zipf(1.1, (2, 200_001)) % 50_000
    keys, counts = np.unique(first_ids << 31 | second_ids, return_counts=True)
    records = {"bigram": keys, "count": counts, "bucket": assign_buckets(keys, 7)}
    shuffles = [
        PackedShuffle("bigram bigint, count bigint", 7, by_byte=flag)
        for flag in (False, True)
    ]
    plain_table, by_byte_table = (
        pa.table(shuffle.pack(records)) for shuffle in shuffles
    )
    assert shuffles[1].open(by_byte_table) == shuffles[0].open(plain_table)
    assert by_byte_table["payload"].nbytes < 0.9 * plain_table["payload"].nbytes
