"""Tests that content hashes are compact, since one is shuffled with every distinct vector."""

from basketspace.functions.keys import content_hash


def test_content_hash_is_16_bytes_and_unique_per_value(spark):
    hashes_df = (
        spark.range(600)
        .selectExpr("array(id % 300) as vec")
        .select(content_hash("vec"))
    )
    keys = {bytes(key) for (key,) in hashes_df.collect()}
    assert len(keys) == 300 and set(map(len, keys)) == {16}
