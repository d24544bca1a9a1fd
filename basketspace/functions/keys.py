"""Deterministic hash keys that depend only on values, not on partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    md5,
    shiftrightunsigned,
    unhex,
    xxhash64,
)


def sampling_key(seed: int | Column) -> Column:
    """Return a customer's sort key for seeded sampling: the MD5 of ``<seed>:<user_id>``."""
    return md5(
        concat(lit(seed).cast("string"), lit(":"), col("user_id").cast("string"))
    )


def uniform(column: Column | str, seed: int) -> Column:
    """Hash each value of ``column`` to a deterministic pseudo-random number in (0, 1]."""
    return (shiftrightunsigned(xxhash64(lit(seed), column), 11) + 1) / float(1 << 53)


def content_hash(*columns: str) -> Column:
    """Return a 128-bit hash to use as a grouping or join key instead of whole vectors or sets."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(salt), *columns)), 16, "0") for salt in (0, 1)
    )
    return unhex(concat(*hex_hashes))
