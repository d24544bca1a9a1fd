"""A skew join that salts only the most frequent keys.

Adaptive query execution (AQE) splits partitions by join input size in bytes. It misses skewed keys
whose narrow rows each join to a large value or are expensive to process after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketspace.sources.workspace import materialize

# Maximum number of salted keys, and of salts per key. This bounds the broadcast and limits each
# (key, salt) pair to roughly 1 / SPREAD of all rows or ``ROWS_PER_SALT``, whichever is larger.
SPREAD = 4096
ROWS_PER_SALT = 128


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys in ``rows`` by a hash of ``spread_by``.

    ``counts`` optionally provides each key's ``count`` in ``rows``; omitting it costs an extra scan
    of ``rows``. The counts affect only partitioning, never the join result.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    counts = rows.groupBy(key).count() if counts is None else counts
    count = col("count")
    n_salts = least(ceil(count / ROWS_PER_SALT), lit(SPREAD)).alias("_salts")
    top_keys = (
        counts.filter(count > ROWS_PER_SALT).orderBy(count.desc(), key).limit(SPREAD)
    )
    hot_keys = broadcast(materialize(top_keys.select(key, n_salts)))
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(spread_by), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = rows.join(hot_keys, key, "left").select(
        *rows.columns, row_salt.alias("_salt")
    )
    replicated_df = table.join(hot_keys, key, "left").select(
        *table.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
