"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    rint,
    struct,
    unix_micros,
    when,
)

# Compare distances and statistics at this precision so floating-point error does not break ties.
TIE_DECIMALS = 9


def round_for_comparison(column: str) -> Column:
    """Round ``column`` to the precision used for ranking and threshold checks."""
    # The built-in ``round`` converts each double via a decimal string, which is many times slower.
    return rint(col(column) * 10.0**TIE_DECIMALS) / 10.0**TIE_DECIMALS


def contains_word(column: str, word: str) -> Column:
    """Check whether ``word`` is a substring of ``column``, ignoring ASCII case; false for null."""
    return coalesce(col(column).rlike(rf"(?i)\Q{word}\E"), lit(False))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``where``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into the given rows of literals and column expressions."""
    structs = (struct(*(lit(v).alias(name) for name, v in row.items())) for row in rows)
    return inline(array(*structs))


def sql_double_literal(value: float) -> str:
    """Format ``value`` as a SQL double with no loss of precision."""
    return f"double('{float(value)!r}')"


def weighted_sum(terms: Sequence[str], weights: Iterable[float]) -> str:
    """Build a weighted sum of SQL terms using plain arithmetic, which supports codegen."""
    products = (
        f"({term}) * {sql_double_literal(w)}" for term, w in zip(terms, weights) if w
    )
    return " + ".join(products) or "0D"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(column)
    day_micros = lit(86_400_000_000)
    return date_from_unix_date(
        ((micros - pmod(micros, day_micros)) / day_micros).cast("int")
    )
