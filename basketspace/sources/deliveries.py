"""Parse raw CSV deliveries, stored one file per row, into typed and rejected records.

Each file has its own header, which rules out Spark's CSV reader because it assumes one column
order for all files. Files are instead split into lines and fields with built-in expressions,
which also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from basketspace.functions.columns import explode_rows
from basketspace.functions.skew import prepare_for_skew_join
from basketspace.sources.tables import COLUMNS, SHOP_TABLES

# The source table that holds the files of each kind.
SOURCE_TABLE_BY_KIND = {
    "order_lines": "order_files",
    "orders": "order_files",
    "products": "catalog_files",
    "aisles": "catalog_files",
    "departments": "catalog_files",
}
# String columns that are passed through when present in a file.
OPTIONAL_COLUMNS = {"orders": ("channel",), "products": ("channel",)}

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTING = r'\A"|"\z|(")"'
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_records(files: DataFrame, kind: str) -> DataFrame:
    """Parse files of this kind that have a valid header into one row per non-empty data line.

    ``reason`` is null for an accepted record. For a rejected one it is ``field_count`` or
    ``bad_value``, and ``raw_line`` holds the original line.
    """
    schema = {
        **COLUMNS[kind],
        **dict.fromkeys(OPTIONAL_COLUMNS.get(kind, ()), "string"),
    }
    lines = _record_lines(
        files.filter((col("kind") == kind) & _has_columns(kind)), schema
    )
    metadata = {
        name: col(name) for name in ("file_id", "file_name", "index", "line", "misfit")
    }
    raw_cols = {c: _unquote_field(get("fields", col(f"{c}_at"))) for c in schema}
    typed_cols = {c: _cast_field(col(c), dtype) for c, dtype in schema.items()}
    # Malformed numbers cast to null, so a valid record has the same non-null count after casting.
    non_null = expr(" + ".join(f"int({c} is not null)" for c in schema))
    reason = when(col("misfit"), "field_count").when(
        non_null < col("texts"), "bad_value"
    )
    # Each step uses a generator as an optimiser barrier: Spark neither inlines it into later
    # filters nor fuses it with the next step into a generated method too large to compile.
    raw_df = lines.select(explode_rows([{**metadata, **raw_cols}]))
    typed_df = raw_df.select(
        explode_rows([{**metadata, **typed_cols, "texts": non_null}])
    )
    return typed_df.withColumn("reason", reason).select(
        lit(kind).alias("kind"),
        "file_id",
        "file_name",
        (col("index") + 1).cast("bigint").alias("line_no"),
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("raw_line"),
        *schema,
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return valid records with ``kind``, ``file_id``, ``file_name`` and the typed columns."""
    return records.filter(col("reason").isNull()).drop("line_no", "reason", "raw_line")


def rejected(records_by_kind: Iterable[DataFrame]) -> DataFrame:
    """Return the source location, rejection reason and raw line of each invalid record."""
    return _union_record_outcomes(records_by_kind).filter(col("reason").isNotNull())


def delivery_key() -> Column:
    """Hash a file's kind, name and content to match duplicates without shuffling the content."""
    digests = (
        coalesce(sha2(c, 256), lit("null")) for c in ("kind", "file_name", "content")
    )
    return sha2(concat_ws(":", *digests), 256)


def audit_files(files: DataFrame, records_by_kind: Iterable[DataFrame]) -> DataFrame:
    """Return each file's status, record counts and whether it duplicates an earlier delivery."""
    valid_header = coalesce(
        *(when(col("kind") == k, _has_columns(k)) for k in SHOP_TABLES)
    )
    status = (
        when(coalesce(octet_length("content"), lit(0)) == 0, "empty")
        .when(valid_header, "ok")
        .otherwise("bad_header")
    )
    statuses = files.select(
        "kind", "file_id", status.alias("status"), delivery_key().alias("key")
    )
    first_file_ids = statuses.groupBy("key").agg(F.min("file_id").alias("first_id"))
    counts = (
        _union_record_outcomes(records_by_kind)
        .groupBy("kind", "file_id")
        .agg(
            count_if(col("reason").isNull()).alias("good"), count("reason").alias("bad")
        )
    )
    return (
        statuses.join(prepare_for_skew_join(first_file_ids), "key")
        .join(counts, ["kind", "file_id"], "left")
        .select(
            "kind",
            "file_id",
            "status",
            zeroifnull("good").alias("accepted"),
            zeroifnull("bad").alias("rejected"),
            (col("file_id") > col("first_id")).alias("redelivered"),
        )
    )


def _record_lines(files: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Explode files into data lines with ``fields`` and each column's index as ``<column>_at``."""
    header = col("header")
    positions = (
        (array_position(header, c) - 1).cast("int").alias(f"{c}_at") for c in columns
    )
    return (
        files.withColumn("header", _parse_header())
        .select(
            "file_id", "file_name", "content", size(header).alias("width"), *positions
        )
        .select("*", posexplode(split("content", r"\r?\n")).alias("index", "line"))
        .filter((col("index") > 0) & (col("line") != ""))
        .withColumn("fields", _split_fields(col("line")))
        .withColumn("misfit", size("fields") != col("width"))
    )


def _union_record_outcomes(records_by_kind: Iterable[DataFrame]) -> DataFrame:
    columns = ("kind", "file_id", "line_no", "reason", "raw_line")
    return reduce(
        DataFrame.unionByName, (records.select(*columns) for records in records_by_kind)
    )


def _parse_header() -> Column:
    first_line = regexp_replace(
        substring_index("content", "\n", 1), r"\A\x{FEFF}|\r\z", ""
    )
    return transform(_split_fields(first_line), _unquote_field)


def _has_columns(kind: str) -> Column:
    return array_size(array_except(lit(list(COLUMNS[kind])), _parse_header())) == 0


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Lines without quotes use a plain split."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Remove CSV quoting from a field, returning null if it is empty."""
    unquoted = when(field.startswith('"'), regexp_replace(field, _QUOTING, "$1"))
    return when(~field.isin("", '""'), coalesce(unquoted, field))


def _cast_field(field: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, returning null for malformed or out-of-range numbers."""
    if dtype == "string":
        return field
    return when(
        field.rlike(_DECIMAL if dtype == "double" else _INTEGER), field.try_cast(dtype)
    )
