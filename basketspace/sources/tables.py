"""Input table schemas and readers for a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from basketspace.sources.filesystem import HadoopPath

Columns = Mapping[str, str]

_DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "content": "string",
}

# The required columns of each input, with their types.
COLUMNS: dict[str, Columns] = {
    "order_lines": {
        "order_id": "bigint",
        "product_id": "bigint",
        "reordered": "tinyint",
    },
    "orders": {
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "smallint",
        "order_dow": "tinyint",
        "order_hour_of_day": "tinyint",
        "days_since_prior_order": "double",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
    "aisles": {"aisle_id": "bigint", "aisle": "string"},
    "departments": {"department_id": "bigint", "department": "string"},
    "order_files": _DELIVERY_COLUMNS,
    "catalog_files": _DELIVERY_COLUMNS,
    "customer_pairs": {"pair_id": "bigint", "id_a": "bigint", "id_b": "bigint"},
    "anchor_customers": {"user_id": "bigint"},
    "customer_uploads": {
        "row_id": "bigint",
        "upload_id": "bigint",
        "vec": "array<double>",
    },
}
SHOP_TABLES = ("order_lines", "orders", "products", "aisles", "departments")

_STORAGE_NAMES = {"orders": "grocery_orders"}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate and cast the required columns of input table ``name``, keeping extra columns."""
    dtypes = dict(df.dtypes)
    missing = [column for column in COLUMNS[name] if column not in dtypes]
    if missing:
        raise MissingColumnsError(
            f"{name} lacks the required columns {', '.join(missing)}"
        )
    casts = {
        c: col(c).cast(dtype)
        for c, dtype in COLUMNS[name].items()
        if dtypes[c] != dtype
    }
    return df.withColumns(casts) if casts else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{_STORAGE_NAMES.get(name, name)}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of an input table from a Parquet file or directory."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), name
    ).selectExpr(*COLUMNS[name])


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int,
    **extra_columns: str,
) -> DataFrame:
    """Read a Parquet input as a file stream, using its declared schema."""
    path = table_path(data_dir, name)
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    schema = ", ".join(
        f"{c} {dtype}" for c, dtype in {**COLUMNS[name], **extra_columns}.items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def input_version(spark: SparkSession, *paths: str) -> int:
    """Hash the file metadata under these paths to detect changes without opening any files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


class Shop:
    """A shop's five source tables, each lazily loaded and validated on first access."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self.table: Callable[[str], DataFrame] = cache(
            lambda name: enforce_schema(load(name), name)
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Shop:
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Shop:
        return cls(tables.__getitem__)

    def replace(self, **overrides: DataFrame) -> Shop:
        """Return a copy with the given tables replaced, for example by streaming DataFrames."""
        return Shop(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines").selectExpr(*COLUMNS["order_lines"])

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def aisles(self) -> DataFrame:
        return self.table("aisles")

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")
