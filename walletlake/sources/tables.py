"""Reading the operator's tables from a folder of Parquet files.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers check the
columns a job needs on entry so a missing column fails fast with a clear message
instead of deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of the payment transaction table, in table order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("payer_account_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_type_id", T.LongType()),
    T.StructField("module_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("reward_point", T.LongType()),
    T.StructField("revenue_amount", T.DecimalType(18, 2)),
    T.StructField("last_modified_date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("last_modified_date_bs", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("remarks", T.StringType()),
])
TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTION_SCHEMA.fields)

PRODUCT_COLUMNS = ("product_id", "product_type_id", "module_id", "product_name")
CATEGORY_MAP_COLUMNS = ("product_id", "module_id", "product_type_id", "txn_flow")
CONTROL_COLUMNS = (
    "table_id", "schema_name", "table_name", "is_incremental", "hdfs_upload_location",
    "hdfs_file_name", "inc_field", "start_date_time", "end_date_time", "interval_period",
    "partition_by", "execution_date",
)
FIELD_MAP_COLUMNS = ("table_id", "ordinal", "source_column", "target_column", "target_type")


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise if any of ``columns`` is missing (case-insensitive)."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, folder: str, name: str,
               required: Iterable[str] = ()) -> DataFrame:
    """Read table ``name`` from ``folder`` and check its required columns."""
    return require_columns(spark.read.parquet(table_path(folder, name)), required, name)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rw_transaction_data", TRANSACTION_COLUMNS)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products", PRODUCT_COLUMNS)


def read_category_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_category_map", CATEGORY_MAP_COLUMNS)


def read_profile_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of the customer profile: transactions, products, category map."""
    return (read_transactions(spark, folder), read_products(spark, folder),
            read_category_map(spark, folder))
