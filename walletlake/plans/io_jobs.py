"""Data-movement jobs: Parquet sinks, previews, readiness, catalog tables, landed files.

Each takes (session, folder of the operator's tables) and returns what it wrote, read
back from the target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from walletlake.session import work_folder
from walletlake.sources import catalog, landed, parquet
from walletlake.sources.tables import TRANSACTION_SCHEMA, read_table, read_transactions

READINESS_TABLES = ("employee", "rw_transaction_data", "feed_lines", "landed_files")


def parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    path = work_folder(spark, "snapshot")
    parquet.parquet_overwrite(read_transactions(spark, folder), path)
    return spark.read.parquet(path)


def parquet_partitioned_append(spark: SparkSession, folder: str,
                               partition_by: str | None = "module_id") -> DataFrame:
    path = work_folder(spark, "partitioned")
    txns = read_transactions(spark, folder)
    parquet.parquet_partitioned_append(txns, path, partition_by)
    parquet.parquet_partitioned_append(txns, path, partition_by)
    return parquet.read_partitioned(spark, path, TRANSACTION_SCHEMA)


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return catalog.preview_rows(read_transactions(spark, folder), n)


def table_readiness(spark: SparkSession, folder: str, names=READINESS_TABLES) -> DataFrame:
    tables = {n: read_table(spark, folder, n) for n in READINESS_TABLES}
    for n in names:
        if n not in tables:
            tables[n] = read_table(spark, folder, n)
    return catalog.table_readiness(tables, names)


def create_table_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create new_table(name VARCHAR(255)) if absent, insert every employee name, and
    ask for the table again: the second request changes nothing."""
    database = f"walletlake_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_folder(spark, 'catalog')}'")
    table = f"{database}.new_table"
    catalog.create_table_if_absent(spark, table, "name VARCHAR(255)")
    catalog.insert_rows(read_table(spark, folder, "employee").select("full_name"), table)
    catalog.create_table_if_absent(spark, table, "name VARCHAR(255)")
    return spark.table(table)


def landed_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    return landed.duplicate_files(read_table(spark, folder, "landed_files"))


def landed_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    base = work_folder(spark, "landed")
    good, _ = landed.parse_landed_files(read_table(spark, folder, "landed_files"),
                                        f"{base}/good", f"{base}/quarantine")
    return good


_TXN = ("txn_id, payer_account_id, product_id, product_type_id, module_id, amount, reward_point, "
        "revenue_amount, last_modified_date, time, last_modified_date_bs, created_date, remarks")

PARQUET_OVERWRITE_SQL = f"SELECT {_TXN} FROM rw_transaction_data"
PARQUET_PARTITIONED_APPEND_SQL = (f"SELECT {_TXN} FROM rw_transaction_data UNION ALL "
                                  f"SELECT {_TXN} FROM rw_transaction_data")
CREATE_TABLE_IF_ABSENT_SQL = "SELECT full_name AS name FROM employee"
LANDED_DUPLICATE_FILES_SQL = """
SELECT min(path) AS first_path, COUNT(*) AS copies, octet_length(content) AS bytes
FROM landed_files WHERE octet_length(content) > 0
GROUP BY content HAVING COUNT(*) >= 2
"""
TABLE_READINESS_SQL = """
SELECT 'employee' AS table_name, COUNT(*) AS row_count, COUNT(*) > 0 AS ready FROM employee
UNION ALL SELECT 'rw_transaction_data', COUNT(*), COUNT(*) > 0 FROM rw_transaction_data
UNION ALL SELECT 'feed_lines', COUNT(*), COUNT(*) > 0 FROM feed_lines
UNION ALL SELECT 'landed_files', COUNT(*), COUNT(*) > 0 FROM landed_files
"""
