"""Catalog tables: create-if-absent, copies between databases, readiness and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SameTableError(ValueError):
    """A copy was asked to overwrite its own source."""


def create_table_if_absent(spark: SparkSession, table: str, ddl_columns: str,
                           fmt: str = "parquet") -> bool:
    """Create ``table`` with the declared columns only when it does not exist.

    Returns True when the table was created.  An existing table is left untouched.
    """
    existed = spark.catalog.tableExists(table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING {fmt}")
    return not existed


def insert_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table by column position.

    Declared string lengths are enforced: a value longer than a ``VARCHAR(n)`` column
    fails the insert rather than being cut.
    """
    df.write.insertInto(table)


def table_copy(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace ``target`` with the columns and rows of ``source``; copying a table onto
    itself is refused and changes nothing."""
    if _qualified(spark, source) == _qualified(spark, target):
        raise SameTableError(f"refusing to copy {source} onto itself")
    spark.table(source).write.mode("overwrite").saveAsTable(target)
    return spark.table(target)


def _qualified(spark: SparkSession, name: str) -> str:
    parts = name.lower().split(".")
    if len(parts) == 1:
        parts = [spark.catalog.currentDatabase().lower()] + parts
    return ".".join(parts)


def table_readiness(tables: dict[str, DataFrame], names: Iterable[str]) -> DataFrame:
    """Row count per named table and whether it is ready (at least one row).

    ``tables`` maps names to frames; a name with no table is an error.  Counting reads
    only Parquet metadata where the source allows it.
    """
    names = list(names)
    missing = [n for n in names if n not in tables]
    if missing:
        raise KeyError(f"no such table: {', '.join(missing)}")
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "row_count", (F.col("row_count") > 0).alias("ready"))


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in no defined order; stops reading once ``n`` are found."""
    return df.limit(n)
