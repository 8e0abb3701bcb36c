"""Parquet sinks: unpartitioned snapshots and partitioned appends, on any Hadoop path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace whatever ``path`` held with an unpartitioned snapshot of ``df``."""
    df.write.mode("overwrite").parquet(path)


def parse_partition_by(partition_by: str | None) -> list[str]:
    """A comma-separated column list; NULL or empty means unpartitioned."""
    return [c.strip() for c in partition_by.split(",") if c.strip()] if partition_by else []


def parquet_partitioned_append(df: DataFrame, path: str, partition_by: str | None) -> None:
    """Append ``df`` to ``path``, laid out by the values of the ``partition_by`` columns."""
    writer = df.write.mode("append")
    cols = parse_partition_by(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with the original column types and order.

    With the schema given, partition values (including the NULL partition) are restored
    to their declared types instead of inferred ones.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
