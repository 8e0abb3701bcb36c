"""CSV reports: a header line, then one line per row, written in parallel.

Rows are formatted on the executors with ``to_csv`` (quoting fields that hold a comma,
quote or line break, doubling inner quotes, NULL as an empty field) and written as text.
The header is a one-row frame placed before the data partitions, so it becomes the first
part file of the report folder and the folder holds exactly one header line: reading
the parts in name order gives one well-formed CSV document.  No step funnels the rows
through a single task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands for a quoted empty field while a report is read, which tells it from NULL.
_EMPTY = "\x00empty\x00"


def _header_line(columns) -> str:
    def quote(name: str) -> str:
        if any(ch in name for ch in ',"\n\r'):
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(quote(c) for c in columns)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Replace the report at ``path`` with ``df`` as CSV with a single header line."""
    spark = df.sparkSession
    lines = df.select(F.to_csv(F.struct(*[F.col(c) for c in df.columns]), CSV_OPTIONS)
                      .alias("value"))
    header = spark.createDataFrame([(_header_line(df.columns),)], "value string").coalesce(1)
    header.union(lines).write.mode("overwrite").text(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back with its column types.

    Fields are read as text, the header line (the row equal to the column names) is
    dropped, and each column is cast to its type; a value that does not fit fails.
    """
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    opts = dict(CSV_OPTIONS, emptyValue=_EMPTY, header="false", multiLine="true", mode="FAILFAST")
    raw = spark.read.options(**opts).schema(text_schema).csv(path)
    is_header = F.lit(True)
    for n in names:
        is_header = is_header & F.col(n).eqNullSafe(F.lit(n))
    return raw.where(~is_header).select(
        *[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
          for f in schema.fields])
