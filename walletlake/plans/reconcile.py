"""Bringing load targets up to date and comparing them with their sources, row for row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.digests import row_digest
from walletlake.plans import loader as L
from walletlake.plans.control_state import ControlStore

RECONCILIATION_SCHEMA = ("table_id int, status string, source_rows bigint, target_rows bigint, missing_rows bigint, "
                         "repeated_rows bigint, next_start timestamp_ntz")
_DAY = 86_400_000_000
# One task writes about this many partitions, or rows, of a target.
PARTITIONS_A_TASK, ROWS_A_TASK = 250, 1_000_000


def _micros(moment: Column) -> Column:
    """Microseconds since 1970 of a date or of a timestamp without zone, in no zone at all."""
    seconds = F.extract(F.lit("SECOND"), moment.cast("timestamp_ntz")).cast("decimal(8,6)")
    clock = (F.hour(moment) * 60 + F.minute(moment)) * 60 * F.lit(1_000_000).cast("long") + (seconds * 1_000_000).cast("long")
    return F.datediff(moment, F.lit("1970-01-01").cast("date")) * F.lit(_DAY) + clock


def catch_up(store: ControlStore, read_source: L.SourceReader, field_map: DataFrame, table_id: int, base: str,
             now: dt.datetime) -> int:
    """Load all windows that a backfill would load one by one, in one pass over the source.

    A row goes into the target once for each window that holds it, both ends included.  The
    windows' rows are committed together, under the start of the first, and the moved window is
    saved after them; so a run that stopped in between replaces its own rows.  Returns the
    number of windows loaded.
    """
    control = store.read()
    row = control.where(F.col("table_id") == table_id).first()
    L.incremental_window(read_source, field_map, row)               # fails if the row can't run
    mapped = L.field_mapping(read_source(row["table_name"]), field_map, table_id)
    column, step = F.col(row["inc_field"]), row["interval_period"] * _DAY
    start, end = (L.timestamp_literal(row[c]) for c in ("start_date_time", "end_date_time"))
    if L.is_date(mapped, row["inc_field"]):
        start, end = start.cast("date"), end.cast("date")
    value, start, end = _micros(column), _micros(start), _micros(end)
    partitions = F.approx_count_distinct(F.struct(F.lit(1), *(F.col(f"`{c}`") for c in L.partition_columns(row))))
    windows, partitions, rows = mapped.agg(F.floor((F.max(value) - F.max(start)) / step) + 1, partitions, F.count(F.lit(1))).first()
    if windows is None or windows < 1:
        return 0
    # The windows that hold a row are neighbours: those that have begun without the ones that are over.
    begun = F.least(F.floor((value - start) / step) + 1, F.lit(windows))
    over = F.greatest(F.ceil((value - end) / step), F.lit(0))
    times = F.when(begun > over, begun - over).otherwise(0).cast("int")
    held = mapped.where(value >= start).withColumn("__times", F.explode(F.array_repeat(F.lit(1), times))).drop("__times")
    L.write_window(held, row, base, 1 + partitions // PARTITIONS_A_TASK + rows // ROWS_A_TASK)
    days = windows * row["interval_period"]
    moved = control.withColumn("interval_period", F.when(F.col("table_id") == table_id, days).otherwise(F.col("interval_period")))
    store.save(L.advance_windows(moved, [table_id], now).withColumn("interval_period", F.when(
        F.col("table_id") == table_id, row["interval_period"]).otherwise(F.col("interval_period")).cast("int")))
    return windows


def compare_rows(source: DataFrame, target: DataFrame) -> tuple[int, int, int]:
    """Rows of ``target``, rows of ``source`` that it lacks, and rows that it has too often.

    Equal rows are counted on both sides by a 128-bit digest of all columns; null equals null.
    """
    def digests(df: DataFrame, side: int) -> DataFrame:
        return df.select(row_digest(source.columns).alias("row"), F.lit(1 - side).alias("s"), F.lit(side).alias("t"))

    counts = digests(source, 0).unionByName(digests(target, 1)).groupBy("row").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    none = F.lit(0).cast("long")
    return tuple(counts.agg(F.coalesce(F.sum("t"), none), F.coalesce(F.sum(F.greatest(F.col("s") - F.col("t"), none)), none),
                            F.coalesce(F.sum(F.greatest(F.col("t") - F.col("s"), none)), none)).first())


def load_reconciliation(spark: SparkSession, store: ControlStore, read_source: L.SourceReader, field_map: DataFrame,
                        base: str, now: dt.datetime) -> DataFrame:
    """Bring all targets of the control table up to date and report what is missing or repeated.

    Rows run in ascending table_id: full loads replace their snapshot, incremental ones catch up
    with their source.  The first row that can't run as written fails, and those after it are
    skipped.  Running again on unchanged sources gives the same report.
    """
    problems = {r["table_id"] for r in L.control_table_validation(spark, store.read(), field_map, read_source).collect()}
    report, stopped = [], False
    for row in store.read().orderBy("table_id").collect():
        table_id = row["table_id"]
        rows = None if L.source_columns(read_source, row["table_name"]) is None else read_source(row["table_name"]).count()
        if stopped or table_id in problems:
            report.append((table_id, "skipped" if stopped else "failed", rows, None, None, None, None))
            stopped = True
            continue
        next_start = None
        if L.is_incremental(row):
            catch_up(store, read_source, field_map, table_id, base, now)
            next_start = store.read().where(F.col("table_id") == table_id).first()["start_date_time"]
        else:
            L.full_load(read_source, field_map, row, base)
        mapped = L.field_mapping(read_source(row["table_name"]), field_map, table_id)
        target = L.read_target(spark, L.target_path(base, row), mapped.schema)
        report.append((table_id, "loaded", rows, *compare_rows(mapped, target), next_start))
    return spark.createDataFrame(report, RECONCILIATION_SCHEMA)
