"""Sinks and sources: CSV report round trip, landed CSV parsing, partitioned appends."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from walletlake.session import work_folder
from walletlake.sources import parquet
from walletlake.sources.csv_report import read_csv_report, write_csv_report
from walletlake.sources.tables import TRANSACTION_SCHEMA


def test_csv_report_round_trip_with_awkward_text(spark):
    rows = [(1, 'comma, inside', dt.datetime(2024, 3, 5, 10, 0), Decimal("1.50")),
            (2, 'quote " inside', None, None),
            (3, "line\nbreak", dt.datetime(2024, 1, 1, 0, 0, 1), Decimal("-2.00")),
            (4, "trailing space ", None, Decimal("0.00")),
            (5, "", None, None), (6, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, ts timestamp_ntz, amt decimal(38,2)")
    path = work_folder(spark, "report")
    write_csv_report(df, path)
    back = read_csv_report(spark, path, df.schema)
    got = sorted(map(tuple, back.collect()), key=lambda r: r[0])
    assert got == rows
    text = "".join(r[0] + "\n" for r in spark.read.text(path).collect())
    assert text.count("id,name,ts,amt") == 1


def test_partitioned_append_restores_null_partition(spark, sf_small):
    txns = spark.read.parquet(f"{sf_small}/rw_transaction_data.parquet")
    path = work_folder(spark, "append")
    parquet.parquet_partitioned_append(txns, path, "module_id")
    parquet.parquet_partitioned_append(txns, path, "module_id")
    back = parquet.read_partitioned(spark, path, TRANSACTION_SCHEMA)
    assert back.schema == TRANSACTION_SCHEMA
    assert back.count() == 2 * txns.count()
    assert back.where("module_id IS NULL").count() == 2 * txns.where("module_id IS NULL").count()
