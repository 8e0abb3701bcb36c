"""Catching up gives what window after window gives, and the comparison counts every row."""

from __future__ import annotations

import datetime as dt
from walletlake.plans import reconcile

NOW = dt.datetime(2024, 4, 1, 6, 0, 0)


def made_up_rows(spark, as_dates):
    """Moments on, before and after window ends; equal rows; one before all windows; one without a time."""
    start = dt.datetime(2022, 4, 1)
    moments = [start + dt.timedelta(hours=h, microseconds=m) for h in (-1, 0, 5, 24, 30, 48, 100, 119) for m in (0, 1)]
    rows = [(i % 9, t and t.date() if as_dates else t) for i, t in enumerate([*moments, *moments[:6], None])]
    return spark.createDataFrame(rows, f"line_id long, written_at {'date' if as_dates else 'timestamp_ntz'}")


def test_rows_are_compared_as_often_as_they_occur(spark):
    schema = "a string, b string, `c.d` double"
    source = spark.createDataFrame([("x", None, 1.0)] * 3 + [(None, "x", 1.0), ("y", "", None)], schema)
    target = spark.createDataFrame([("x", None, 1.0)] + [("y", "", None)] * 4 + [("new", None, None)], schema)
    assert reconcile.compare_rows(source, target) == (6, 3, 4)
    assert reconcile.compare_rows(source, source.limit(0)) == (0, 5, 0)
    assert reconcile.compare_rows(source.limit(0), source.limit(0)) == (0, 0, 0)
