"""The stored profile equals a newly built one after each delivery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from walletlake.operators import profile as P
from walletlake.operators.enrich import enrich_transactions


def rows(df):
    return sorted(map(repr, df.collect()))


def some_months(txns):
    """Two months in a row, the same month a year later, and rows without a date."""
    month = F.date_format("last_modified_date", "yyyy-MM")
    return txns.where(month.isin("2022-04", "2022-05", "2023-04") | month.isNull())


def test_latest_and_top_products_come_from_one_ranking(spark):
    first, second = dt.datetime(2022, 4, 1), dt.datetime(2022, 4, 2)
    counts = spark.createDataFrame([(1, "b", 2, first), (1, "a", 2, first), (1, None, 9, second), (1, "c", 1, None), (1, "d", 1, first),
                                    (2, None, 3, second), (3, "x", 1, None), (3, None, 1, None)],
                                   "payer_account_id long, product_name string, count long, max_dates timestamp_ntz")
    both = P.latest_used_product(counts).join(P.top_products_wide(counts), P.ACCT)
    assert rows(P.used_products(counts)) == rows(both)
    assert both.count() == 2                            # account 2 has no named product
