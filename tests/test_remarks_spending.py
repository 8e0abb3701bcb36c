"""Word pairs of remarks and peak spending, against their statements and on odd rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same_rows, duck_connect

from walletlake.operators import remarks as R
from walletlake.operators import spending as S
from walletlake.sources.tables import read_category_map, read_products, read_transactions

TABLES = ["rw_transaction_data", "products", "product_category_map"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("first_words", [2, 8])
def test_topics_match_the_statement(spark, data_root, monkeypatch, folder, first_words):
    monkeypatch.setattr(R, "FIRST_WORDS", first_words)          # 2 words never fill the list, 8 do
    folder = f"{data_root}/{folder}"
    found = R.remark_topics(read_transactions(spark, folder), read_products(spark, folder))
    assert_same_rows(found, duck_connect(folder, TABLES), R.REMARK_TOPICS_SQL)


def test_each_payment_counts_once_per_pair(spark):
    day = dt.date(2023, 5, 1)
    rows = [(1, 7, day, "Rent, MAY rent"), (1, 7, day, "may rent"), (1, 7, day, "rent may 2023"), (2, 7, day, "rent"),
            (3, 7, day, ""), (4, 8, day, "rent may"), (5, 7, None, "rent may"), (6, 7, day, None), (7, 9, day, "rent may")]
    transactions = (spark.createDataFrame(rows, "txn_id long, product_id long, last_modified_date date, remarks string")
                    .selectExpr("*", "1L AS product_type_id", "CAST(NULL AS long) AS module_id"))
    products = spark.sql("""SELECT * FROM VALUES (7L, 1L, CAST(NULL AS long), 'home'), (7L, 1L, NULL, 'home'), (9L, 1L, NULL, NULL)
                            AS t(product_id, product_type_id, module_id, product_name)""")
    got = [tuple(r) for r in R.remark_topics(transactions, products).orderBy("place").collect()]
    assert got == [("home", "2023-05", 1, "2023", "may", 1, 3.0), ("home", "2023-05", 2, "2023", "rent", 1, 1.5),
                   ("home", "2023-05", 3, "may", "rent", 1, 1.5)]
    assert R.remark_topics(transactions.limit(0), products).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_peaks_match_the_statement(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    found = S.peak_24h_spending(read_transactions(spark, folder), read_category_map(spark, folder))
    assert_same_rows(found, duck_connect(folder, TABLES), S.PEAK_24H_SPENDING_SQL)


def test_a_payment_leaves_after_exactly_a_day(spark):
    rows = [(1, 5, "10.00", "2023-02-28", "23:00:00"), (2, 5, "10.00", "2023-03-01", "22:59:59"), (3, 5, "10.00", "2023-03-01", "23:00:00"),
            (3, 5, "10.00", "2023-03-01", "23:00:00"), (4, 6, "-3.00", "2023-03-01", "0:00:00"), (5, 6, "-2.00", "2023-03-05", "0:00:00")]
    transactions = spark.createDataFrame(rows, "txn_id long, payer_account_id long, amount string, day string, time string").selectExpr(
        "txn_id", "payer_account_id", "CAST(amount AS decimal(18,2)) AS amount", "CAST(day AS date) AS last_modified_date", "time",
        "1L AS product_id", "1L AS product_type_id", "CAST(NULL AS long) AS module_id")
    flows = spark.sql("SELECT 1L AS product_id, 1L AS product_type_id, CAST(NULL AS long) AS module_id, explode(array('OutFlow', 'OutFlow', 'InFlow')) AS txn_flow")
    got = {r[0]: tuple(r)[1:] for r in S.peak_24h_spending(transactions, flows).collect()}
    assert got == {5: (Decimal("20.00"), 2, dt.datetime(2023, 3, 1, 22, 59, 59)), 6: (Decimal("-2.00"), 1, dt.datetime(2023, 3, 5))}
    assert S.peak_24h_spending(transactions.limit(0), flows).count() == 0
