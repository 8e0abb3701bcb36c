"""Products used together and retention, against their statements and on odd rows."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, duck_connect

from walletlake.operators import usage
from walletlake.operators.enrich import enrich_transactions
from walletlake.sources.tables import read_profile_inputs, read_transactions

TABLES = ["rw_transaction_data", "products", "product_category_map"]


def test_product_pairs_match_the_statement(spark, sf_small, monkeypatch):
    monkeypatch.setattr(usage, "BLOCK_ACCOUNTS", 70)            # several blocks of more than one word
    enriched = enrich_transactions(*read_profile_inputs(spark, sf_small))
    assert_same_rows(usage.products_used_together(enriched), duck_connect(sf_small, TABLES), usage.PRODUCTS_USED_TOGETHER_SQL)


def test_product_names_compare_as_stored(spark):
    rows = [(1, "b"), (1, "B"), (1, "b "), (1, "b"), (2, "b"), (2, "é"), (None, "b"), (3, None), (4, "b")]
    table = spark.createDataFrame(rows, "payer_account_id long, product_name string")
    got = {tuple(r) for r in usage.products_used_together(table).collect()}
    assert got == {("B", "b", 1, 3, 1, 1.0), ("B", "b ", 1, 1, 1, 3.0), ("b", "b ", 3, 1, 1, 1.0), ("b", "é", 3, 1, 1, 1.0)}
    assert usage.products_used_together(table.where("payer_account_id = 4")).count() == 0
    assert usage.products_used_together(table.limit(0)).count() == 0


def test_retention_matches_the_statement(spark, sf_small):
    assert_same_rows(usage.cohort_retention(read_transactions(spark, sf_small)), duck_connect(sf_small, TABLES), usage.COHORT_RETENTION_SQL)


def test_retention_over_many_years(spark):
    days = [(1, dt.date(2001, 3, 5)), (1, dt.date(2011, 12, 31)), (1, dt.date(2011, 12, 1)), (2, dt.date(2001, 3, 1)),
            (3, dt.date(2009, 1, 1)), (None, dt.date(1990, 1, 1)), (4, None)]
    table = spark.createDataFrame(days, "payer_account_id long, last_modified_date date")
    got = {(r["cohort"], r["months_since"]): (r["cohort_accounts"], r["active_accounts"], r["retention"])
           for r in usage.cohort_retention(table).collect()}
    assert len(got) == 130 + 36
    assert got.pop(("2001-03", 0)) == (2, 2, 1.0) and got.pop(("2001-03", 129)) == (2, 1, 0.5)
    assert got.pop(("2009-01", 0)) == (1, 1, 1.0) and {v[1] for v in got.values()} == {0}
    assert usage.cohort_retention(table.limit(0)).count() == 0
