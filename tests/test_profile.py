"""Customer profile: a hand-built case with every edge, and agreement with SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same_rows, duck_connect
from walletlake.operators import enrich as E
from walletlake.operators import profile as P
from walletlake.sources.tables import TRANSACTION_SCHEMA, read_profile_inputs

PRODUCT_SCHEMA = "product_id bigint, product_type_id bigint, module_id bigint, product_name string"
MAP_SCHEMA = "product_id bigint, module_id bigint, product_type_id bigint, txn_flow string"


def _txn(acct, product, day, time, amount, reward, revenue, module=1):
    d = dt.date.fromisoformat(day)
    return (1, acct, product, 1, module, None if amount is None else Decimal(amount), reward,
            None if revenue is None else Decimal(revenue), d, time, None, None, None)


@pytest.fixture(scope="module")
def hand_inputs(spark):
    # Made-up rows for the test: products 1-6, product 6 with a NULL module everywhere.
    products = spark.createDataFrame(
        [(1, 1, 1, "Airtime"), (2, 1, 1, "Bills"), (3, 1, 1, "Cashin"), (4, 1, 1, "Dual"),
         (5, 1, 1, "Extra"), (6, 1, None, "Free")], PRODUCT_SCHEMA)
    cmap = spark.createDataFrame(
        [(1, 1, 1, "OutFlow"), (1, 1, 1, "OutFlow"), (2, 1, 1, "OutFlow"), (3, 1, 1, "InFlow"),
         (4, 1, 1, "InFlow"), (4, 1, 1, "Value Chain"), (5, 1, 1, "Other"), (6, None, 1, "OutFlow")],
        MAP_SCHEMA)
    txns = spark.createDataFrame([
        _txn(1, 3, "2023-03-10", "09:00:00", "100", 1, "1"),
        _txn(1, 3, "2024-03-05", "10:00:00", "50", 1, "2"),
        _txn(1, 1, "2024-01-15", "11:00:00", "30", 2, "3"),
        _txn(1, 2, "2024-03-05", "10:00:00", None, None, "4"),
        _txn(1, 99, "2024-04-01", "00:00:00", "999", 9, "9"),
        _txn(2, 4, "2024-03-20", "08:00:00", "10", 5, "1"),
        _txn(3, 1, "2024-02-01", "12:00:00", "70", 1, "1"),
        _txn(4, 5, "2023-03-01", "07:00:00", "20", None, None),
        _txn(5, 6, "2024-03-03", "13:00:00", "8", 0, "2", module=None),
        _txn(None, 1, "2024-03-02", "6:00:00", "5", 1, "1"),
    ], TRANSACTION_SCHEMA)
    return txns, products, cmap


def test_hand_built_profile(hand_inputs):
    rows = {r["payer_account_id"]: r.asDict()
            for r in P.customer_profile(E.enrich_transactions(*hand_inputs)).collect()}
    assert set(rows) == {1, 2, 4, 5}
    a1, a2, a4, a5 = rows[1], rows[2], rows[4], rows[5]
    assert (a1["total_inflow_amount"], a1["total_outflow_amount"], a1["total_valuechain_amount"]) == (150, 30, 0)
    assert a1["monthly_inflow_amount"] == 150 and a1["monthly_outflow_amount"] == 15
    assert a1["monthly_valuechain_amount"] is None
    assert (a1["total_inflow_count"], a1["total_outflow_count"]) == (2, 1)
    assert a1["monthly_outflow_count"] == 0.5
    assert a1["latest_used_product"] == "Bills"
    assert a1["latest_tran_date"] == dt.datetime(2024, 3, 5, 10, 0)
    assert a1["reward_point"] == 4 and a1["total_revenue"] == 10
    assert a1["monthly_average_lifetime_revenue"] == 5 and a1["this_month_revenue"] == 7
    assert a1["product_usage"] == 4
    assert (a1["most_used_product"], a1["second_most_used_product"],
            a1["third_most_used_product"]) == ("Cashin", "Airtime", "Bills")
    assert (a2["total_inflow_amount"], a2["total_valuechain_amount"], a2["reward_point"]) == (10, 10, 10)
    assert a2["latest_used_product"] == "Dual" and a2["second_most_used_product"] is None
    assert a4["monthly_inflow_amount"] is None and a4["this_month_revenue"] == 0
    assert a4["most_used_product"] == "Extra"
    assert a5["total_outflow_amount"] == 8 and a5["latest_used_product"] == "Free"


def test_keep_inactive_keeps_account_without_latest_month(hand_inputs):
    rows = {r["payer_account_id"]: r for r in
            P.customer_profile(E.enrich_transactions(*hand_inputs), keep_inactive=True).collect()}
    assert 3 in rows and rows[3]["this_month_revenue"] == 0


def test_invalid_time_fails(spark, hand_inputs):
    _, products, cmap = hand_inputs
    bad = spark.createDataFrame([_txn(1, 3, "2024-03-05", "25:61:00", "1", 1, "1")],
                                TRANSACTION_SCHEMA)
    with pytest.raises(Exception):
        E.enrich_transactions(bad, products, cmap).collect()


CASES = [
    ("enrich", lambda en, t: en, E.ENRICH_TRANSACTIONS_SQL),
    ("profile", lambda en, t: P.customer_profile(en), P.CUSTOMER_PROFILE_SQL),
    ("profile_ym", lambda en, t: P.customer_profile(en, "year_month"), P.CUSTOMER_PROFILE_YEAR_MONTH_SQL),
    ("profile_ki", lambda en, t: P.customer_profile(en, keep_inactive=True), P.CUSTOMER_PROFILE_KEEP_INACTIVE_SQL),
    ("flow_amount", lambda en, t: P.flow_amount_summary(en), P.FLOW_AMOUNT_SUMMARY_SQL),
    ("flow_count", lambda en, t: P.flow_count_summary(en), P.FLOW_COUNT_SUMMARY_SQL),
    ("pivot_amount", lambda en, t: P.monthly_flow_amount_pivot(en), P.MONTHLY_FLOW_AMOUNT_PIVOT_SQL),
    ("pivot_count", lambda en, t: P.monthly_flow_count_pivot(en), P.MONTHLY_FLOW_COUNT_PIVOT_SQL),
    ("this_month", lambda en, t: P.this_month_revenue(en), P.THIS_MONTH_REVENUE_SQL),
    ("monthly_revenue", lambda en, t: P.monthly_revenue(en), P.MONTHLY_REVENUE_SQL),
    ("latest_timestamp", lambda en, t: P.global_latest_timestamp(en), P.GLOBAL_LATEST_TIMESTAMP_SQL),
    ("category_map", lambda en, t: E.category_map_distinct(t[2]), E.CATEGORY_MAP_DISTINCT_SQL),
    ("lifetime", lambda en, t: P.lifetime_revenue(en), P.LIFETIME_REVENUE_SQL),
    ("ranked", lambda en, t: P.product_frequency_ranked(P.product_counts(en)), P.PRODUCT_FREQUENCY_RANKED_SQL),
    ("latest", lambda en, t: P.latest_used_product(P.product_counts(en)), P.LATEST_USED_PRODUCT_SQL),
    ("top3", lambda en, t: P.top_products_wide(P.product_counts(en)), P.TOP_PRODUCTS_WIDE_SQL),
    ("nth", lambda en, t: P.nth_used_product(P.product_counts(en), 4), P.NTH_USED_PRODUCT_SQL),
    ("unmatched", lambda en, t: E.unmatched_transactions(*t), E.UNMATCHED_TRANSACTIONS_SQL),
    ("parse", lambda en, t: E.transaction_parse_dates(t[0]), E.TRANSACTION_PARSE_DATES_SQL),
]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, where, name, build, sql):
    folder = f"{data_root}/{where}"
    inputs = read_profile_inputs(spark, folder)
    en = E.enrich_transactions(*inputs)
    con = duck_connect(folder, ["rw_transaction_data", "products", "product_category_map"])
    assert_same_rows(build(en, inputs), con, sql)


def test_result_independent_of_partitioning(spark, sf_small):
    t, p, m = read_profile_inputs(spark, sf_small)
    a = P.customer_profile(E.enrich_transactions(t, p, m)).collect()
    b = P.customer_profile(E.enrich_transactions(t.repartition(7).sortWithinPartitions("amount"),
                                                 p, m)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
