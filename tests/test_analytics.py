"""Analytics, reports, quality checks and approximate aggregates against SQL and bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connect
from walletlake.operators import accounts, quality, reports
from walletlake.operators import enrich as E
from walletlake.operators.ranking import count_smaller
from walletlake.sources.tables import read_profile_inputs

TABLES = ["rw_transaction_data", "products", "product_category_map"]

CASES = [
    ("rfm", lambda en, t, m: accounts.account_rfm_scores(en), accounts.ACCOUNT_RFM_SCORES_SQL),
    ("dormant", lambda en, t, m: accounts.dormant_accounts(t), accounts.DORMANT_ACCOUNTS_SQL),
    ("tenure", lambda en, t, m: accounts.account_tenure(t), accounts.ACCOUNT_TENURE_SQL),
    ("hot", lambda en, t, m: accounts.hot_accounts_share(t), accounts.HOT_ACCOUNTS_SHARE_SQL),
    ("module", lambda en, t, m: reports.revenue_by_module(en), reports.REVENUE_BY_MODULE_SQL),
    ("flow_mix", lambda en, t, m: reports.monthly_flow_mix(en), reports.MONTHLY_FLOW_MIX_SQL),
    ("product_month", lambda en, t, m: reports.product_monthly_report(en), reports.PRODUCT_MONTHLY_REPORT_SQL),
    ("active", lambda en, t, m: reports.monthly_active_accounts(t), reports.MONTHLY_ACTIVE_ACCOUNTS_SQL),
    ("dups", lambda en, t, m: quality.duplicate_transactions(t), quality.DUPLICATE_TRANSACTIONS_SQL),
    ("versions", lambda en, t, m: quality.transaction_versions(t), quality.TRANSACTION_VERSIONS_SQL),
    ("conflicts", lambda en, t, m: quality.product_flow_conflicts(m), quality.PRODUCT_FLOW_CONFLICTS_SQL),
    ("unknown", lambda en, t, m: quality.unknown_flow_labels(m, en), quality.UNKNOWN_FLOW_LABELS_SQL),
]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, where, name, build, sql):
    folder = f"{data_root}/{where}"
    t, p, m = read_profile_inputs(spark, folder)
    en = E.enrich_transactions(t, p, m)
    assert_same_rows(build(en, t, m), duck_connect(folder, TABLES), sql)


def test_count_smaller_matches_brute_force(spark):
    values = [5, 1, 1, None, 3, 5, 5, 2, 0, -4] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: (r["n"], r["m"]) for r in count_smaller(df.withColumn("w", -F.col("v").cast("decimal(20,2)")), {"v": "n", "w": "m"}).collect()}
    for i, v in enumerate(values):
        others = [w for w in values if w is not None]
        assert got[i] == ((None, None) if v is None else (sum(w < v for w in others), sum(w > v for w in others)))
