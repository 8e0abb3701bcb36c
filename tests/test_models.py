"""Model queries checked against their laws and a brute-force recomputation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from walletlake.operators import enrich as E
from walletlake.operators import models
from walletlake.operators import profile as P
from walletlake.sources.tables import read_profile_inputs


def test_kmeans_assignment_is_a_fixed_point(spark, sf_small):
    profile = P.customer_profile(E.enrich_transactions(*read_profile_inputs(spark, sf_small)))
    pdf = models.customer_segments(profile, k=5).toPandas()
    x = pdf[list(models.FEATURES)].to_numpy()
    labels = pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    means = np.stack([x[labels == j].mean(axis=0) for j in range(5)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_forecast_matches_brute_force(spark, sf_small):
    en = E.enrich_transactions(*read_profile_inputs(spark, sf_small))
    got = {r["payer_account_id"]: r for r in models.next_month_revenue_forecast(en).collect()}
    pdf = en.select("payer_account_id", "last_modified_date", "revenue_amount").toPandas()
    pdf = pdf.dropna(subset=["payer_account_id", "last_modified_date"])
    pdf["m"] = pdf["last_modified_date"].dt.year * 12 + pdf["last_modified_date"].dt.month - 1
    pdf["rev"] = pdf["revenue_amount"].fillna(0).astype(float)
    latest = pdf["m"].max()
    for acct, g in list(pdf.groupby("payer_account_id"))[:50]:
        months = np.arange(g["m"].min(), latest + 1)
        y = np.array([g.loc[g["m"] == m, "rev"].sum() for m in months])
        t = (months - latest).astype(float)
        slope = np.polyfit(t, y, 1)[0] if len(t) > 1 else 0.0
        mean = y.mean()
        intercept = mean - slope * t.mean()
        want = max(0.0, 0.5 * (intercept + slope) + 0.5 * mean)
        assert abs(got[acct]["forecast_revenue"] - round(want, 2)) <= 0.011


def test_recommended_products_are_unused_and_complete(spark, sf_small):
    used = P.product_frequency(E.enrich_transactions(*read_profile_inputs(spark, sf_small)))
    owned, names = {}, set()
    for r in used.collect():
        owned.setdefault(r["payer_account_id"], set()).add(r["product_name"])
        names.add(r["product_name"])
    got = {}
    for r in models.product_recommendations(used, top=5).collect():
        got.setdefault(r["payer_account_id"], {})[r["position"]] = (r["score"], r["product_name"])
    for account, mine in owned.items():
        best = got.get(account, {})
        assert sorted(best) == list(range(1, min(5, len(names - mine)) + 1))
        assert {name for _, name in best.values()} <= names - mine
        scores = [best[i][0] for i in sorted(best)]
        assert scores == sorted(scores, reverse=True)


def test_churn_features_and_scores(spark, sf_small):
    en = E.enrich_transactions(*read_profile_inputs(spark, sf_small))
    accounts = en.where("payer_account_id IS NOT NULL").select("payer_account_id").distinct()
    got = {r["payer_account_id"]: r for r in models.churn_propensity(en, accounts).collect()}
    pdf = en.select("payer_account_id", "last_modified_date").toPandas().dropna(subset=["payer_account_id"])
    latest, groups = pdf["last_modified_date"].max(), pdf.groupby("payer_account_id")["last_modified_date"]
    assert set(got) == set(groups.groups)
    for account, days in groups:
        assert 0 <= got[account]["churn_probability"] <= 1
        assert abs(got[account]["frequency"] - len(days)) <= 1          # it went through a logarithm
        if days.notna().any():
            assert got[account]["recency_days"] == (latest - days.max()).days
    # Who has been away for long is likelier to stay away.
    ranked = sorted(got.values(), key=lambda r: r["recency_days"])
    half = len(ranked) // 2
    assert sum(r["churn_probability"] for r in ranked[:half]) / half < sum(r["churn_probability"] for r in ranked[-half:]) / half


def test_ranking_quality_counts_all_pairs(spark):
    rng = np.random.default_rng(9)
    rows = [(float(rng.integers(0, 12)) / 4, bool(rng.random() < 0.4)) for _ in range(300)]
    won = [(a > b) + (a == b) / 2 for a, up in rows if up for b, other in rows if not other]
    table = spark.createDataFrame(rows, "score double, left boolean")
    assert abs(models.ranking_quality(table, "score", "left") - np.mean(won)) < 1e-12
    assert models.ranking_quality(table.where("left"), "score", "left") is None
    assert models.ranking_quality(table.limit(0), "score", "left") is None


def test_held_out_months_change_no_score(spark, sf_small):
    en = E.enrich_transactions(*read_profile_inputs(spark, sf_small)).cache()
    got = {r["payer_account_id"]: r for r in models.churn_holdout(en).collect()}
    pdf = en.select("payer_account_id", "last_modified_date").toPandas().dropna()
    months = pdf["last_modified_date"].dt.year * 12 + pdf["last_modified_date"].dt.month
    late = months > months.max() - 3
    stayed = set(pdf["payer_account_id"][late])
    assert {a: r["churned"] for a, r in got.items()} == {a: a not in stayed for a in pdf["payer_account_id"][~late]}
    assert len({r["auc"] for r in got.values()}) == 1 and got.popitem()[1]["auc"] > 0.6
    # Only one of the late rows is left, in the last month.
    last = en.where(F.col("last_modified_date") == F.lit(pdf["last_modified_date"].max())).limit(1)
    first_late = pdf["last_modified_date"][late].min().replace(day=1)
    changed = en.where(F.col("last_modified_date") < F.lit(first_late)).unionByName(last)
    for r in models.churn_holdout(changed).collect():
        if r["payer_account_id"] in got:
            assert abs(r["score"] - got[r["payer_account_id"]]["score"]) < 1e-6


def test_recommendations_read_the_product_counts_once(spark):
    # Made-up counts: 30 accounts, each with 4 of 8 products.
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    counts = spark.createDataFrame([(a, f"p{(a + i) % 8}", i + 1) for a in range(30) for i in range(4)],
                                   "payer_account_id long, product_name string, count long")
    best = models.product_recommendations(counts.withColumn("product_name", counted("product_name")), top=2)
    assert best.count() == 60
    assert computed.value == 120
