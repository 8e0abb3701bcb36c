"""Learned views of the profile: segments, churn propensity, recommendations, forecasts.

All training data is one row per account (or per account and product/month), built
with DataFrame aggregates; only model parameters (k centres, a weight vector) travel to
the driver.  No step collects accounts or pairs them with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import year_month_key
from walletlake.operators.ranking import count_smaller
from walletlake.session import materialize

ACCT = "payer_account_id"
FEATURES = ("x1", "x2", "x3", "x4", "x5", "x6", "x7")


# ---------------------------------------------------------------------------------------
# Segments

def segment_features(profile: DataFrame) -> DataFrame:
    """Log-scaled cash-flow, count, revenue, reward and usage features per account."""
    def ln1p_pos(c):
        return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    return profile.select(
        ACCT,
        ln1p_pos("total_inflow_amount").alias("x1"),
        ln1p_pos("total_outflow_amount").alias("x2"),
        ln1p_pos("total_valuechain_amount").alias("x3"),
        F.log1p((F.col("total_inflow_count") + F.col("total_outflow_count")
                 + F.col("total_valuechain_count")).cast("double")).alias("x4"),
        ln1p_pos("total_revenue").alias("x5"),
        ln1p_pos("reward_point").alias("x6"),
        F.log1p(F.col("product_usage").cast("double")).alias("x7"))


def _assign(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre per row, with centres as literals (no join)."""
    dists = []
    for j, c in enumerate(centers):
        d = sum((F.col(x) - F.lit(float(v))) ** 2 for x, v in zip(FEATURES, c))
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return features.withColumn("_best", best).select(
        *features.columns, F.col("_best.j").cast("int").alias("segment"),
        F.col("_best.d").alias("_dist"))


def customer_segments(profile: DataFrame, k: int = 5, seed: int = 17,
                      max_iter: int = 200) -> DataFrame:
    """k behaviour segments by k-means, iterated until the assignment is a fixed point:
    every account is at least as close to its own segment's mean as to any other mean.  If that
    takes more than ``max_iter`` turns, the job fails rather than return unsettled segments."""
    features = materialize(segment_features(profile), "segment-features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(features)
    n_distinct = features.select(*FEATURES).distinct().limit(k).count()
    k_eff = max(1, min(k, n_distinct))
    model = KMeans(k=k_eff, seed=seed, featuresCol="v", maxIter=50).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_iter):
        assigned = _assign(features, centers)
        stats = {r["segment"]: r for r in assigned.groupBy("segment").agg(
            *[F.avg(x).alias(x) for x in FEATURES]).collect()}
        empty = [j for j in range(len(centers)) if j not in stats]
        if empty:
            # Re-seed empty segments with the points farthest from their centre.
            far = assigned.orderBy(F.col("_dist").desc()).limit(len(empty)).collect()
            for j, r in zip(empty, far):
                centers[j] = [float(r[x]) for x in FEATURES]
            continue
        new = [[float(stats[j][x]) for x in FEATURES] for j in range(len(centers))]
        shift = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if shift <= 1e-12:
            break
    else:
        raise RuntimeError(f"segments did not settle within {max_iter} turns")
    return _assign(features, centers).select(ACCT, "segment", *FEATURES)


# ---------------------------------------------------------------------------------------
# Churn propensity

def _daily_use(enriched: DataFrame) -> DataFrame:
    """Rows, amount and revenue per account, day and product."""
    return enriched.groupBy(ACCT, "last_modified_date", "product_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"), F.sum("revenue_amount").alias("revenue_amount"))


def _behaviour(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col(ACCT).isNotNull()).groupBy(ACCT).agg(
        F.sum("rows").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.sum("revenue_amount"), F.lit(0)).cast("double").alias("revenue"),
        # Sets of months and of names are small, and unlike distinct counts they don't multiply rows.
        F.size(F.collect_set(year_month_key("last_modified_date"))).alias("active_months"),
        F.size(F.collect_set("product_name")).alias("products"),
        F.max("last_modified_date").alias("last_seen")))


def _churn_features(behaviour: DataFrame, as_of) -> DataFrame:
    return behaviour.select(
        ACCT, F.log1p("frequency").alias("f_frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("f_monetary"),
        F.log1p(F.greatest("revenue", F.lit(0.0))).alias("f_revenue"),
        F.col("active_months").cast("double").alias("f_active_months"),
        F.col("products").cast("double").alias("f_products"),
        F.coalesce(F.datediff(F.to_date(as_of), F.to_date("last_seen")), F.lit(9999))
        .cast("double").alias("f_recency_days"))


CHURN_FEATURES = ("f_frequency", "f_monetary", "f_revenue", "f_active_months", "f_products",
                  "f_recency_days")


def _churn_scores(daily: DataFrame, horizon_months: int) -> DataFrame:
    """Features and churn_probability of every account in ``daily``, learned from ``daily`` alone.

    The model learns from behaviour up to ``horizon_months`` before the latest date, and from who
    was inactive since.  Scores are its weights applied to the features of the whole history.
    """
    latest = F.lit(daily.agg(F.max("last_modified_date")).first()[0]).cast("date")
    cutoff = F.add_months(latest, -horizon_months)
    day = F.to_date("last_modified_date")
    after = daily.where(day > cutoff).select(ACCT).distinct().withColumn("_active_after", F.lit(True))
    train = (_churn_features(_behaviour(daily.where(day <= cutoff)), cutoff).join(after, ACCT, "left")
             .withColumn("label", F.col("_active_after").isNull().cast("double")))
    current = _churn_features(_behaviour(daily), latest)
    counts = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if counts[1] in (0, counts[0]):                     # nothing to tell apart: all score alike
        return current.withColumn("churn_probability", F.lit(float(counts[1] > 0)))
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembler.transform(train))
    margin = sum((F.col(name) * float(w) for name, w in zip(CHURN_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return current.withColumn("churn_probability", 1 / (1 + F.exp(-margin)))


def churn_propensity(enriched: DataFrame, profile_accounts: DataFrame,
                     horizon_months: int = 3) -> DataFrame:
    """Probability that an account has no activity in the next ``horizon_months``."""
    scored = _churn_scores(materialize(_daily_use(enriched), "daily-use"), horizon_months)
    return scored.join(profile_accounts, ACCT, "left_semi").select(
        ACCT, "churn_probability", F.col("f_recency_days").cast("int").alias("recency_days"),
        F.round(F.expm1("f_frequency")).cast("bigint").alias("frequency"))


def ranking_quality(scored: DataFrame, score: str, positive: str) -> float | None:
    """The share of all pairs of a positive and a negative row in which the positive scores higher.

    Equal scores count half.  None without such pairs.  Exact: it follows from the ranks of the
    positive rows, where equal scores share the mean of their ranks.
    """
    ranked = count_smaller(scored.select(score, positive), {score: "smaller"})
    ties = ranked.groupBy(score, "smaller").agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("p"))
    twice_ranks = F.col("p").cast("decimal(19,0)") * (2 * F.col("smaller") + F.col("n") + 1).cast("decimal(19,0)")
    total, positives, ranks = ties.agg(F.sum("n"), F.sum("p"), F.sum(twice_ranks)).first()
    if not positives or positives == total:
        return None
    above = int(ranks) - positives * (positives + 1)            # twice the pairs that are in order
    return above / (2 * positives * (total - positives))


def churn_holdout(enriched: DataFrame, held_out_months: int = 3) -> DataFrame:
    """Scores of the churn model for accounts known before the last months, and what then happened.

    The last ``held_out_months`` calendar months only say who stayed away (churned); scores come
    from the months before.  ``auc`` tells how well they rank those who left above the others.
    """
    daily = materialize(_daily_use(enriched.where(F.col(ACCT).isNotNull() & F.col("last_modified_date").isNotNull())), "daily-use")
    latest = daily.agg(F.max("last_modified_date")).first()[0]
    first_day = F.add_months(F.trunc(F.lit(latest).cast("date"), "month"), 1 - held_out_months)
    held_out = F.to_date("last_modified_date") >= first_day
    stayed = daily.where(held_out).select(ACCT).distinct().withColumn("_stayed", F.lit(True))
    scored = materialize(_churn_scores(daily.where(~held_out), held_out_months).join(stayed, ACCT, "left").select(
        ACCT, F.col("_stayed").isNull().alias("churned"), F.col("churn_probability").alias("score")), "churn-scores")
    return scored.withColumn("auc", F.lit(ranking_quality(scored, "score", "churned")).cast("double"))


# ---------------------------------------------------------------------------------------
# Recommendations

def product_recommendations(product_frequency: DataFrame, top: int = 5, rank: int = 10,
                            seed: int = 23) -> DataFrame:
    """Top ``top`` unused product names per account from implicit-feedback ALS.

    Accounts and names get dense integer ids from a distributed rank (no collect of the
    id lists).  An account gets at least ``top`` candidates more than it has used products, so
    its ``top`` unused ones are exact for the model, and at most twice as many as that.
    """
    product_frequency = materialize(product_frequency, "product-frequency")      # read many times below
    accounts = product_frequency.select(ACCT).distinct()
    names = product_frequency.select("product_name").distinct()
    account_ids = count_smaller(accounts, {ACCT: "user"})
    name_ids = count_smaller(names, {"product_name": "item"})
    ratings = (product_frequency.join(account_ids, ACCT).join(name_ids, "product_name")
               .select(F.col("user").cast("int"), F.col("item").cast("int"),
                       F.col("count").cast("float").alias("rating")))
    ratings = materialize(ratings, "ratings")
    model = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating",
                coldStartStrategy="drop").fit(ratings)
    # Accounts with a similar number of used products are served together.
    used = materialize(ratings.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("doublings")),
                       "used-products")
    widths = sorted(r["doublings"] for r in used.select("doublings").distinct().collect())
    n_items = names.count()
    recs = reduce(DataFrame.unionByName, (model.recommendForUserSubset(
        used.where(F.col("doublings") == d), min(n_items, top + 2 ** d)) for d in widths or [0]))
    flat = recs.select("user", F.posexplode("recommendations").alias("_pos", "r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").alias("score"))
    unused = flat.join(ratings.select("user", "item"), ["user", "item"], "left_anti")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    best = unused.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    return (best.join(account_ids.withColumn("user", F.col("user").cast("int")), "user")
            .join(name_ids.withColumn("item", F.col("item").cast("int")), "item")
            .select(ACCT, F.col("position").cast("int"), "product_name",
                    F.col("score").cast("double")))


# ---------------------------------------------------------------------------------------
# Forecast

def next_month_revenue_forecast(enriched: DataFrame, shrink: float = 0.5) -> DataFrame:
    """Next calendar month's revenue per account from its monthly revenue history.

    Months run from the account's first active month to the latest month in the data,
    with missing months as zero.  A least-squares trend over this whole history
    is computed from five running sums per account; the forecast blends that trend with
    the mean (``shrink`` weights the trend) and is never negative.
    """
    monthly = (enriched.where(F.col(ACCT).isNotNull() & F.col("last_modified_date").isNotNull())
               .groupBy(ACCT, (F.year("last_modified_date") * 12 + F.month("last_modified_date") - 1)
                        .alias("m"))
               .agg(F.coalesce(F.sum("revenue_amount"), F.lit(0)).cast("double").alias("rev")))
    monthly = materialize(monthly, "monthly-revenue")
    latest = monthly.agg(F.max("m")).scalar()
    first = monthly.groupBy(ACCT).agg(F.min("m").alias("m0"))
    grid = first.select(ACCT, F.explode(F.sequence(
        F.col("m0"), latest)).alias("m"))
    series = grid.join(monthly, [ACCT, "m"], "left").fillna(0.0, ["rev"])
    t = (F.col("m") - latest).cast("double")
    fit = series.groupBy(ACCT).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum("rev").alias("sy"),
        F.sum(t * F.col("rev")).alias("sty"), F.sum(t * t).alias("stt"),
        F.max(F.when(F.col("m") == latest, F.col("rev"))).alias("last_rev"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    mean = F.col("sy") / F.col("n")
    intercept = mean - slope * F.col("st") / F.col("n")
    trend_next = intercept + slope * F.lit(1.0)
    forecast = F.greatest(F.lit(0.0), F.lit(shrink) * trend_next + F.lit(1 - shrink) * mean)
    month_next = latest + 1
    return fit.select(
        ACCT,
        F.format_string("%04d-%02d", F.floor(month_next / 12).cast("int"),
                        (month_next % 12 + 1).cast("int")).alias("forecast_month"),
        F.col("n").cast("int").alias("history_months"),
        F.col("last_rev").alias("last_month_revenue"),
        mean.alias("mean_monthly_revenue"),
        slope.alias("trend_per_month"),
        F.round(forecast, 2).alias("forecast_revenue"))

