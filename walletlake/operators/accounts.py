"""Account-level analytics: RFM scores, dormancy, tenure, skew and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import year_month_text
from walletlake.operators.enrich import ENRICHED_CTE
from walletlake.operators.ranking import count_smaller, quantile_score
from walletlake.session import materialize

ACCT = "payer_account_id"
# Recency sort key for accounts with no date: later than any real number of days.
_NO_RECENCY = 1 << 40


def account_rfm_scores(enriched: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per account with 1-5 quantile scores.

    Scores count the accounts with a smaller (frequency, monetary) or larger (recency)
    value; ties share a score.  Ranks are computed without a global window.
    """
    latest = enriched.agg(F.max("last_modified_date")).scalar()
    per_account = (enriched.where(F.col(ACCT).isNotNull()).groupBy(ACCT).agg(
        F.max("last_modified_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).cast("decimal(38,2)")
         .alias("monetary")))
    base = per_account.select(
        ACCT, F.datediff(F.to_date(latest), F.to_date("_last")).cast("int").alias("recency_days"),
        "frequency", "monetary")
    # Larger recency first: rank on the negated key, NULL counting as the largest value.
    base = base.withColumn("_r_key", -F.coalesce(F.col("recency_days").cast("bigint"),
                                                 F.lit(_NO_RECENCY)))
    base = materialize(base, "account-activity")
    ranked = count_smaller(base, {"_r_key": "_r_smaller", "frequency": "_f_smaller", "monetary": "_m_smaller"})
    n = base.agg(F.count(F.lit(1))).scalar()
    return ranked.select(
        ACCT, "recency_days", "frequency", "monetary",
        quantile_score("_r_smaller", n).alias("r_score"),
        quantile_score("_f_smaller", n).alias("f_score"),
        quantile_score("_m_smaller", n).alias("m_score"))


def dormant_accounts(transactions: DataFrame, days: int = 90) -> DataFrame:
    """Accounts whose last transaction date is at least ``days`` before the newest one."""
    newest = transactions.agg(F.max("last_modified_date")).scalar()
    last = (transactions.where(F.col(ACCT).isNotNull())
            .groupBy(ACCT).agg(F.max("last_modified_date").alias("last_txn_date"))
            .where(F.col("last_txn_date").isNotNull()))
    return (last.where(F.col("last_txn_date") <= F.date_sub(newest, days))
            .select(ACCT, "last_txn_date",
                    F.datediff(newest, "last_txn_date").cast("int").alias("days_inactive")))


def account_tenure(transactions: DataFrame) -> DataFrame:
    """First creation, first and last activity, active months and rows per account."""
    return (transactions.where(F.col(ACCT).isNotNull()).groupBy(ACCT).agg(
        F.min("created_date").alias("first_created"),
        F.min("last_modified_date").alias("first_txn"),
        F.max("last_modified_date").alias("last_txn"),
        F.count_distinct(year_month_text("last_modified_date")).alias("active_months"),
        F.count(F.lit(1)).alias("rows")))


def hot_accounts_share(transactions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by row count and their share of all rows.

    Counting is a map-side combined aggregate; the top-k keeps ``top`` rows per
    partition before the final merge.
    """
    total = transactions.agg(F.count(F.lit(1))).scalar()
    counts = (transactions.where(F.col(ACCT).isNotNull())
              .groupBy(ACCT).agg(F.count(F.lit(1)).alias("rows")))
    leaders = counts.orderBy(F.col("rows").desc(), F.col(ACCT).asc()).limit(top)
    w = Window.orderBy(F.col("rows").desc(), F.col(ACCT).asc())
    return leaders.select(ACCT, F.row_number().over(w).cast("int").alias("rank"), "rows",
                          (F.col("rows") / total).cast("double").alias("share"))


def reward_leaderboard(reward_totals: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by reward points, ties to the smaller account id."""
    leaders = reward_totals.orderBy(F.col("reward_point").desc(), F.col(ACCT).asc()).limit(top)
    w = Window.orderBy(F.col("reward_point").desc(), F.col(ACCT).asc())
    return leaders.select(ACCT, "reward_point", F.row_number().over(w).cast("int").alias("rank"))


ACCOUNT_RFM_SCORES_SQL = "WITH " + ENRICHED_CTE + """,
g AS (SELECT max(last_modified_date) AS g FROM enriched),
a AS (SELECT payer_account_id,
             CAST(datediff('day', max(last_modified_date), (SELECT g FROM g)) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency,
             CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS monetary
      FROM enriched WHERE payer_account_id IS NOT NULL GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM a)
SELECT payer_account_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT COUNT(*) FROM a b
                           WHERE COALESCE(b.recency_days, 1e15) > COALESCE(a.recency_days, 1e15))
                      / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM a
"""

DORMANT_ACCOUNTS_SQL = """
WITH g AS (SELECT max(last_modified_date) AS g FROM rw_transaction_data)
SELECT payer_account_id, max(last_modified_date) AS last_txn_date,
       CAST(datediff('day', max(last_modified_date), (SELECT g FROM g)) AS INTEGER) AS days_inactive
FROM rw_transaction_data
WHERE payer_account_id IS NOT NULL
GROUP BY 1
HAVING max(last_modified_date) <= (SELECT g FROM g) - INTERVAL 90 DAY
"""

ACCOUNT_TENURE_SQL = """
SELECT payer_account_id, min(created_date) AS first_created, min(last_modified_date) AS first_txn,
       max(last_modified_date) AS last_txn,
       COUNT(DISTINCT strftime(last_modified_date, '%Y-%m')) AS active_months, COUNT(*) AS rows
FROM rw_transaction_data WHERE payer_account_id IS NOT NULL GROUP BY 1
"""

HOT_ACCOUNTS_SHARE_SQL = """
WITH c AS (SELECT payer_account_id, COUNT(*) AS rows FROM rw_transaction_data
           WHERE payer_account_id IS NOT NULL GROUP BY 1)
SELECT payer_account_id,
       CAST(row_number() OVER (ORDER BY rows DESC, payer_account_id) AS INTEGER) AS rank, rows,
       CAST(rows AS DOUBLE) / (SELECT COUNT(*) FROM rw_transaction_data) AS share
FROM c ORDER BY rows DESC, payer_account_id LIMIT 10
"""

REWARD_LEADERBOARD_SQL = "WITH " + ENRICHED_CTE + """,
r AS (SELECT payer_account_id, CAST(SUM(COALESCE(reward_point, 0)) AS BIGINT) AS reward_point
      FROM enriched WHERE payer_account_id IS NOT NULL GROUP BY 1)
SELECT payer_account_id, reward_point,
       CAST(row_number() OVER (ORDER BY reward_point DESC, payer_account_id) AS INTEGER) AS rank
FROM r ORDER BY reward_point DESC, payer_account_id LIMIT 100
"""
