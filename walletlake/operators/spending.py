"""How much accounts pay out within a day, whenever it begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import combine_date_time
from walletlake.operators.enrich import PRODUCT_KEYS
from walletlake.operators.joins import broadcast_if_small, null_safe_join

ACCT = "payer_account_id"
DAY = 86_400


def peak_24h_spending(transactions: DataFrame, category_map: DataFrame, flow: str = "OutFlow") -> DataFrame:
    """For each account, the 24 hours in which it paid out most: sum, number of payments and end.

    The hours end at a payment and leave out one made exactly 24 hours before.  Reversals count as
    negative.  Of the rows with one txn_id, the earliest counts; of these, the one with the greatest
    amount.

    Payments of an account in the same second are added up first.  Every day of an account is then
    summed on its own: payments of the day before enter with it and leave 24 hours after they were
    made.  So no task holds more than two days of an account in seconds, however many rows it has.
    """
    out = category_map.where(F.col("txn_flow") == flow).select(*PRODUCT_KEYS).distinct()
    rows = (transactions.withColumn("dates", combine_date_time("last_modified_date", "time"))
            .where(F.col(ACCT).isNotNull() & F.col("amount").isNotNull() & F.col("dates").isNotNull()))
    first = F.min(F.struct("dates", (-F.col("amount")).alias("minus"), ACCT))
    payments = null_safe_join(rows, broadcast_if_small(out), PRODUCT_KEYS).groupBy("txn_id").agg(first.alias("p")).select("p.*")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("dates"))
    seconds = (payments.groupBy(ACCT, second.alias("at"))
               .agg(F.sum(-F.col("minus")).cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("n")))

    day, none = F.floor(F.col("at") / DAY), F.lit(False)
    enters = F.struct(day.alias("day"), F.col("at"), F.col("amount"), F.col("n"), F.lit(True).alias("ends"))
    stays = F.struct((day + 1).alias("day"), F.col("at"), F.col("amount"), F.col("n"), none.alias("ends"))
    leaves = F.struct((day + 1).alias("day"), (F.col("at") + DAY).alias("at"), (-F.col("amount")).cast("decimal(38,2)").alias("amount"),
                      (-F.col("n")).alias("n"), none.alias("ends"))
    changes = seconds.select(ACCT, F.inline(F.array(enters, stays, leaves)))
    so_far = Window.partitionBy(ACCT, "day").orderBy("at")          # by value, so all changes of one second count
    sums = changes.select(ACCT, "at", "ends", F.sum("amount").over(so_far).cast("decimal(38,2)").alias("amount"),
                          F.sum("n").over(so_far).alias("n")).where("ends")
    peak = F.max(F.struct("amount", (-F.col("at")).alias("before"), "n"))
    end = F.timestamp_add("SECOND", -F.col("peak.before"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return sums.groupBy(ACCT).agg(peak.alias("peak")).select(
        ACCT, F.col("peak.amount").alias("peak_amount"), F.col("peak.n").alias("peak_payments"), end.alias("peak_end"))


PEAK_24H_SPENDING_SQL = """
WITH outgoing AS (SELECT DISTINCT product_id, product_type_id, module_id FROM product_category_map WHERE txn_flow = 'OutFlow'),
versions AS (
  SELECT t.txn_id, t.payer_account_id, t.amount,
         strptime(CAST(t.last_modified_date AS VARCHAR) || ' ' || t.time, '%Y-%m-%d %H:%M:%S') AS dates
  FROM rw_transaction_data t JOIN outgoing m
    ON t.product_id IS NOT DISTINCT FROM m.product_id AND t.product_type_id IS NOT DISTINCT FROM m.product_type_id
   AND t.module_id IS NOT DISTINCT FROM m.module_id
  WHERE t.payer_account_id IS NOT NULL AND t.amount IS NOT NULL AND t.last_modified_date IS NOT NULL AND t.time IS NOT NULL),
payments AS (
  SELECT * FROM versions
  QUALIFY ROW_NUMBER() OVER (PARTITION BY txn_id ORDER BY dates, amount DESC, payer_account_id) = 1),
windows AS (
  SELECT payer_account_id, dates, SUM(amount) OVER last_day AS total, COUNT(*) OVER last_day AS n FROM payments
  WINDOW last_day AS (PARTITION BY payer_account_id ORDER BY dates RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW))
SELECT payer_account_id, total AS peak_amount, n AS peak_payments, dates AS peak_end FROM windows
QUALIFY ROW_NUMBER() OVER (PARTITION BY payer_account_id ORDER BY total DESC, dates) = 1
"""
