"""How accounts use products together and how long they stay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import year_month_text
from walletlake.operators.enrich import ENRICHED_CTE
from walletlake.session import materialize

ACCT = "payer_account_id"
# Accounts whose use is compared in one task, and 64-bit words that all bit masks of a task may take.
BLOCK_ACCOUNTS = 65_536
BLOCK_WORDS = 1 << 23


def _count_pairs(masks: pd.DataFrame) -> pd.DataFrame:
    """Accounts that two products share in one block, for all pairs that share any."""
    names, row = np.unique(masks["product_name"].to_numpy(dtype=object), return_inverse=True)
    bits = np.zeros((len(names), masks["word"].max() + 1), dtype=np.uint64)
    bits[row, masks["word"]] = masks["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    found = []
    for i in range(len(names) - 1):
        both = np.bitwise_count(bits[i + 1:] & bits[i]).sum(axis=1, dtype=np.int64)
        other = np.flatnonzero(both)
        found.append(np.stack([np.full(len(other), i), other + i + 1, both[other]]))
    a, b, n = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
    return pd.DataFrame({"product_a": names[a], "product_b": names[b], "n": n})


def products_used_together(enriched: DataFrame) -> DataFrame:
    """Every pair of product names that an account has both used, with account counts and lift.

    Accounts are dealt into blocks and numbered there.  A product's users in a block are a bit
    mask, and two masks tell at once how many accounts share both products.  So an account with
    many products costs a bit for each, not a row for each pair of them.
    """
    used = enriched.where(F.col(ACCT).isNotNull() & F.col("product_name").isNotNull())
    accounts = materialize(used.groupBy(ACCT).agg(F.collect_set("product_name").alias("names")), "account-products")
    n_accounts = accounts.count()
    n_names = accounts.select(F.explode("names")).distinct().count()
    block_size = min(BLOCK_ACCOUNTS, max(64, BLOCK_WORDS // max(n_names, 1) * 64))
    block = F.pmod(F.xxhash64(ACCT), F.lit(n_accounts // block_size + 1))
    place = F.row_number().over(Window.partitionBy("block").orderBy(ACCT)) - 1
    masks = materialize(
        accounts.withColumn("block", block).withColumn("place", place)
        .select("block", "place", F.explode("names").alias("product_name"))
        .groupBy("block", "product_name", F.floor(F.col("place") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits")), "product-masks")
    users = masks.groupBy("product_name").agg(F.sum(F.bit_count("bits")).alias("users"))
    pairs = (masks.groupBy("block").applyInPandas(_count_pairs, "product_a string, product_b string, n long")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("accounts_both")))
    for side in ("a", "b"):
        pairs = pairs.join(users.select(F.col("product_name").alias(f"product_{side}"),
                                        F.col("users").alias(f"accounts_{side}")), f"product_{side}")
    chance = F.col("accounts_a").cast("double") * F.col("accounts_b")
    return pairs.select("product_a", "product_b", "accounts_a", "accounts_b", "accounts_both",
                        (F.col("accounts_both").cast("double") * n_accounts / chance).alias("lift"))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """For the accounts that started in each month, the share active in every month since.

    An account's months are bits of 64-bit masks, so repeated rows change nothing and no row is
    made for each of its months before accounts with equal masks are counted together.
    """
    month = F.year("last_modified_date") * 12 + F.month("last_modified_date") - 1
    rows = (transactions.where(F.col(ACCT).isNotNull() & F.col("last_modified_date").isNotNull())
            .select(ACCT, month.alias("month")))
    first, last = rows.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first, last = 0, -1
    since = rows.select(ACCT, (F.col("month") - first).alias("m"))
    words = range((last - first) // 64 + 1)
    bit = F.expr("shiftleft(1L, m % 64)")
    masks = since.groupBy(ACCT).agg(F.min("m").alias("start"), *(
        F.coalesce(F.bit_or(F.when(F.floor(F.col("m") / 64) == w, bit)), F.lit(0).cast("long")).alias(f"mask{w}") for w in words))
    alike = materialize(masks.groupBy("start", F.array(*(f"mask{w}" for w in words)).alias("masks"))
                        .agg(F.count(F.lit(1)).alias("n")), "activity-masks")
    is_active = F.expr("filter(sequence(start, %d), m -> getbit(masks[cast(m div 64 as int)], m %% 64) = 1)" % max(last - first, 0))
    active = (alike.select("start", "n", F.explode(is_active).alias("m"))
              .groupBy("start", "m").agg(F.sum("n").alias("active_accounts")))
    grid = (alike.groupBy("start").agg(F.sum("n").alias("cohort_accounts"))
            .withColumn("m", F.explode(F.expr("sequence(start, %d)" % max(last - first, 0)))))
    number = F.col("start") + first
    cohort = F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
    accounts = F.coalesce("active_accounts", F.lit(0).cast("long"))
    return grid.join(active, ["start", "m"], "left").select(
        year_month_text(cohort).alias("cohort"), (F.col("m") - F.col("start")).cast("int").alias("months_since"),
        "cohort_accounts", accounts.alias("active_accounts"), (accounts / F.col("cohort_accounts")).alias("retention"))


PRODUCTS_USED_TOGETHER_SQL = "WITH " + ENRICHED_CTE + """,
used AS (SELECT DISTINCT payer_account_id AS acct, product_name AS name FROM enriched
         WHERE payer_account_id IS NOT NULL AND product_name IS NOT NULL),
users AS (SELECT name, COUNT(*) AS n FROM used GROUP BY 1),
pairs AS (SELECT a.name AS product_a, b.name AS product_b, COUNT(*) AS n
          FROM used a JOIN used b ON a.acct = b.acct AND a.name < b.name GROUP BY 1, 2)
SELECT product_a, product_b, ua.n AS accounts_a, ub.n AS accounts_b, pairs.n AS accounts_both,
       CAST(pairs.n AS DOUBLE) * (SELECT COUNT(DISTINCT acct) FROM used) / (CAST(ua.n AS DOUBLE) * ub.n) AS lift
FROM pairs JOIN users ua ON ua.name = product_a JOIN users ub ON ub.name = product_b
"""

COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT payer_account_id AS acct, date_trunc('month', last_modified_date) AS month
  FROM rw_transaction_data WHERE payer_account_id IS NOT NULL AND last_modified_date IS NOT NULL),
starts AS (SELECT acct, MIN(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM starts GROUP BY 1),
months AS (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM active),
seen AS (SELECT cohort, month, COUNT(*) AS n FROM active JOIN starts USING (acct) GROUP BY 1, 2)
SELECT strftime(s.cohort, '%Y-%m') AS cohort, CAST(date_diff('month', s.cohort, m.month) AS INTEGER) AS months_since,
       s.n AS cohort_accounts, COALESCE(seen.n, 0) AS active_accounts, COALESCE(seen.n, 0) / s.n AS retention
FROM sizes s JOIN months m ON m.month >= s.cohort LEFT JOIN seen ON seen.cohort = s.cohort AND seen.month = m.month
"""
