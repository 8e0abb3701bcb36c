"""Monthly and per-product business reports over transactions and enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.functions.timeparts import year_month_text
from walletlake.operators.enrich import ENRICHED_CTE

ACCT = "payer_account_id"
MONEY = "decimal(38,2)"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def revenue_by_module(enriched: DataFrame) -> DataFrame:
    """Rows, revenue and distinct paying accounts per (module_id, product_type_id)."""
    return enriched.groupBy("module_id", "product_type_id").agg(
        F.count(F.lit(1)).alias("rows"), _money_sum("revenue_amount").alias("revenue_total"),
        F.count_distinct(ACCT).alias("accounts"))


def monthly_flow_mix(enriched: DataFrame) -> DataFrame:
    """Rows, amount and distinct paying accounts per (calendar month, flow label)."""
    return (enriched.where(F.col("last_modified_date").isNotNull())
            .groupBy(year_month_text("last_modified_date").alias("year_month"), "txn_flow")
            .agg(F.count(F.lit(1)).alias("rows"), _money_sum("amount").alias("amount_total"),
                 F.count_distinct(ACCT).alias("accounts")))


def product_monthly_report(enriched: DataFrame) -> DataFrame:
    """Usage, paying accounts, amount and revenue per (product name, calendar month)."""
    return (enriched.where(F.col("last_modified_date").isNotNull())
            .groupBy("product_name", year_month_text("last_modified_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ACCT).alias("payers"),
                 _money_sum("amount").alias("amount_total"),
                 _money_sum("revenue_amount").alias("revenue_total")))


def monthly_active_accounts(transactions: DataFrame) -> DataFrame:
    """Distinct paying accounts and rows per calendar month, before any join."""
    return (transactions.where(F.col("last_modified_date").isNotNull())
            .groupBy(year_month_text("last_modified_date").alias("year_month"))
            .agg(F.count_distinct(ACCT).alias("active_accounts"),
                 F.count(F.lit(1)).alias("rows")))


REVENUE_BY_MODULE_SQL = "WITH " + ENRICHED_CTE + """
SELECT module_id, product_type_id, COUNT(*) AS rows,
       CAST(COALESCE(SUM(revenue_amount), 0) AS DECIMAL(38,2)) AS revenue_total,
       COUNT(DISTINCT payer_account_id) AS accounts
FROM enriched GROUP BY 1, 2
"""

MONTHLY_FLOW_MIX_SQL = "WITH " + ENRICHED_CTE + """
SELECT strftime(last_modified_date, '%Y-%m') AS year_month, txn_flow, COUNT(*) AS rows,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS amount_total,
       COUNT(DISTINCT payer_account_id) AS accounts
FROM enriched WHERE last_modified_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_MONTHLY_REPORT_SQL = "WITH " + ENRICHED_CTE + """
SELECT product_name, strftime(last_modified_date, '%Y-%m') AS year_month, COUNT(*) AS rows,
       COUNT(DISTINCT payer_account_id) AS payers,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS amount_total,
       CAST(COALESCE(SUM(revenue_amount), 0) AS DECIMAL(38,2)) AS revenue_total
FROM enriched WHERE last_modified_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_ACTIVE_ACCOUNTS_SQL = """
SELECT strftime(last_modified_date, '%Y-%m') AS year_month,
       COUNT(DISTINCT payer_account_id) AS active_accounts, COUNT(*) AS rows
FROM rw_transaction_data WHERE last_modified_date IS NOT NULL GROUP BY 1
"""
