"""Account analytics, business reports, data-quality checks and approximate summaries.

Each job takes (session, folder of the operator's tables) and returns a frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.operators import accounts, approx, customers, models, quality, remarks, reports, spending, usage
from walletlake.operators import enrich as E
from walletlake.operators import profile as P
from walletlake.plans.profile_jobs import enriched
from walletlake.sources.tables import read_category_map, read_products, read_table, read_transactions


def account_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_rfm_scores(enriched(spark, folder))


def dormant_accounts(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    return accounts.dormant_accounts(read_transactions(spark, folder), days)


def account_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_tenure(read_transactions(spark, folder))


def hot_accounts_share(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.hot_accounts_share(read_transactions(spark, folder))


def reward_leaderboard(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    return accounts.reward_leaderboard(P.reward_points_total(enriched(spark, folder)), top)


def revenue_by_module(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_module(enriched(spark, folder))


def monthly_flow_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_flow_mix(enriched(spark, folder))


def product_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_report(enriched(spark, folder))


def monthly_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_active_accounts(read_transactions(spark, folder))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_transactions(read_transactions(spark, folder))


def transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.transaction_versions(read_transactions(spark, folder))


def product_flow_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_flow_conflicts(read_category_map(spark, folder))


def unknown_flow_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_flow_labels(read_category_map(spark, folder), enriched(spark, folder))


def approx_distinct_payers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_payers_per_product(enriched(spark, folder))


def approx_amount_quantiles_per_flow(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_quantiles_per_flow(enriched(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_accounts(read_transactions(spark, folder))


def approx_profile_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_profile_distribution(P.customer_profile(enriched(spark, folder)))


def sample_transactions_by_flow(spark: SparkSession, folder: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    transactions = read_transactions(spark, folder).withColumn("place", place)
    rows = E.enrich_transactions(transactions, read_products(spark, folder), read_category_map(spark, folder),
                                 keep=["place", "catalogue_copy"])
    return approx.sample_transactions(rows, ["place", "catalogue_copy"], fraction, seed)


def customer_segments_kmeans(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return models.customer_segments(P.customer_profile(enriched(spark, folder)), k)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    en = enriched(spark, folder)
    return models.churn_propensity(en, P.customer_profile(en).select("payer_account_id"))


def product_recommendations(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    return models.product_recommendations(P.product_frequency(enriched(spark, folder)), top)


def next_month_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.next_month_revenue_forecast(enriched(spark, folder))


def churn_propensity_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_holdout(enriched(spark, folder))


def products_used_together(spark: SparkSession, folder: str) -> DataFrame:
    return usage.products_used_together(enriched(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return usage.cohort_retention(read_transactions(spark, folder))


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.similar_names(read_table(spark, folder, "wallet_customers", ("account_id", "full_name")))


def remark_topics(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    return remarks.remark_topics(read_transactions(spark, folder), read_products(spark, folder), top)


def peak_24h_spending(spark: SparkSession, folder: str) -> DataFrame:
    return spending.peak_24h_spending(read_transactions(spark, folder), read_category_map(spark, folder))
