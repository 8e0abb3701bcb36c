"""Customer-profile jobs: each reads the operator's tables from a folder and returns a frame.

``run_customer_profile`` is the production entry point: given the input folder and a
report path it checks the inputs, builds the profile and replaces the CSV report.
The other functions expose the individual features and reports under the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators import enrich as E
from walletlake.operators import profile as P
from walletlake.plans.profile_store import ProfileStore, merge_months
from walletlake.session import materialize, work_folder
from walletlake.sources.csv_report import read_csv_report, write_csv_report
from walletlake.sources.tables import read_category_map, read_profile_inputs, read_transactions


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return E.enrich_transactions(*read_profile_inputs(spark, folder))


def run_customer_profile(spark: SparkSession, input_folder: str, report_path: str,
                         grain: str = "month_of_year", keep_inactive: bool = False) -> DataFrame:
    """Build the profile from the three input tables and replace the CSV report.

    The profile is computed once; both the report and the returned frame are read from that copy.
    """
    profile = materialize(P.customer_profile(enriched(spark, input_folder), grain, keep_inactive), "profile")
    write_csv_report(profile, report_path)
    return profile


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return run_customer_profile(spark, folder, work_folder(spark, "customer_profile_report"))


def customer_profile_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return P.customer_profile(enriched(spark, folder), grain="year_month")


def customer_profile_keep_inactive(spark: SparkSession, folder: str) -> DataFrame:
    return P.customer_profile(enriched(spark, folder), keep_inactive=True)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile as a CSV report and read it back with the profile's types."""
    profile = P.customer_profile(enriched(spark, folder))
    path = work_folder(spark, "profile_csv")
    write_csv_report(profile, path)
    return read_csv_report(spark, path, profile.schema)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder)


def category_map_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return E.category_map_distinct(read_category_map(spark, folder))


def transaction_parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return E.transaction_parse_dates(read_transactions(spark, folder))


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return E.unmatched_transactions(*read_profile_inputs(spark, folder))


def flow_amount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.flow_amount_summary(enriched(spark, folder))


def flow_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.flow_count_summary(enriched(spark, folder))


def monthly_flow_amount_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_flow_amount_pivot(enriched(spark, folder))


def monthly_flow_count_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_flow_count_pivot(enriched(spark, folder))


def reward_points_total(spark: SparkSession, folder: str) -> DataFrame:
    return P.reward_points_total(enriched(spark, folder))


def lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return P.lifetime_revenue(enriched(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_revenue(enriched(spark, folder))


def this_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return P.this_month_revenue(enriched(spark, folder))


def global_latest_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return P.global_latest_timestamp(enriched(spark, folder))


def product_usage_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_usage_count(enriched(spark, folder))


def product_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_frequency(enriched(spark, folder))


def product_frequency_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_frequency_ranked(P.product_counts(enriched(spark, folder)))


def latest_used_product(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_used_product(P.product_counts(enriched(spark, folder)))


def top_products_wide(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_products_wide(P.product_counts(enriched(spark, folder)))


def nth_used_product(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return P.nth_used_product(P.product_counts(enriched(spark, folder)), n)


def profile_incremental_merge_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """A stored profile after all months of transactions were merged into it, oldest first."""
    store = ProfileStore(spark, work_folder(spark, "stored-profile"))
    merge_months(store, *read_profile_inputs(spark, folder))
    return store.read()


def profile_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_change(enriched(spark, folder))
