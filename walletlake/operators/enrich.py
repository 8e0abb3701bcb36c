"""Enrichment: join each payment transaction to its catalogue product and cash-flow label.

The category map is reduced to distinct (product_id, module_id, product_type_id, txn_flow)
rows and joined on three of those keys, so a product with two flows doubles its
transactions; repeated catalogue rows multiply them too.  Keys match NULL to NULL.

Because both joins use the same three keys with NULL-safe equality, the two dimension
tables are joined to each other first (a small join) and the fact table is joined once.
The combined dimension is broadcast only when its measured size is under a bound;
otherwise the join shuffles on the product keys and adaptive execution splits skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.timeparts import combine_date_time, lenient_date, midnight, month_of_year
from walletlake.operators.joins import broadcast_if_small, null_safe_join
from walletlake.session import materialize

PRODUCT_KEYS = ("product_id", "product_type_id", "module_id")
# The three cash-flow labels that get columns of their own, with their column stems.
FLOWS = (("InFlow", "inflow"), ("OutFlow", "outflow"), ("Value Chain", "valuechain"))

ENRICHED_COLUMNS = (
    "txn_id", "payer_account_id", "product_id", "product_type_id", "module_id", "amount",
    "reward_point", "revenue_amount", "last_modified_date", "time", "last_modified_date_bs",
    "created_date", "product_name", "txn_flow", "dates", "monthly",
)


def category_map_distinct(category_map: DataFrame) -> DataFrame:
    """Distinct (product_id, module_id, product_type_id, txn_flow) rows; NULL equals NULL."""
    return category_map.select("product_id", "module_id", "product_type_id", "txn_flow").distinct()


def product_flow_dimension(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """One row per (catalogue row, distinct flow) on equal product keys, NULL-safe.

    ``catalogue_copy`` numbers equal catalogue rows, for jobs that must tell apart what they match.
    """
    copy = F.row_number().over(Window.partitionBy(*PRODUCT_KEYS, "product_name").orderBy("product_name"))
    return null_safe_join(
        products.select(*PRODUCT_KEYS, "product_name", copy.alias("catalogue_copy")),
        category_map_distinct(category_map), PRODUCT_KEYS,
    ).select(*PRODUCT_KEYS, "product_name", "txn_flow", "catalogue_copy")


def join_products(transactions: DataFrame, products: DataFrame, category_map: DataFrame,
                  broadcast_bytes: int | None = None) -> DataFrame:
    """Transactions joined to catalogue name and flow label, before any derived columns."""
    dim = product_flow_dimension(products, category_map)
    dim = (broadcast_if_small(dim, ("product_name", "txn_flow")) if broadcast_bytes is None
           else broadcast_if_small(dim, ("product_name", "txn_flow"), broadcast_bytes))
    return null_safe_join(transactions, dim, PRODUCT_KEYS)


def stored_dimension(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """The catalogue with its flow labels, computed once for many small joins."""
    return broadcast_if_small(materialize(product_flow_dimension(products, category_map), "product-flows"),
                              ("product_name", "txn_flow"))


def enrich_with(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enriched transactions, given the result of ``stored_dimension``."""
    return _enriched_columns(null_safe_join(transactions.drop("remarks"), dimension, PRODUCT_KEYS))


def enrich_transactions(transactions: DataFrame, products: DataFrame,
                        category_map: DataFrame, broadcast_bytes: int | None = None,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Enriched transactions: product_name, txn_flow, parsed timestamps and month of year.

    ``dates`` is last_modified_date at the time of day in ``time`` (NULL if either is NULL;
    invalid time text fails the job).  Columns named in ``keep`` pass unchanged.  last_modified_date and created_date become
    timestamps at midnight; last_modified_date_bs is read leniently as a Gregorian date.
    """
    return _enriched_columns(join_products(transactions.drop("remarks"), products, category_map, broadcast_bytes), keep)


def _enriched_columns(joined: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return joined.select(
        "txn_id", "payer_account_id", "product_id", "product_type_id", "module_id", "amount",
        "reward_point", "revenue_amount",
        midnight("last_modified_date").alias("last_modified_date"),
        "time",
        lenient_date("last_modified_date_bs").alias("last_modified_date_bs"),
        midnight("created_date").alias("created_date"),
        "product_name", "txn_flow",
        combine_date_time("last_modified_date", "time").alias("dates"),
        month_of_year("last_modified_date").alias("monthly"), *keep,
    )


def transaction_parse_dates(transactions: DataFrame) -> DataFrame:
    """Per transaction row: its combined timestamp, lenient local-calendar date, creation
    timestamp and month number, with no join."""
    return transactions.select(
        "txn_id",
        combine_date_time("last_modified_date", "time").alias("dates"),
        lenient_date("last_modified_date_bs").alias("bs_date"),
        midnight("created_date").alias("created_ts"),
        month_of_year("last_modified_date").alias("monthly"),
    )


def unmatched_transactions(transactions: DataFrame, products: DataFrame,
                           category_map: DataFrame) -> DataFrame:
    """Transactions the enrichment drops, with reason ``no_product`` or ``no_flow``.

    The distinct product keys are tagged with whether any category-map row matches them;
    one left join of the fact table against that small key table finds both kinds of
    misses in a single pass.
    """
    flow_keys = (category_map.select(*PRODUCT_KEYS).distinct()
                 .withColumn("__has_flow", F.lit(True)))
    key_status = (null_safe_join(products.select(*PRODUCT_KEYS).distinct(), flow_keys,
                                 PRODUCT_KEYS, "left")
                  .select(*PRODUCT_KEYS, F.coalesce("__has_flow", F.lit(False)).alias("__has_flow"),
                          F.lit(True).alias("__has_product")))
    tagged = null_safe_join(transactions, broadcast_if_small(key_status), PRODUCT_KEYS, "left")
    return (tagged.where(F.col("__has_product").isNull() | ~F.col("__has_flow"))
            .withColumn("reason", F.when(F.col("__has_product").isNull(), F.lit("no_product"))
                        .otherwise(F.lit("no_flow")))
            .drop("__has_flow", "__has_product"))


# Reference statement of the enrichment for DuckDB, as a reusable common table expression.
ENRICHED_CTE = """
cmap AS (
  SELECT DISTINCT product_id, module_id, product_type_id, txn_flow FROM product_category_map
),
enriched AS (
  SELECT t.txn_id, t.payer_account_id, t.product_id, t.product_type_id, t.module_id,
         t.amount, t.reward_point, t.revenue_amount,
         CAST(t.last_modified_date AS TIMESTAMP) AS last_modified_date,
         t.time,
         CAST(try_strptime(t.last_modified_date_bs, '%Y-%m-%d') AS TIMESTAMP) AS last_modified_date_bs,
         CAST(t.created_date AS TIMESTAMP) AS created_date,
         p.product_name, m.txn_flow,
         strptime(CAST(t.last_modified_date AS VARCHAR) || ' ' || t.time, '%Y-%m-%d %H:%M:%S') AS dates,
         CAST(month(t.last_modified_date) AS INTEGER) AS monthly
  FROM rw_transaction_data t
  JOIN products p
    ON t.product_id IS NOT DISTINCT FROM p.product_id
   AND t.product_type_id IS NOT DISTINCT FROM p.product_type_id
   AND t.module_id IS NOT DISTINCT FROM p.module_id
  JOIN cmap m
    ON t.product_id IS NOT DISTINCT FROM m.product_id
   AND t.product_type_id IS NOT DISTINCT FROM m.product_type_id
   AND t.module_id IS NOT DISTINCT FROM m.module_id
)
"""

ENRICH_TRANSACTIONS_SQL = "WITH " + ENRICHED_CTE + "SELECT * FROM enriched"

CATEGORY_MAP_DISTINCT_SQL = """
SELECT DISTINCT product_id, module_id, product_type_id, txn_flow FROM product_category_map
"""

TRANSACTION_PARSE_DATES_SQL = """
SELECT txn_id,
       strptime(CAST(last_modified_date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS dates,
       CAST(try_strptime(last_modified_date_bs, '%Y-%m-%d') AS TIMESTAMP) AS bs_date,
       CAST(created_date AS TIMESTAMP) AS created_ts,
       CAST(month(last_modified_date) AS INTEGER) AS monthly
FROM rw_transaction_data
"""

UNMATCHED_TRANSACTIONS_SQL = """
SELECT t.*,
       CASE WHEN NOT EXISTS (
              SELECT 1 FROM products p
              WHERE t.product_id IS NOT DISTINCT FROM p.product_id
                AND t.product_type_id IS NOT DISTINCT FROM p.product_type_id
                AND t.module_id IS NOT DISTINCT FROM p.module_id)
            THEN 'no_product' ELSE 'no_flow' END AS reason
FROM rw_transaction_data t
WHERE NOT EXISTS (
        SELECT 1 FROM products p
        WHERE t.product_id IS NOT DISTINCT FROM p.product_id
          AND t.product_type_id IS NOT DISTINCT FROM p.product_type_id
          AND t.module_id IS NOT DISTINCT FROM p.module_id)
   OR NOT EXISTS (
        SELECT 1 FROM product_category_map m
        WHERE t.product_id IS NOT DISTINCT FROM m.product_id
          AND t.product_type_id IS NOT DISTINCT FROM m.product_type_id
          AND t.module_id IS NOT DISTINCT FROM m.module_id)
"""
