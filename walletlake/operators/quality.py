"""Data-quality checks: exact copies, transaction versions, flow conflicts, unknown labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.functions.digests import row_digest
from walletlake.operators.enrich import ENRICHED_CTE, FLOWS, PRODUCT_KEYS
from walletlake.sources.tables import TRANSACTION_COLUMNS

KNOWN_FLOWS = [label for label, _ in FLOWS]


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Groups of rows equal in all thirteen columns (NULL equals NULL), with their size."""
    cols = list(TRANSACTION_COLUMNS)
    return (transactions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select(*cols, "copies"))


def transaction_versions(transactions: DataFrame) -> DataFrame:
    """Transaction ids found in several rows: rows, distinct versions, date range.

    Rows are first collapsed to distinct versions with a multiplicity (NULL equals NULL),
    so an id with many exact copies costs one row per version in the second aggregate.  Versions
    of an id are told apart by a digest, so remarks and amounts aren't shuffled.
    """
    versions = (transactions.groupBy("txn_id", "last_modified_date", row_digest(TRANSACTION_COLUMNS).alias("_version"))
                .agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("txn_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("last_modified_date").alias("first_modified"),
        F.max("last_modified_date").alias("last_modified"))
        .where(F.col("rows") > 1))


def product_flow_conflicts(category_map: DataFrame) -> DataFrame:
    """Product keys mapped to more than one distinct flow label (exact comparison)."""
    return (category_map.groupBy(*PRODUCT_KEYS)
            .agg(F.array_sort(F.collect_set("txn_flow")).alias("flows"))
            .withColumn("flow_count", F.size("flows").cast("bigint"))
            .where(F.col("flow_count") > 1)
            .select(*PRODUCT_KEYS, "flow_count", "flows"))


def unknown_flow_labels(category_map: DataFrame, enriched: DataFrame) -> DataFrame:
    """Flow labels other than the three known ones, with map rows, products and
    enriched transaction rows carrying each."""
    unknown = ~F.col("txn_flow").isin(*KNOWN_FLOWS)
    in_map = (category_map.where(unknown).groupBy("txn_flow")
              .agg(F.count(F.lit(1)).alias("map_rows"),
                   F.count_distinct("product_id").alias("products")))
    in_txns = (enriched.where(unknown).groupBy("txn_flow")
               .agg(F.count(F.lit(1)).alias("txn_rows")))
    return (in_map.join(in_txns, "txn_flow", "left")
            .select("txn_flow", "map_rows", "products",
                    F.coalesce("txn_rows", F.lit(0)).cast("bigint").alias("txn_rows")))


_ALL = ", ".join(TRANSACTION_COLUMNS)

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT {_ALL}, COUNT(*) AS copies FROM rw_transaction_data
GROUP BY {_ALL} HAVING COUNT(*) >= 2
"""

TRANSACTION_VERSIONS_SQL = f"""
WITH v AS (SELECT {_ALL}, COUNT(*) AS c FROM rw_transaction_data GROUP BY {_ALL})
SELECT txn_id, SUM(c)::BIGINT AS rows, COUNT(*) AS versions,
       min(last_modified_date) AS first_modified, max(last_modified_date) AS last_modified
FROM v GROUP BY txn_id HAVING SUM(c) > 1
"""

PRODUCT_FLOW_CONFLICTS_SQL = """
SELECT product_id, product_type_id, module_id, COUNT(DISTINCT txn_flow) AS flow_count,
       list_sort(list(DISTINCT txn_flow)) AS flows
FROM product_category_map GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT txn_flow) > 1
"""

UNKNOWN_FLOW_LABELS_SQL = "WITH " + ENRICHED_CTE + """,
m AS (SELECT txn_flow, COUNT(*) AS map_rows, COUNT(DISTINCT product_id) AS products
      FROM product_category_map
      WHERE txn_flow NOT IN ('InFlow', 'OutFlow', 'Value Chain') GROUP BY 1),
t AS (SELECT txn_flow, COUNT(*) AS txn_rows FROM enriched GROUP BY 1)
SELECT m.txn_flow, m.map_rows, m.products, COALESCE(t.txn_rows, 0) AS txn_rows
FROM m LEFT JOIN t USING (txn_flow)
"""
