"""walletlake: Spark-native loading and customer profiling for a mobile-wallet operator.

The package turns payment transactions into per-account cash-flow, revenue, reward,
recency and top-product profiles, runs config-driven full and windowed incremental loads
into partitioned Parquet, and provides the supporting table copies, CSV reports,
raw-file ingestion, readiness checks and streaming feeds.  Everything is expressed with
the DataFrame, SQL and Structured Streaming APIs so Catalyst plans the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
