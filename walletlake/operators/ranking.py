"""Global ranks without a single-partition window.

``count_smaller`` gives each row the number of rows whose key is strictly smaller, for several
keys in one pass.  Equal values of a key are first collapsed to one row with a multiplicity, so
a value shared by a third of all rows costs one row.  The distinct values are
range-partitioned, counted cumulatively inside each partition, and offset by the totals of the
partitions before it; only one row per partition and key ever meets in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.session import materialize


def count_smaller(df: DataFrame, outs: Mapping[str, str]) -> DataFrame:
    """``df`` with a column ``outs[key]`` for each key: how many rows have a smaller non-NULL key.

    Rows with a NULL key get NULL.  The keys must have a common type, such as numbers.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    entries = F.array(*(F.struct(F.lit(key).alias("__key"), F.col(key).alias("__value")) for key in outs))
    values = (df.select(F.inline(entries)).where(F.col("__value").isNotNull())
              .groupBy("__key", "__value").agg(F.count(F.lit(1)).alias("__cnt")))
    # Written once, so that all uses below see the same partition numbers.
    ranged = materialize(values.repartitionByRange(parts, "__key", "__value")
                         .withColumn("__pid", F.spark_partition_id()), "ranges")
    before_in_part = Window.partitionBy("__pid", "__key").orderBy("__value").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("__before", F.coalesce(F.sum("__cnt").over(before_in_part), F.lit(0)))
    # One row per range partition and key: bounded by the partition count, not by the data.
    totals = ranged.groupBy("__pid", "__key").agg(F.sum("__cnt").alias("__total"))
    parts_before = Window.partitionBy("__key").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", "__key", F.coalesce(F.sum("__total").over(parts_before), F.lit(0)).alias("__offset"))
    smaller = materialize(local.join(F.broadcast(offsets), ["__pid", "__key"]).select(
        "__key", "__value", (F.col("__offset") + F.col("__before")).cast("bigint").alias("__smaller")), "ranks")
    for key, out in outs.items():
        ranks = smaller.where(F.col("__key") == key).select("__value", F.col("__smaller").alias(out))
        df = df.join(ranks, F.col(key) == F.col("__value"), "left").drop("__value")
    return df


def quantile_score(smaller: str, total, buckets: int = 5):
    """1 + floor(buckets x smaller / total): equal values share a score."""
    return (F.lit(1) + F.floor(F.lit(buckets) * F.col(smaller) / total)).cast("int")
