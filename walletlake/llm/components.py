"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that can be reached, for each node with a link.

    ``links`` has two columns of comparable type.  Each turn first hangs the larger neighbours
    of a node on the smallest one around it, then the smaller neighbours, until every node hangs
    on the smallest of its component.  The number of turns grows with the logarithm of the
    longest chain, and no turn makes more links than there were.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                      .distinct(), "links")
    state = None
    while state != (state := _fingerprint(now)):
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        around = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
        larger = (both.join(around, "node").where(F.col("low") > F.col("node"))
                  .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(
            F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
            F.col("least").alias("low"))
        now = materialize(smaller.unionByName(least.withColumnRenamed("least", "low"))
                          .where("node > low").distinct(), "links")
    return now.unionByName(now.select(F.col("low").alias("node"), "low").distinct()).withColumnRenamed("low", "component")


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())
