"""Running totals over a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one slice of the order holds on average.
SLICE_ROWS = 2000


def running_total(df: DataFrame, value: str, position: Column, slices: int, out: str,
                  order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` up to and including each row.

    ``position`` places a row in [0, 1) consistently with ``order``; rows are cut into
    ``slices`` equal stretches of it.  Each stretch adds up on its own, and starts from the
    total of the stretches before it.  With ``within``, each group has totals of its own.
    """
    cut = df.withColumn("__slice", F.least(F.floor(position * slices), F.lit(slices - 1)))
    keys = [*within, "__slice"]
    earlier = Window.partitionBy(*within).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*keys).agg(F.sum(value).alias("__sum"))
              .withColumn("__start", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)))
              .select("__start", *(F.col(k).alias(f"__k_{k}") for k in keys)))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    return (cut.withColumn(out, F.sum(value).over(inside)).join(starts, same)
            .withColumn(out, F.col(out) + F.col("__start"))
            .drop("__start", "__slice", *(f"__k_{k}" for k in keys)))
