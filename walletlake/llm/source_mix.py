"""Mixing sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words of its source up to and including it,
in shuffled order, divided by the source's target.  Taking documents in the order of these
times serves all sources in proportion to their targets, and the mix ends where the total
budget is used up.  A source with a target above its size is gone through again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.running_totals import SLICE_ROWS, running_total
from walletlake.operators.joins import broadcast_if_small
from walletlake.session import materialize

# A document can enter the mix at most this many times.
MAX_REPEATS = 3
# Times that smaller documents are looked for to fill what is left below a target.
FILLING_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size
    by them.  No target exceeds ``max_repeats`` times its source's size; what is cut off goes
    to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = (sources.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * max_repeats)
              .withColumn("fills_at", F.col("cap") / F.col("weight")))
    # Raise a common level until the capped shares add up to the total.  In the order in which
    # sources fill up, the level is what is left for the unfilled ones per unit of weight.
    everything = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (ranked.withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix_plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[int] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
             seed: int = 17) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts words between white space; ``taken`` is size times copies.  The order
    within a source depends on ``seed`` and the id alone, so reruns agree.  Null or empty
    texts have size 0 and take no budget; they enter the mix once if their turn comes before
    its end.  Rows that share an id are placed next to each other.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    sizes = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.size(words).cast("long").alias("size"),
        ((F.xxhash64(F.lit(seed), F.col(doc_id)) / 2.0 ** 64) + 0.5).alias("shuffled")), "mix-sizes")
    slices = sizes.count() // SLICE_ROWS + 1
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "__source")
    queued = running_total(sizes, "size", F.col("shuffled"), slices, "served",
                           ["shuffled", "doc_id", "size"], within=["source"])
    queued = queued.join(broadcast_if_small(targets, ["__source"]),
                         F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    def entry(copy):
        finish = (copy * F.col("source_size") + F.col("served")) / F.greatest("target", F.lit(1.0))
        return F.struct(finish.alias("finish"), F.col("doc_id"), copy.alias("copy"), F.col("size"))

    # The copies that are finished by the time their source reaches its target.
    turns = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda copy: F.when(
        F.col("size") == 0, copy == 0).otherwise(
        copy * F.col("source_size") + F.col("served") <= F.col("target")))
    queued = materialize(queued.withColumn("entries", F.transform(turns, entry)), "mix-queue")
    order = ["finish", "doc_id", "copy", "size"]
    used = running_total(queued.select(F.inline("entries")), "size", F.least("finish", F.lit(1.0)),
                         slices, "used", order)
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    end = used.where(F.col("used") <= budget).agg(F.max(F.struct(*order)).alias("end"))
    copies = F.size(F.filter("entries", lambda e: e <= F.col("end")))
    mixed = materialize(queued.crossJoin(F.broadcast(end))          # ``end`` is one row
                        .withColumn("copies", F.when(F.col("end").isNull(), 0).otherwise(copies))
                        .drop("entries", "end"), "mix-taken")
    for _ in range(FILLING_PASSES):
        mixed = materialize(_fill_gaps(mixed, slices, max_repeats), "mix-filled")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def _fill_gaps(mixed: DataFrame, slices: int, max_repeats: int) -> DataFrame:
    """Add a copy of documents that fit between what was taken of their source and its target.

    The document that would have crossed the target left this gap.  It matters in small sources
    with long documents.  Documents with the fewest copies come first, so none is repeated while
    others that fit are still missing.
    """
    gaps = (mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n"))
            .select(F.col("source").alias("__source"), (F.col("t") - F.col("n")).alias("gap")))
    fits = (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("copies") < max_repeats)
    mixed = (mixed.join(broadcast_if_small(gaps, ["__source"]), F.col("source").eqNullSafe(F.col("__source")))
             .withColumn("filling", F.when(fits, F.col("size")).otherwise(0))
             .withColumn("turn", F.col("copies") % max_repeats))
    filled = running_total(mixed, "filling", (F.col("turn") + F.col("shuffled")) / max_repeats, slices * max_repeats,
                           "filled", ["turn", "shuffled", "doc_id", "size"], within=["source"])
    more = F.when((F.col("filling") > 0) & (F.col("filled") <= F.col("gap")), 1).otherwise(0)
    return filled.withColumn("copies", F.col("copies") + more).drop("__source", "gap", "filling", "filled", "turn")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` that enter it, each as often as it was taken.

    Columns are those of ``docs``; options as for ``mix_plan``.  Ids are taken to be unique.
    """
    plan = mix_plan(docs, doc_id=doc_id, **options).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("copies").alias("__copies"))
    return (docs.join(plan, F.col(doc_id) == F.col("__id"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .drop("__id", "__copies", "__copy"))
