"""Exact duplicates by text digest, with the most frequent texts split off first.

A Misra-Gries summary of the digests names every text that could make up more than one in
``HEAVY_SLOTS`` of all rows.  Their exact totals fit in a small broadcast table, so their
rows are decided where they lie.  All other digests meet in an ordinary shuffle, where no
group can be large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.session import materialize

# Counters of the frequency summary: bounds the broadcast table to as many rows.
HEAVY_SLOTS = 1000


def normalised_text(text: str) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    # A lone space needs no replacing, so the pattern passes over it.
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _summarise(counts: Counter, slots: int) -> Counter:
    """Misra-Gries reduction: keep at most ``slots`` counters by lowering all of them."""
    if len(counts) <= slots:
        return counts
    floor = counts.most_common(slots + 1)[-1][1]
    return Counter({k: n - floor for k, n in counts.items() if n > floor})


def frequent_values(df: DataFrame, column: str, slots: int = HEAVY_SLOTS) -> DataFrame:
    """At most ``slots`` values, among them each one that fills over 1/(slots + 1) of the rows."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = _summarise(counts, slots)
        yield pa.RecordBatch.from_pydict({"value": pa.array(list(counts), batch_type),
                                          "weight": pa.array(list(counts.values()), pa.int64())})

    batch_type = pa.binary()
    return (df.select(column).mapInArrow(summarise, "value binary, weight long")
            .groupBy("value").agg(F.sum("weight").alias("weight"))
            .orderBy(F.desc("weight"), "value").limit(slots)
            .select(F.col("value").alias(column)))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     slots: int = HEAVY_SLOTS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after every white-space run becomes one space.  The row
    with the smallest id of a group stays.  Null texts equal empty ones.  If an id occurs in
    several rows, each of them counts towards the group and gets its own result row.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    digests = materialize(docs.select(
        F.col(doc_id).alias("doc_id"),
        F.unhex(F.sha2(normalised_text(text), 256)).alias("digest")), "digests")
    totals = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    suspects = F.broadcast(frequent_values(digests, "digest", slots))
    heavy = materialize(digests.join(suspects, "digest").groupBy("digest").agg(*totals)
                        .where(F.col("group_size") * (slots + 1) > digests.count()), "heavy")
    rest = digests.join(F.broadcast(heavy), "digest", "left_anti")
    decided = digests.join(F.broadcast(heavy), "digest").unionByName(
        rest.join(rest.groupBy("digest").agg(*totals), "digest"))
    return decided.select("doc_id", "keep_id", "group_size",
                          (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256"))
