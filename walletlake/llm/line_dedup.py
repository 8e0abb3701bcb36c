"""Line deduplication that can take documents back.

The index keeps which document holds which long line, an exact table of reference counts for
the repeated lines, and one cuckoo filter per shard of that table.  Lines are first looked up
in the filters; only the hits, a small share, are joined with the exact table.  Deleting
documents lowers the counts again and removes lines from the filters that are no longer
repeated, so the index is then as if those documents had never come.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from walletlake.llm.cuckoo import CuckooFilter
from walletlake.llm.textarrays import WHITESPACE
from walletlake.operators.joins import broadcast_if_small
from walletlake.session import materialize, work_folder
from walletlake.sources.keyed_table import KeyedTable

MIN_DOCS = 3
MIN_CHARS = 20
# Lines of the index per shard, as of the first insertion.
SHARD_LINES = 500_000
# Below this size, all filters are sent to all tasks; above it, each shard's lines go to its filter.
FILTER_BYTES = 64 * 1024 * 1024

_SPACE = WHITESPACE.decode()
_LOWER = {c: c + 32 for c in range(65, 91)}
_HOLDINGS = "doc_id long, line binary, places array<int>"


def _line_holdings(min_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held: dict[bytes, list[int]] = {}
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    line = line.strip(_SPACE)
                    if len(line) >= min_chars:
                        key = hashlib.blake2b(line.translate(_LOWER).encode("utf-8", "surrogatepass"),
                                              digest_size=16).digest()
                        held.setdefault(key, []).append(place)
                ids.extend([doc] * len(held))
                keys.extend(held)
                places.extend(held.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(places, pa.list_(pa.int32()))], ["doc_id", "line", "places"])
    return find


def _as_longs(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype=np.int64)


class LineIndex:
    """Repeated lines over a growing and shrinking set of documents.

    ``folder`` must be on storage that driver and executors share.  A change counts the lines of
    the documents that come or go, and no others.  It writes new files and never alters old ones.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, min_docs: int = MIN_DOCS,
                 min_chars: int = MIN_CHARS) -> None:
        self.spark, self.min_docs, self.min_chars, self.shards = spark, min_docs, min_chars, 0
        self.folder = folder or work_folder(spark, "line-index")
        self._steps = 0
        self._added: dict[int, DataFrame] = {}          # lines by the step that brought them
        self._gone = spark.createDataFrame([], "doc_id long, until int")
        self.counts: KeyedTable | None = None
        self.filters = spark.createDataFrame([], "shard int, filter binary")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{self._steps}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int")

    @property
    def holdings(self) -> DataFrame:
        """doc_id, line and places of every long line of the documents that are there."""
        left = [df if step == self._steps else df.join(self._gone.where(F.col("until") > step), "doc_id", "left_anti")
                for step, df in self._added.items()]
        return reduce(DataFrame.unionByName, left) if left else self.spark.createDataFrame([], _HOLDINGS)

    @property
    def repeated(self) -> DataFrame:
        """line, n_docs and keeper of the lines that enough documents have."""
        return self.counts.read().where(F.col("n_docs") >= self.min_docs)

    def insert(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Count the lines of further documents; their ids must not be in the index."""
        self._steps += 1
        found = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
            _line_holdings(self.min_chars), _HOLDINGS)
        added = self._added[self._steps] = self._keep(found, "holdings")
        if self.counts is None:
            self.shards = added.count() // SHARD_LINES + 8
            self.counts = KeyedTable(self.spark, f"{self.folder}/counts", ["line"], self.shards)
        new = added.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        if self.counts.exists:
            known = self.counts.read().select("line", F.col("n_docs").alias("n"), F.col("keeper").alias("k"))
            new = new.join(known, "line", "left").select(
                "line", (F.col("n_docs") + F.coalesce("n", F.lit(0))).alias("n_docs"), F.greatest("keeper", "k").alias("keeper"))
        self._change(new)

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents back, given a frame whose first column holds their ids."""
        ids = doc_ids.select(F.col(doc_ids.columns[0]).alias("doc_id")).distinct()
        lines = materialize(self.holdings.join(ids, "doc_id", "left_semi").select("line").distinct(), "lines-of-deleted")
        self._steps += 1
        self._gone = self._gone.unionByName(self._keep(ids.withColumn("until", F.lit(self._steps)), "gone"))
        left = self.holdings.join(lines, "line", "left_semi").groupBy("line").agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        self._change(lines.join(left, "line", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0))))

    def _change(self, counts: DataFrame) -> None:
        """Save new counts of some lines, and bring the filters up to date with them."""
        before = self.repeated.select("line", F.lit(True).alias("was")) if self.counts.exists else None
        self.counts.upsert(counts.withColumn("gone", F.col("n_docs") == 0), self._steps, deleted="gone")
        lines = self.repeated.select("line", F.lit(True).alias("now"))
        lines = lines.withColumn("was", F.lit(None).cast("boolean")) if before is None else lines.join(before, "line", "full")
        lines = lines.select(self._shard().alias("shard"), F.substring("line", 1, 8).alias("key"),
                             F.col("now").isNotNull().alias("now"), F.col("was").isNotNull().alias("was"))
        self.filters = self._keep(
            lines.groupBy("shard").cogroup(self.filters.groupBy("shard"))
            .applyInPandas(_update_filter, "shard int, filter binary"), "filters")

    def _likely_repeated(self) -> DataFrame:
        """The held lines that the filters know, and few others."""
        lines = self.holdings.withColumn("shard", self._shard())
        size = self.filters.agg(F.coalesce(F.sum(F.octet_length("filter")), F.lit(0))).first()[0]
        if size <= FILTER_BYTES:
            filters = self.spark.sparkContext.broadcast(
                {r["shard"]: bytes(r["filter"]) for r in self.filters.collect()})
            return lines.mapInPandas(_seen_lines(filters), lines.schema)
        # Each shard's lines meet its filter, in several parts if many documents share a line.
        parts = F.broadcast(lines.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_LINES).alias("parts")))  # a row per shard
        lines = lines.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).drop("parts")
        filters = self.filters.join(parts, "shard").select("shard", "filter", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        return (lines.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part"))
                .applyInPandas(_seen_in_shard, lines.schema).drop("part"))

    def dropped_lines(self) -> DataFrame:
        """Per document that loses lines: doc_id and the places of those lines, from 0."""
        return (self._likely_repeated().join(broadcast_if_small(self.repeated), "line")
                .where(F.col("doc_id") != F.col("keeper"))
                .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places")))


def _update_filter(lines: pd.DataFrame, current: pd.DataFrame) -> pd.DataFrame:
    """Bring one shard's filter up to date with its lines; start anew if it overflows."""
    shard = int((lines if len(lines) else current)["shard"].iloc[0])
    now, was = lines["now"].to_numpy(dtype=bool), lines["was"].to_numpy(dtype=bool)
    keys = _as_longs(lines["key"])
    held = CuckooFilter.from_bytes(current["filter"].iloc[0]) if len(current) else None
    if held:
        for key in keys[was & ~now]:
            held.remove(int(key))
    if not held or not all(held.add(int(key)) for key in keys[now & ~was]):
        held = CuckooFilter.of(keys[now])
    return pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})


def _seen_in_shard(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if not len(lines) or not len(filters):
        return lines[:0]
    return lines[CuckooFilter.from_bytes(filters["filter"].iloc[0]).contains(_as_longs(lines["line"].str[:8]))]


def _seen_lines(filters):
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards = {k: CuckooFilter.from_bytes(v) for k, v in filters.value.items()}
        for batch in batches:
            hit = np.zeros(len(batch), dtype=bool)
            keys, shard = _as_longs(batch["line"].str[:8]), batch["shard"].to_numpy()
            for number in np.unique(shard):
                if number in shards:
                    mine = shard == number
                    hit[mine] = shards[number].contains(keys[mine])
            yield batch[hit]
    return seen


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, places: pd.Series) -> pd.Series:
    """Texts without the lines at the given places; null stays null."""
    def cut(text, dropped):
        if text is None:
            return None
        lines = text.split("\n")
        keep = np.ones(len(lines), dtype=bool)
        keep[dropped] = False
        return "\n".join(compress(lines, keep.tolist()))
    return pd.Series([cut(t, p) for t, p in zip(texts, places)], dtype=object)


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without repeated lines, plus n_lines (before) and n_dropped.

    Lines end at a line feed.  They are compared without white space at both ends and with A-Z
    in lower case.  A line of at least ``min_chars`` characters that occurs in at least
    ``min_docs`` documents stays only in the one with the largest id, there as often as it
    stood.  A null text counts as one empty line and becomes an empty text.  Ids are taken to
    be unique.  Columns already named n_lines or n_dropped are replaced.
    """
    index = LineIndex(docs.sparkSession, min_docs=min_docs, min_chars=min_chars)
    index.insert(docs, doc_id, text)
    drops = index.dropped_lines().select(F.col("doc_id").alias("__id"), F.col("places").alias("__places"))
    return (docs.withColumn(text, F.coalesce(F.col(text), F.lit("")))
            .join(drops, F.col(doc_id) == F.col("__id"), "left")
            .withColumn("n_lines", F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))) + F.lit(1).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("__places"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("__places").isNull(), F.col(text)).otherwise(
                _without_lines(F.when(F.col("__places").isNotNull(), F.col(text)), F.col("__places"))))
            .drop("__id", "__places"))
