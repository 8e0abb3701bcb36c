"""N-gram Jaccard join: which documents share most of their word shingles.

Documents with equal shingle sets are one set from the start.  Only shingles that several sets
have can link them, so these are found first and ordered from rare to common.  Two sets that are
similar enough share one of the first shingles in this order, and an index lists the sets by
those.  Two relations between sets save most of the work on the index:

* Every set is compared with the one it shares most of its first shingles with, its neighbour.
  How much the neighbour shares with other sets is counted once; for the sets around it, only the
  few shingles in which they differ from it are looked up, and its count is put right by these.
* Entries of a list form blocks by group and position.  A block is passed over as a whole when
  its sets are in one group already, too small or large, or stand too far back in their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.components import connected_components
from walletlake.llm.textarrays import mix64, shingle_sets
from walletlake.session import materialize

WORDS = 5
PERCENT = 75

# Shingles that are compared within one task, on average.
PART_SHINGLES = 1_500_000
# A shingle in this share of all documents, or in this many, is very common: it is put last in the
# order without being counted in one task.  A sample shows which ones are, by about SAMPLE_HITS
# documents each.  This changes the work, not the result.
COMMON_SHARE = 0.02
COMMON_DOCS = 1_000_000
SAMPLE_HITS = 80
# Tasks that very common shingles are dealt to, at least.
_SALTS = 64
# Bits that stand for a set's shingles where two sets are compared at a glance.
_BITS = 1024
# Sets that each list draws by chance to find links between groups early.
_DRAWS = 8
_COMMON = 2**31 - 1


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row's set, whatever the order of its members."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix64(hashes + np.uint64(1)), out=sums[1:])
    return mix64(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _measure(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = shingle_sets(batch.column(1), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets), pa.int64()), pa.array(_set_keys(hashes, offsets), pa.int64())],
                ["doc_id", "n_shingles", "set_key"])
    return measure


def _explode_hashes(words: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch.column(0), words)[0].view(np.int64))], ["hash"])
    return explode


def _pack(words: int, parts: int, common: np.ndarray):
    """Deal the shingles of a batch to ``parts``: 4 bytes each, with the sets they belong to.

    Very common shingles go by their number in ``common`` to parts below 0, spread by document, for
    many documents can have the same set.
    """
    salts = max(_SALTS, parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = shingle_sets(batch.column(1), words)
            if not len(hashes):
                continue
            keys = _set_keys(hashes, offsets)
            rows = np.repeat(np.arange(len(keys), dtype=np.int32), np.diff(offsets))
            part, mark = (hashes % np.uint64(parts)).astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32)
            if len(common):
                number = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                hot = common[number] == hashes
                spread = mix64(np.asarray(batch.column(0).fill_null(-1)).view(np.uint64)) % np.uint64(salts)
                part[hot], mark[hot] = -1 - spread.astype(np.int32)[rows[hot]], number[hot]
            order = np.argsort(part, kind="stable")
            part, mark, rows = part[order], mark[order], rows[order]
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            owners, counts, marks = [], [], []
            for lo, hi in zip(cuts, cuts[1:]):
                starts = np.flatnonzero(np.diff(rows[lo:hi], prepend=-1))
                owners.append(keys[rows[lo:hi][starts]].tobytes())
                counts.append(np.diff(starts, append=hi - lo).astype(np.int32).tobytes())
                marks.append(mark[lo:hi].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int32()), pa.array(owners, pa.binary()),
                                              pa.array(counts, pa.binary()), pa.array(marks, pa.binary())],
                                             ["part", "owners", "counts", "marks"])
    return pack


def _count_sets(packed: pa.Table) -> pa.Table:
    """The shingles of one part that several sets have, with the number of these sets."""
    part = packed["part"][0].as_py()
    owners, counts, marks = (np.frombuffer(b"".join(packed[name].to_pylist()), dtype=kind) for name, kind in (
        ("owners", np.int64), ("counts", np.int32), ("marks", np.uint32)))
    owners = np.repeat(owners, counts)
    n_sets = np.full(len(marks), _COMMON, dtype=np.int32)
    if part >= 0:
        order = np.argsort(marks)
        marks, owners = marks[order], owners[order]
        same = marks[1:] == marks[:-1]
        several = np.append(same, False) | np.insert(same, 0, False)
        marks, owners = marks[several], owners[several]
        order = np.lexsort((owners, marks))
        marks, owners = marks[order], owners[order]
        fresh = np.ones(len(marks), dtype=bool)         # a set that several documents have counts once
        fresh[1:] = (marks[1:] != marks[:-1]) | (owners[1:] != owners[:-1])
        marks, owners = marks[fresh], owners[fresh]
        _, places, sizes = np.unique(marks, return_inverse=True, return_counts=True)
        n_sets = sizes[places].astype(np.int32)
        marks, owners, n_sets = marks[n_sets > 1], owners[n_sets > 1], n_sets[n_sets > 1]
    return pa.table({"set_key": pa.array(owners, pa.int64()), "n_sets": pa.array(n_sets, pa.int32()),
                     "shingle": pa.array((part if part >= 0 else -1) * 2**32 + marks.astype(np.int64), pa.int64())})


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each set one bit per class of its shared shingles: whether their number is odd.

    Two sets differ in at least as many shingles as in bits.
    """
    for batch in batches:
        shared = batch.column(batch.schema.get_field_index("shared"))
        rows = np.repeat(np.arange(len(shared)), shared.value_lengths().to_numpy())
        places, counts = np.unique(rows * _BITS + shared.flatten().to_numpy() % _BITS, return_counts=True)
        odd = np.zeros(len(shared) * _BITS, dtype=np.uint8)
        odd[places] = counts & 1
        longs = pa.array(np.packbits(odd).view(np.int64))
        bits = pa.ListArray.from_arrays(np.arange(len(shared) + 1, dtype=np.int32) * (_BITS // 64), longs)
        yield pa.RecordBatch.from_arrays([*batch.columns, bits], [*batch.schema.names, "bits"])


def _common_shingles(texts: DataFrame, n_docs: int, words: int) -> np.ndarray:
    """Hashes, ascending, of very common shingles: at most 1 / share per document's length."""
    share = min(COMMON_SHARE, COMMON_DOCS / max(n_docs, 1))
    n_sample = SAMPLE_HITS / share
    sample = texts.sample(min(1.0, n_sample / max(n_docs, 1)), seed=5)
    found = (sample.mapInArrow(_explode_hashes(words), "hash long").groupBy("hash").count()
             .where(F.col("count") > share * min(n_docs, n_sample)).where("count > 20"))
    return np.sort(np.array([r["hash"] for r in found.collect()], dtype=np.int64).view(np.uint64))


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Shared members that two sets of these sizes need at least."""
    return F.ceil((a + b) * percent / (100.0 + percent) - 1e-9)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of set keys a and b with the sizes of both sets and of their overlap."""
    one, other = (sets.select(F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"shared_{x}"))
                  for x in "ab")
    return (pairs.join(one, "a").join(other, "b")
            .withColumn("overlap", F.size(F.array_intersect("shared_a", "shared_b"))).drop("shared_a", "shared_b"))


def _derived_overlaps(pairs: DataFrame, sets: DataFrame, neighbours: DataFrame) -> DataFrame:
    """As ``_overlaps``, but for a set with a similar neighbour derived from the neighbour's overlap.

    Pairs of a set and its own neighbour are known already and left out.
    """
    c = F.col
    near = (neighbours.withColumn("differing", c("n_a") + c("n_b") - 2 * c("overlap")).where("differing < n_a")
            .select(c("a").alias("set_key"), c("b").alias("near"), "overlap", "differing"))
    met = pairs.join(_pair(near, "a").withColumnRenamed("set_key_a", "a"), "a", "left").join(
        _pair(near, "b").withColumnRenamed("set_key_b", "b"), "b", "left")
    # Of both sets, x is the one more like its neighbour, and z the other.
    turned = F.coalesce(c("differing_b") < c("differing_a"), c("differing_b").isNotNull())
    x, z = (F.struct(c(k).alias("key"), c(f"near_{k}").alias("near"), c(f"overlap_{k}").alias("overlap")) for k in "ab")
    met = (met.select(F.when(turned, z).otherwise(x).alias("x"), F.when(turned, x).otherwise(z).alias("z"))
           .where(~F.coalesce(c("x.near") == c("z.key"), F.lit(False)) & ~F.coalesce(c("z.near") == c("x.key"), F.lit(False))))
    met = materialize(met.select(c("x.key").alias("x"), c("z.key").alias("z"), c("x.near").alias("near"),
                                 F.coalesce("x.near", "x.key").alias("asked"),
                                 F.when(c("x.near") == c("z.near"), c("z.overlap")).alias("known")), "met-sets")

    counted = _overlaps(met.where("known IS NULL").select(c("asked").alias("a"), c("z").alias("b")).distinct(), sets)
    one, other, third = (sets.select(c("set_key").alias(k), c("n").alias(f"n_{k}"), c("shared").alias(f"shared_{k}"))
                         for k in ("x", "near", "z"))
    changes = (met.select("x", "near").distinct().join(one, "x").join(other, "near", "left")
               .select("x", "n_x", F.array_except("shared_x", "shared_near").alias("more"),
                       F.array_except("shared_near", "shared_x").alias("less")))
    more, less = (F.coalesce(F.size(F.array_intersect(k, "shared_z")), F.lit(0)) for k in ("more", "less"))
    change = F.when(c("near").isNull(), 0).otherwise(more - less)
    return (met.join(counted.select(c("a").alias("asked"), c("b").alias("z"), "overlap"), ["asked", "z"], "left")
            .join(changes, "x").join(third, "z")
            .select(c("x").alias("a"), c("z").alias("b"), c("n_x").alias("n_a"), c("n_z").alias("n_b"),
                    (F.coalesce("known", "overlap") + change).alias("overlap")))


def _linked(percent: int) -> Column:
    return F.col("overlap") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("overlap")) * percent


def _indexed_sets(docs: DataFrame, measured: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets that may have a partner: set_key, n, shared (rare shingles first), own (how many
    shingles no other set has; these come before all others) and n_indexed (how many of shared
    are in the index) and bits (see ``_parities``)."""
    totals = measured.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    parts = totals[1] // PART_SHINGLES + 8
    packed = docs.mapInArrow(_pack(words, parts, _common_shingles(docs.select("text"), totals[0], words)),
                             "part int, owners binary, counts binary, marks binary")
    shared = (packed.groupBy("part").applyInArrow(_count_sets, "set_key long, n_sets int, shingle long")
              .groupBy("set_key").agg(F.array_sort(F.collect_set(F.struct("n_sets", "shingle")))["shingle"].alias("shared")))
    sizes = measured.groupBy("set_key").agg(F.max("n_shingles").cast("int").alias("n"))
    first = F.floor(F.col("n") * (100 - percent) / 100.0 + 1e-9).cast("int") + 1
    sets = (shared.join(sizes, "set_key").withColumn("own", F.col("n") - F.size("shared"))
            .withColumn("n_indexed", first - F.col("own")).where("n_indexed > 0"))
    return sets.mapInArrow(_parities, "set_key long, shared array<long>, n int, own int, n_indexed int, bits array<long>")


def _neighbours(index: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set with the one that leads most of its lists: a, b, n_a, n_b, overlap.

    A list is led by the set with the smallest share of shingles of its own.  Among edited copies
    that is the text they were made from, which is more like each of them than they are alike.
    """
    leaders = index.groupBy("shingle").agg(F.min(F.struct(F.col("own") / F.col("n"), "set_key"))["set_key"].alias("b"),
                                           F.count(F.lit(1)).alias("length")).where("length > 1").drop("length")
    best = (index.join(leaders, "shingle").where("set_key != b").groupBy(F.col("set_key").alias("a"), "b").count()
            .groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b")))
    return materialize(_overlaps(best, sets), "neighbours")


def _pair(df: DataFrame, x: str) -> DataFrame:
    """The columns of ``df`` as those of set ``x``, a or b, of a pair that meets in one list."""
    return df.withColumnsRenamed({c: f"{c}_{x}" for c in df.columns if c != "shingle"})


def _may_link(percent: int) -> Column:
    """Whether two entries of a list can belong to linked sets, by sizes, places and bits."""
    c = F.col
    differing = reduce(add, (F.bit_count(c("bits_a")[i].bitwiseXOR(c("bits_b")[i])) for i in range(_BITS // 64)))
    unshared = (c("n_a") + c("n_b")) * (100.0 - percent) / (100 + percent) + 1e-9     # at most, in both together
    return ((c("n_a") * 100 >= c("n_b") * percent) & (c("n_b") * 100 >= c("n_a") * percent)
            & (c("place_a") + c("place_b") <= unshared) & (c("own_a") + c("own_b") + differing <= unshared))


def _open_lists(index: DataFrame, sets: DataFrame, groups: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Entries of the lists in which several groups meet, with what is known about each set."""
    known = neighbours.select(F.col("a").alias("set_key"), F.col("b").alias("near"), F.col("overlap").alias("near_overlap"))
    facts = (sets.select("set_key", "bits").join(groups, "set_key", "left").join(known, "set_key", "left")
             .withColumn("group", F.coalesce("component", "set_key")).drop("component"))
    entries = index.join(facts, "set_key").withColumn("stretch", F.floor(F.col("place") * 16 / F.col("n")))
    lists = entries.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
    return materialize(entries.join(lists.select("shingle"), "shingle", "left_semi"), "open-lists")


def _chance_meetings(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with a few others in its lists, which are the same in many lists: a, b.

    Where many sets of two groups are linked, this joins the groups before all pairs are looked at.
    """
    draws = [F.min(F.struct(F.xxhash64("set_key", F.lit(i)).alias("draw"), "set_key", "n", "own", "place", "bits", "group"))
             for i in range(_DRAWS)]
    drawn = entries.groupBy("shingle").agg(F.array_distinct(F.array(*draws)).alias("drawn")).select("shingle", F.inline("drawn"))
    return (_pair(entries, "a").join(_pair(drawn, "b"), "shingle")
            .where((F.col("group_a") != F.col("group_b")) & _may_link(percent))
            .select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")).distinct())


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets from different groups that may be similar enough: a, b."""
    c = F.col
    blocks = entries.groupBy("shingle", "group", "stretch").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.min("place").alias("front"), F.count(F.lit(1)).alias("members"))
    unshared = (c("high_a") + c("high_b")) * (100.0 - percent) / (100 + percent) + 1e-9
    # Of two blocks, a is the one with fewer members, so that opening it first makes few rows.
    met = _pair(blocks, "a").join(_pair(blocks, "b"), "shingle").where(
        (c("group_a") != c("group_b")) & (F.struct("members_a", "group_a") < F.struct("members_b", "group_b"))
        & (c("high_a") * 100 >= c("low_b") * percent) & (c("high_b") * 100 >= c("low_a") * percent)
        & (c("front_a") + c("front_b") <= unshared)).select("shingle", "group_a", "stretch_a", "group_b", "stretch_b")
    pairs = (met.join(_pair(entries, "a"), ["shingle", "group_a", "stretch_a"])
             .join(_pair(entries, "b"), ["shingle", "group_b", "stretch_b"]).where(_may_link(percent)))
    # Of two sets with the same neighbour, one part of the overlap lies inside it and one outside.
    most = (F.least("near_overlap_a", "near_overlap_b")
            + F.least(c("n_a") - c("near_overlap_a"), c("n_b") - c("near_overlap_b")))
    hopeless = (c("near_a") == c("near_b")) & (most < _needed(c("n_a"), c("n_b"), percent))
    compared = (c("near_a") == c("set_key_b")) | (c("near_b") == c("set_key_a"))
    return (pairs.where(~F.coalesce(hopeless, F.lit(False)) & ~F.coalesce(compared, F.lit(False)))
            .select(c("set_key_a").alias("a"), c("set_key_b").alias("b")).distinct())


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``words`` words, with A-Z in lower case, or its
    whole word sequence if it has fewer.  Two documents are linked when their sets share at least
    ``percent`` per cent of their union, and ``component_id`` is the smallest id that links lead
    to.  No link is missed, but sets and shingles are told apart by hashes.  Documents without
    words, null texts among them, are linked with nothing.  Rows with the same id count as
    documents of their own.  Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    measured = materialize(docs.mapInArrow(_measure(words), "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    sets = materialize(_indexed_sets(docs, measured, words, percent), "indexed-sets")
    index = materialize(sets.select("set_key", "n", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("n_indexed"))))
                        .select("set_key", "n", "own", (F.col("pos") + F.col("own")).alias("place"), F.col("col").alias("shingle")),
                        "shingle-index")
    neighbours = _neighbours(index, sets)
    groups = connected_components(neighbours.where(_linked(percent)))
    for meet in (_chance_meetings, _candidates):
        entries = _open_lists(index, sets, groups.withColumnRenamed("node", "set_key"), neighbours)
        links = _derived_overlaps(meet(entries, percent), sets, neighbours).where(_linked(percent)).select("a", "b")
        groups = connected_components(links.unionByName(groups.toDF("a", "b")))

    members = measured.where("n_shingles > 0")
    firsts = (members.groupBy("set_key").agg(F.min("doc_id").alias("first"))
              .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    return (members.join(firsts.join(least, "component").select("set_key", "component_id"), "set_key")
            .select("doc_id", "n_shingles", "component_id")
            .unionByName(measured.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the smallest id of each component; options as for ``similar_documents``.

    Rows with the same id stay or go together, and rows without an id stay.
    """
    gone = similar_documents(docs, doc_id=doc_id, **options).where("doc_id != component_id")
    return docs.join(gone.select(F.col("doc_id").alias("__id")).distinct(), F.col(doc_id) == F.col("__id"), "left_anti")
