"""Benchmark decontamination: find passages of test items inside training documents.

An item's passages are its windows of 13 consecutive words.  Every run of 5 words in them is
hashed, and the hash marks bits in a map that all tasks get; it grows with the benchmark.  Wherever 13 words of a
document equal a window, one of the runs that start at every ninth word lies inside.  So only
these are looked up in the map, and the few windows around those found are compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.operators.joins import broadcast_if_small
from walletlake.session import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many lies in a benchmark window.
WORDS_PER_HIT = 20
# Words in a run that is looked up, at most.
RUN_WORDS = 5
# Bits of the map for each benchmark run: with two of 16 marked, about one in 70 other runs of a
# document is taken for one of them and compared for nothing.  A map has at least 2 ** 20 bits.
BITS_PER_RUN = 16

# Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _run_and_step(length: int) -> tuple[int, int]:
    """Words in a run, and from one run to the next, so that each window holds just one of them."""
    run = min(RUN_WORDS, (length + 1) // 2)
    return run, length - run + 1


def _bit(hash: Column, probe: int, map_bits: int) -> Column:
    """The place in the map that a hash marks for the first or second time."""
    return F.shiftrightunsigned(hash, 32 * probe).bitwiseAND(map_bits - 1)


def _run_map(table: DataFrame, lengths: Sequence[int]) -> tuple[Column, int]:
    """The marked bits as a constant array of 64-bit values, and their number."""
    words = F.split("window_text", " ")
    runs = F.lit(None).cast("array<bigint>")
    for n in lengths:
        run, step = _run_and_step(n)
        runs = F.when(F.col("length") == n, F.transform(
            F.sequence(F.lit(1), F.lit(step)), lambda i: F.xxhash64(F.slice(words, i, run)))).otherwise(runs)
    hashes = materialize(table.select(F.explode(runs).alias("hash")).distinct(), "benchmark-runs")
    map_bits = 1 << min(31, max(20, (hashes.count() * BITS_PER_RUN).bit_length()))
    bits = hashes.select(F.explode(F.array(*(_bit(F.col("hash"), probe, map_bits) for probe in (0, 1)))).alias("bit"))
    marked = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect()
    values = {r["at"]: r["bits"] for r in marked}
    # Written as text, which the planner turns into one constant.
    return F.split(F.lit(",".join(str(values.get(i, 0)) for i in range(map_bits // 64))), ",").cast("array<bigint>"), map_bits


def _likely_windows(words: str, length: int, run_map: Column, map_bits: int) -> Column:
    """Length and start, from 0, of all windows of ``length`` words around a run that the map knows."""
    run, step = _run_and_step(length)

    def marked(hash: Column, probe: int) -> Column:
        bit = _bit(hash, probe, map_bits)
        return F.get(run_map, F.shiftright(bit, 6).cast("int")).bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(63).cast("int"))) != 0

    places = F.sequence(F.lit(0), F.size(words) - run, F.lit(step))
    hashes = F.transform(places, lambda at: F.xxhash64(F.slice(words, at + 1, run)))
    found = F.array_compact(F.transform(hashes, lambda hash, i: F.when(marked(hash, 0) & marked(hash, 1), i * step)))
    starts = F.flatten(F.transform(found, lambda at: F.filter(
        F.sequence(at - (step - 1), at), lambda start: (start >= 0) & (start <= F.size(words) - length))))
    return F.when(F.size(words) >= length, F.transform(
        starts, lambda start: F.struct(F.lit(length).alias("length"), start.alias("start")))).otherwise(
        F.array().cast("array<struct<length: int, start: int>>"))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct window: length, window_text, items (ids as text).

    An item with fewer than ``window`` words, but not none, is one window.
    """
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), words(text).alias("w"))
             .where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1))))
    return (items.select("item", "length", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("window_text"))
            .groupBy("length", "window_text").agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW_WORDS, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items, hits, contaminated.

    ``n_hit`` counts words inside any occurrence of a benchmark window, ``hits`` lists these
    windows as (start, length) in words, and ``items`` the benchmark items they come from, in
    text order.  Null texts have no words.  Rows that share an id are judged as one document
    whose words are added up.  An empty benchmark contaminates nothing.
    """
    table = benchmark_windows(benchmark, item_id, item_text, window)
    lengths = sorted(r["length"] for r in table.select("length").distinct().collect())  # at most ``window`` values
    read = docs.select(F.col(doc_id).alias("doc_id"), words(text).alias("w"))
    run_map, map_bits = _run_map(table, lengths)
    # The first entry stands for the document itself and keeps it when nothing is found.
    itself = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("start")))
    marked = [_likely_windows("w", n, run_map, map_bits) for n in lengths]
    looked_up = (read.select("doc_id", "w", F.inline(F.concat(itself, *marked)))
                 .withColumn("text", F.when(F.col("length") > 0, F.array_join(F.slice("w", F.col("start") + 1, F.col("length")), " ")))
                 .select("doc_id", "length", "start", "text", F.when(F.col("length") == 0, F.size("w")).alias("n_words")))
    table = broadcast_if_small(table.drop("length"), ["window_text"])
    found = (looked_up.join(table, F.col("text") == F.col("window_text"), "left")
             .where((F.col("length") == 0) | F.col("items").isNotNull())
             .select("doc_id", "items", "n_words", F.when(F.col("length") > 0, F.struct("start", "length")).alias("hit")))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, h: F.struct(F.greatest(a["end"], h["start"] + h["length"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - F.greatest(a["end"], h["start"]))).alias("n")),
        lambda a: a["n"].cast("long"))
    return (found.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.array_sort(F.collect_set("hit")).alias("hits"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("n_hit", covered)
            .select("doc_id", "n_words", "n_hit", "items", "hits",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the contaminated ones; options as for ``contamination``."""
    bad = contamination(docs, benchmark, doc_id=doc_id, **options).where("contaminated")
    return docs.join(bad.select(F.col("doc_id").alias("__id")), F.col(doc_id) == F.col("__id"), "left_anti")


def drop_spans(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               **options) -> DataFrame:
    """``docs`` with every word inside a benchmark window cut out of its text.

    What follows a cut word up to the next word goes with it.  Ids are taken to be unique.
    """
    hits = (contamination(docs, benchmark, doc_id=doc_id, text=text, **options).where("n_hit > 0")
            .select(F.col("doc_id").alias("__id"), F.flatten(F.transform(
                "hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))).alias("__cut")))
    # With the text before the first word in front, word number i is piece i + 1.
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"({_WORD}(?:{_BETWEEN})?)"), F.lit(1))
    lead = F.regexp_extract(F.col(text), f"^(?:{_BETWEEN})?", 0)
    left = F.concat(lead, F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("__cut", i)), ""))
    return (docs.join(hits, F.col(doc_id) == F.col("__id"), "left")
            .withColumn(text, F.when(F.col("__cut").isNull(), F.col(text)).otherwise(left))
            .drop("__id", "__cut"))
