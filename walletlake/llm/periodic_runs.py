"""Periodic runs: stretches of a text whose words repeat with a fixed period.

A dictionary of basic factors gives equal stretches of 1, 2, 4, 8, ... words the same name; the
names of one length come from pairs of names of half that length.  Where a stretch occurs again
so soon that both occurrences lie within twice its length, their distance is a candidate period.
Starts in a row with one distance form a run, which ends one factor and one period after the last
of them.  Runs longer than their factor turn up at several lengths and are reported once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.textarrays import WHITESPACE, mix64

MIN_WORDS = 24
MIN_REPEATS = 3
# Words of short texts that are looked at together, and bytes of long ones that are split at once.
CHUNK_WORDS = 1 << 17
PIECE_BYTES = 1 << 20

_SPACE = re.compile(b"[" + re.escape(WHITESPACE) + b"]")
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeated_stretches(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS,
                       min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts given as one array of 64-bit word hashes.

    Text t has the words from ``bounds[t]`` to ``bounds[t + 1]``.  Runs have at least
    ``min_words`` words and ``min_repeats`` periods, of which there must be three or more, and
    come in the order of start and period.
    """
    if min_repeats < 3:
        raise ValueError("a run has at least three periods")
    lengths = np.diff(bounds)
    text_end = np.repeat(bounds[1:], lengths)
    names = np.full(len(words), -1, dtype=np.int64)
    at = np.arange(len(words))                                  # starts whose factor may occur again
    own = mix64(np.arange(len(lengths), dtype=np.uint64) + np.uint64(1))
    factor = words.view(np.uint64) ^ np.repeat(own, lengths)    # texts have no factor in common
    found, size, named = [], 1, at[:0]
    while len(at):
        order = np.argsort(factor, kind="stable")
        ordered, again = at[order], np.diff(factor[order]) == 0
        here, gap = ordered[:-1][again], np.diff(ordered)[again]
        found.append(_chains(here[gap <= size], gap[gap <= size], size))
        if size * min_repeats >= lengths.max():
            break
        repeated = np.append(again, False) | np.insert(again, 0, False)
        names[named] = -1
        named = ordered[repeated]
        names[named] = np.insert(np.cumsum(~again), 0, 0)[repeated]
        at = np.sort(named)
        at = at[at + 2 * size <= text_end[at]]
        at = at[names[at + size] >= 0]                          # what occurs once can't be part of more
        factor = names[at] * len(words) + names[at + size]
        size *= 2
    runs = np.concatenate(found or [np.empty((0, 3), np.int64)])
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    runs = np.unique(runs[:, [0, 2, 1]], axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def _chains(here: np.ndarray, gap: np.ndarray, size: int) -> np.ndarray:
    """Start, length and period of the stretches behind neighbouring starts with one gap."""
    order = np.argsort(here)
    here, gap = here[order], gap[order]
    new = np.ones(len(here), dtype=bool)
    new[1:] = (np.diff(here) != 1) | (np.diff(gap) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(here))[:len(first)] - 1
    return np.stack([here[first], here[last] - here[first] + size + gap[first], gap[first]], axis=1)


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number of bytes at a time."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def _word_hashes(text: bytes) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(np.fromiter(map(hash, p), np.int64, len(p)) for p in _pieces(text))])


def _without(text: bytes, keep: np.ndarray) -> bytes:
    """The words of a text that ``keep`` marks, joined by one space."""
    parts, start = [], 0
    for piece in _pieces(text):
        parts.append(b" ".join(compress(piece, keep[start:start + len(piece)].tolist())))
        start += len(piece)
    return b" ".join(filter(None, parts))


def _collapse(texts: list[bytes], hashes: list[np.ndarray], limits: tuple[int, int]) -> tuple[list, list]:
    """The runs of each text, and the texts with one period left of each run."""
    bounds = np.concatenate([[0], np.cumsum([len(h) for h in hashes])]).astype(np.int64)
    start, length, period = repeated_stretches(np.concatenate(hashes), bounds, *limits)
    cover = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    keep = np.cumsum(cover) == 0
    runs: list[list[dict]] = [[] for _ in texts]
    for t, s, n, p in zip((np.searchsorted(bounds, start, side="right") - 1).tolist(), start, length, period):
        runs[t].append({"start": int(s - bounds[t]), "length": int(n), "period": int(p)})
    return runs, [_without(text, keep[bounds[t]:bounds[t + 1]]) for t, text in enumerate(texts)]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per row of ``docs``: doc_id, runs, collapsed.

    ``runs`` lists (start, length, period), counted in words from 0, of every stretch that
    repeats its first ``period`` words at least ``min_repeats`` times in all, has at least
    ``min_words`` words, has no smaller period and can't be made longer.  ``collapsed`` is the
    text with one period left of each run and one space between words.  Words lie between
    white space.  Null and empty texts have no runs and collapse to an empty text.  Rows that
    share an id are handled one by one; other columns are ignored.  Words are told apart by
    64-bit hashes.
    """
    out = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, n_words, texts, hashes = 0, 0, [], []
            for row, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py() or b"")
                hashes.append(_word_hashes(texts[-1]))
                n_words += len(hashes[-1])
                if n_words >= CHUNK_WORDS or row == len(batch):
                    runs, kept = _collapse(texts, hashes, (min_words, min_repeats))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(texts)), pa.array(runs, pa.list_(out)),
                         pa.array(kept, pa.binary())], ["doc_id", "runs", "collapsed"])
                    first, n_words, texts, hashes = row, 0, [], []

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    schema = rows.select("doc_id", F.lit(None).cast(_RUNS).alias("runs"), F.col("text").alias("collapsed")).schema
    return rows.mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the strongest one, and digests.

    The strongest run has the most periods; among equals the first start counts, then the
    smallest period.  Its columns are null where there is no run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div (-best.period)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
