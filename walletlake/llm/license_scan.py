"""Licence scans: what each file says about its licence, or inherits from a directory above.

Passages of each file, about as long as a known notice or licence text and cut without regard to
lines, are compared with it by the cosine of their TF-IDF weights.  All words count, weighed by
how few of all files hold them, so an unknown licence is not taken for a known one.  A licence
file speaks for its directory.  Files without a notice of their own take the licence of the
nearest directory above them that has one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.license_notices import NOTICES, license_texts
from walletlake.llm.textarrays import hash_ranges, lower_ascii, text_chunks, word_bounds
from walletlake.operators.joins import broadcast_if_small
from walletlake.session import materialize

LEAST_SIMILARITY = 0.75
# Full texts share much legal language, and copies of one differ in little but names.
LEAST_TEXT_SIMILARITY = 0.93
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([^/a-z][^/]*)?$"

# ASCII characters other than letters and digits.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
# Windows start at every word for notices, and this many times within the length of a full text.
_STARTS_PER_TEXT = 32
# Word counts kept by a task before it hands them on.
_COUNTS_HELD = 1 << 21

_PASSAGE = pa.struct([("notice", pa.int32()), ("shared", pa.float64()), ("squares", pa.float64()),
                      ("others", pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())])))])
_PASSAGE_DDL = "struct<notice:int, shared:double, squares:double, others:array<struct<word:bigint, times:bigint>>>"


@dataclass
class _Notice:
    weights: np.ndarray     # share of each known word in the notice, times its IDF; the last entry is for other words
    rare: np.ndarray        # words without any of which no passage is similar enough
    length: int
    n_words: int            # distinct ones
    step: int
    least: float


def _split(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each row's end."""
    starts, ends, bounds = word_bounds(data, offsets, _SEPARATORS)
    return hash_ranges(lower_ascii(data), starts, ends), bounds


def _hashes(words: Sequence[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return hash_ranges(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


def _summed(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(words), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def _count_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word, in parts to be added up."""
    def part() -> pa.RecordBatch:
        found, n = _summed(words, counts)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    words, counts, held = [], [], 0
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            hashes, bounds = _words(data, offsets)
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            found, place = np.unique(hashes, return_inverse=True)
            pairs = np.unique(rows * max(len(found), 1) + place)
            words.append(found)
            counts.append(np.bincount(pairs % max(len(found), 1), minlength=len(found)))
            held += len(found)
            if held > _COUNTS_HELD:
                merged = _summed(words, counts)
                words, counts, held = [merged[0]], [merged[1]], len(merged[0])
                if held > _COUNTS_HELD // 2:
                    yield part()
                    words, counts, held = [], [], 0
    if words:
        yield part()


def _windows(notice: _Notice, words: np.ndarray, first: np.ndarray, last: np.ndarray,
             squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the windows that may be similar enough; of those side by side, the one that shares most.

    ``first`` and ``last`` bound the row of each word; ``squares`` are running sums of squared IDFs.
    """
    hits = np.flatnonzero(notice.rare[words])
    if not len(hits):
        return hits, hits
    near = (np.bincount(np.maximum(hits - notice.length + 1, first[hits]), minlength=len(words) + 1)
            - np.bincount(hits + 1, minlength=len(words) + 1))
    starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    starts = starts[(starts - first[starts]) % notice.step == 0]
    ends = np.minimum(starts + notice.length, last[starts])
    running = np.concatenate([[0.0], np.cumsum(notice.weights[words])])
    shared = running[ends] - running[starts]
    # Words that occur twice weigh more than this, so no similar window is lost.
    may = shared >= notice.least * np.sqrt(np.maximum(squares[ends] - squares[starts], 0)) - 1e-9
    starts, ends, shared = starts[may], ends[may], shared[may]
    order = np.lexsort((-shared, starts // notice.length, first[starts]))
    block = np.stack([first[starts], starts // notice.length])[:, order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (block[:, 1:] != block[:, :-1]).any(axis=0)
    return starts[order[fresh]], ends[order[fresh]]


def _find_passages(vocabulary: np.ndarray, idf: np.ndarray, notices: Sequence[_Notice]):
    """Adds to each file the passages that reach a notice's least similarity by their known words.

    Each comes with the hashes of its other words, whose weights are still missing.
    """
    square = np.append(idf**2, 0.0)

    def compare(number: int, notice: _Notice, words: np.ndarray, hashes: np.ndarray) -> dict | None:
        ours = np.flatnonzero(notice.weights[words])
        words, hashes = words[ours[0]:ours[-1] + 1], hashes[ours[0]:ours[-1] + 1]
        known, times = np.unique(words[words >= 0], return_counts=True)
        shared, squares = float(times @ notice.weights[known]), float(times**2 @ square[known])
        if (np.count_nonzero(notice.weights[known]) < notice.least * notice.n_words
                or shared < notice.least * np.sqrt(squares)):
            return None
        others, times = np.unique(hashes[words < 0], return_counts=True)
        return {"notice": number, "shared": shared, "squares": squares,
                "others": [{"word": w, "times": t} for w, t in zip(others.view(np.int64).tolist(), times.tolist())]}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for row, _, data, offsets in text_chunks(batch.column(3)):
                hashes, bounds = _words(data, offsets)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                words = np.where(vocabulary[place] == hashes, place, -1)
                first, last = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))
                squares = np.concatenate([[0.0], np.cumsum(square[words])])
                for number, notice in enumerate(notices):
                    for start, end in zip(*_windows(notice, words, first, last, squares)):
                        passage = compare(number, notice, words[start:end], hashes[start:end])
                        if passage:
                            found[row + int(np.searchsorted(bounds, start, side="right")) - 1].append(passage)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(_PASSAGE))],
                                             ["file_id", "path", "is_license_file", "passages"])
    return find


def _notice(counts: Counter, words: dict[str, int], idf: np.ndarray, least: float, step: int) -> _Notice:
    vector = np.zeros(len(words) + 1)
    for word, times in counts.items():
        vector[words[word]] = times * idf[words[word]]
    vector /= max(np.linalg.norm(vector), 1e-12)
    # The cosine of a passage without the heaviest words is at most the length of what is left.
    order = np.argsort(-vector)
    left = 1 - np.cumsum(vector[order]**2)
    rare = np.zeros(len(vector), dtype=bool)
    rare[order[:int(np.argmax(left < least**2)) + 1]] = True
    return _Notice(vector * np.append(idf, 0.0), rare, counts.total(), len(counts), step, least)


def scan_licenses(files: DataFrame, file_id: str = "file_id", path: str = "path", text: str = "text",
                  notices: Mapping[str, Sequence[str]] = NOTICES, least: float = LEAST_SIMILARITY,
                  texts: Mapping[str, str] | None = None, least_text: float = LEAST_TEXT_SIMILARITY) -> DataFrame:
    """One row per row of ``files``: file_id, path, license, own_license, similarity, inherited_from.

    ``own_license`` belongs to the full text (``texts``, by default the common ones) that a passage
    of the file is most similar to, if that reaches ``least_text``.  Otherwise it belongs to the
    most similar notice, if that reaches ``least``; licence texts often quote notices of others.
    ``similarity`` is null without an own licence.  ``inherited_from`` is the directory whose
    licence file decides, for files without a notice; if it has several, the most similar one
    counts, then the first by name.  Null texts count as empty.  Files with a null path inherit
    nothing.
    """
    texts = license_texts() if texts is None else texts
    split = [(name, Counter(_split(notice)), least, False) for name, given in notices.items() for notice in given]
    split += [(name, Counter(_split(full)), least_text, True) for name, full in sorted(texts.items())]
    words = sorted({w for _, counts, _, _ in split for w in counts})
    hashes = _hashes(words)
    order = np.argsort(hashes)
    words, vocabulary = {words[i]: k for k, i in enumerate(order)}, hashes[order]

    spark = files.sparkSession
    n = files.count()
    counted = materialize(files.select(F.col(text)).mapInArrow(_count_files, "word long, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")), "word-files")
    ours = spark.createDataFrame([(int(h),) for h in vocabulary.view(np.int64)], "word long")
    totals = dict(counted.join(F.broadcast(ours), "word").select("word", "n").collect())    # words of the notices
    idf = np.log([(n + 2) / (totals.get(int(h), 0) + 1) for h in vocabulary.view(np.int64)])
    compared = [_notice(counts, words, idf, at_least, max(counts.total() // _STARTS_PER_TEXT, 1) if full else 1)
                for _, counts, at_least, full in split]

    given = files.select(F.col(file_id).alias("file_id"), F.col(path).alias("path"),
                         F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False)).alias("is_license_file"), F.col(text))
    schema = given.select("file_id", "path", "is_license_file", F.lit(None).cast(f"array<{_PASSAGE_DDL}>").alias("passages")).schema
    found = materialize(given.mapInArrow(_find_passages(vocabulary, idf, compared), schema)
                        .withColumn("row", F.monotonically_increasing_id()), "licence-passages")
    own = _most_similar(found, counted, n, split)
    own = materialize(own.withColumn("directory", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)), "own-licenses")
    return _inherit(own)


def _most_similar(found: DataFrame, counted: DataFrame, n: int, split: Sequence[tuple]) -> DataFrame:
    """Weigh the other words of all passages, and choose the best passage of each file."""
    passages = found.select("row", F.posexplode("passages").alias("at", "p")).select("row", "at", "p.*")
    others = passages.select("row", "at", F.inline("others"))
    needed = materialize(counted.join(others.select("word").distinct(), "word", "left_semi"), "other-words")
    weight = F.col("times") * F.log((n + 2) / (F.col("n") + 1))
    added = (others.join(broadcast_if_small(needed), "word").groupBy("row", "at")
             .agg(F.sum(weight * weight).alias("added")))
    kinds = found.sparkSession.createDataFrame([(i, name, least, full) for i, (name, _, least, full) in enumerate(split)],
                                               "notice int, name string, least double, full boolean")
    cosine = F.col("shared") / F.sqrt(F.col("squares") + F.coalesce("added", F.lit(0.0)))
    best = (passages.drop("others").join(added, ["row", "at"], "left").join(F.broadcast(kinds), "notice")
            .withColumn("similarity", F.least(cosine, F.lit(1.0))).where("similarity >= least")
            .groupBy("row").agg(F.max(F.struct("full", "similarity", -F.col("notice"), "name")).alias("best")))
    return (found.drop("passages").join(best, "row", "left")
            .select("file_id", "path", "is_license_file", F.col("best.name").alias("own_license"), F.col("best.similarity").alias("similarity")))


def _inherit(own: DataFrame) -> DataFrame:
    best = F.struct(-F.col("similarity"), "path", "own_license")
    spoken = (own.where("is_license_file and own_license is not null").groupBy("directory")
              .agg(F.min(best)["own_license"].alias("license")).withColumnRenamed("directory", "above"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (own.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(spoken, "above").groupBy("directory")
               .agg(F.max(F.struct(F.length("above"), "above", "license")).alias("nearest")))
    return (own.join(nearest, "directory", "left")
            .withColumn("nearest", F.when(F.col("own_license").isNull(), F.col("nearest")))
            .select("file_id", "path", F.coalesce("own_license", "nearest.license").alias("license"), "own_license",
                    "similarity", F.col("nearest.above").alias("inherited_from")))
