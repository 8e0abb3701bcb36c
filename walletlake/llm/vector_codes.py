"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found without comparing all of them.  Every coordinate of a codebook is kept
in sorted order, together with masks that say which entries come before each place.  The distance
to a few likely entries gives a first radius; in each coordinate it selects a range of entries, as
the difference of two masks.  Only entries in the ranges of all coordinates, the bits left by
ANDing the masks, can be as near, and only these are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.operators.joins import broadcast_if_small
from walletlake.session import materialize

PARTS = 16
ENTRIES = 64            # as many as a mask has bits
ROUNDS = 2
STEPS = 256             # a component of 1.0 counts as so many steps
# Components beyond this many steps count as this, so that sums of squares fit in 64 bits.
LARGEST = 1 << 27


class PartCodebook:
    """At most 64 entries of whole numbers, one row each, that stand for one part of all vectors."""

    # Coordinates whose nearest entry is tried for the first radius.
    GUESSES = 4

    def __init__(self, entries: np.ndarray) -> None:
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries, self.order = entries, order
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), dtype=np.uint64)
        self.before[1:] = np.bitwise_or.accumulate(bits, axis=0)

    def _first_radius(self, vectors: np.ndarray) -> np.ndarray:
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        for d in range(min(self.GUESSES, vectors.shape[1])):
            place = np.searchsorted(self.sorted[:, d], vectors[:, d]).clip(max=len(self.entries) - 1)
            guess = self.entries[self.order[place, d]]
            least = np.minimum(least, np.square(vectors - guess).sum(axis=1))
        return np.sqrt(least).astype(np.int64) + 1              # rounding never makes it too small

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry and its squared distance; the lower number wins ties."""
        radius = self._first_radius(vectors)
        masks = np.full(len(vectors), ~np.uint64(0))
        for d in range(vectors.shape[1]):
            low = np.searchsorted(self.sorted[:, d], vectors[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], vectors[:, d] + radius, side="right")
            masks &= self.before[high, d] & ~self.before[low, d]
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows, entry = np.nonzero(bits)
        distance = np.square(vectors[rows] - self.entries[entry]).sum(axis=1)
        first = np.searchsorted(rows, np.arange(len(vectors)))
        least = np.minimum.reduceat(distance, first) if len(first) else distance
        best = np.flatnonzero(distance == least[rows])
        return entry[best[np.searchsorted(rows[best], np.arange(len(vectors)))]], least


class VectorCodes(NamedTuple):
    codes: DataFrame            # vec_id, label, code, error
    codebooks: np.ndarray       # part, entry, position in the part

    def fingerprint(self) -> str:
        """SHA-256 of all entries' components as text, in order."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors in steps, with zeros behind those that are too short."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    values = values.clip(-LARGEST, LARGEST).astype(np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _split(vectors: np.ndarray, parts: int) -> np.ndarray:
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts)


def _improve(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries lie in the middle of the parts that they stand for."""
    parts, entries, size = codebooks.shape
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [PartCodebook(b) for b in shared.value]
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors = _split(_whole_numbers(batch.column(0), parts * size), parts)
            for p, book in enumerate(books):
                place = p * entries + book.nearest(vectors[:, p])[0]
                np.add.at(sums, place, vectors[:, p])
                counts += np.bincount(place, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["place", "n", "sums"])

    totals = (rows.select("vector").mapInArrow(add_up, "place int, n long, sums array<long>").groupBy("place")
              .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")))
    better = codebooks.reshape(-1, size).copy()
    for row in totals.collect():                                # at most one row for each codebook entry
        better[row["place"]] = np.array(row["sums"]) // row["n"]
    return better.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Codes of all usable vectors, and the codebooks that they refer to.

    Vectors that are null or have a null, infinite or not-a-number component are left out.
    Components are counted in steps of 1/256, rounded down.  Codebooks start from the ``entries``
    vectors with the smallest ids and are improved ``rounds`` times over all vectors.  ``code``
    has one byte per part and ``error`` is the squared distance to what it stands for.  Vectors
    shorter than the longest one, or than a multiple of ``parts``, count as filled up with zeros.
    Rows that share an id keep a code each.  The table is read ``rounds`` + 2 times.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector)).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    codebooks = np.ascontiguousarray(_split(_whole_numbers(first, width), parts).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        codebooks = _improve(rows, codebooks)
    shared = spark.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [PartCodebook(b) for b in shared.value]
        for batch in batches:
            split = _split(_whole_numbers(batch.column(2), width), parts)
            found = [book.nearest(split[:, p]) for p, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(error for _, error in found), pa.int64())], ["vec_id", "label", "code", "error"])

    schema = rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return VectorCodes(rows.mapInArrow(encode, schema), codebooks)


def code_summary(found: VectorCodes) -> DataFrame:
    """vec_id, code (hexadecimal), error, label_error and codebooks_sha256.

    ``label_error`` adds up the errors of all vectors with the same label, null being one too.
    """
    codes = materialize(found.codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("__label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(found.fingerprint()).alias("codebooks_sha256")))
