"""Text quality from preference pairs, by a Bradley-Terry model.

Each pair holds one document marked good and one marked bad.  The model gives every document a
strength, linear in measures of its whole text, so that the difference of two strengths is the
log-odds that the first is preferred.  Documents are then told apart at the quantile of strength
that leaves as many labelled ones below as are marked bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.textarrays import hash_ranges, lower_ascii, text_chunks, word_bounds
from walletlake.operators.joins import broadcast_if_small
from walletlake.session import materialize

# Labelled documents to fit the weights on, at most; chosen by a hash of their id.
TRAINING_DOCS = 20_000
PAIRS_PER_DOC = 4
# Stretches that values are counted in to find the one at a given place.
_STRETCHES = 1000
# Score that stands for the dividing quantile.
THRESHOLD = 0.7

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Every byte counts towards one class: a punctuation mark of its own, or a kind of character.
_CLASSES = np.zeros(256, dtype=np.int64)
_CLASSES[list(_PUNCTUATION)] = np.arange(1, 33)
_CLASSES[ord("0"):ord("9") + 1] = 33
_CLASSES[ord("A"):ord("Z") + 1] = 34
_CLASSES[ord("a"):ord("z") + 1] = 35
_CLASSES[[9, 10, 11, 12, 13]] = 36
_CLASSES[32] = 37
_CLASSES[128:] = 38
_N_CLASSES = 39
N_MEASURES = _N_CLASSES + 6


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of measures per text; null counts as empty."""
    parts = []
    for first, end, data, offsets in text_chunks(column):
        n, sizes = end - first, np.diff(offsets)
        rows = np.repeat(np.arange(n), sizes)
        counts = np.bincount(rows * _N_CLASSES + _CLASSES[data], minlength=n * _N_CLASSES).reshape(n, _N_CLASSES)
        starts, ends, bounds = word_bounds(data, offsets)
        words = hash_ranges(lower_ascii(data), starts, ends)
        n_words = np.diff(bounds)
        of = np.repeat(np.arange(n), n_words)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        order = np.lexsort((words, of))
        fresh = np.ones(len(words), dtype=bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
        distinct = np.bincount(of[order][fresh], minlength=n)
        some, many = np.maximum(sizes, 1), np.maximum(n_words, 1)
        per_word = [np.bincount(of[again], minlength=n), n_words - distinct]
        parts.append(np.column_stack([
            np.log1p(200 * counts / some[:, None]),
            *(np.log1p(50 * x / many) for x in per_word),
            np.log1p(distinct) / np.log1p(many), np.log1p(n_words), np.log1p(sizes / many), n_words == 0]))
    return np.concatenate(parts) if parts else np.zeros((0, N_MEASURES))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_measures(batch.column(2))
        values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], ["doc_id", "quality", "measures"])


def _numbered(examples: DataFrame, quality: int) -> DataFrame:
    """Examples of one kind with a number from 0, in hash order; they are at most TRAINING_DOCS."""
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    return examples.where(F.col("quality") == quality).select(
        (F.row_number().over(order) - 1).alias("number"), "measures")


def _preferences(examples: DataFrame, n_good: int, n_bad: int, per_doc: int) -> DataFrame:
    """Pairs of a good and a bad example as the difference of their measures.

    Each example of the larger kind meets ``per_doc`` of the other kind in turn.  Every second
    difference is taken the other way round, with label 0.
    """
    larger, smaller = (1, 0) if n_good >= n_bad else (0, 1)
    many = _numbered(examples, larger).select(F.col("number").alias("i"), F.col("measures").alias("x"),
                                              F.explode(F.sequence(F.lit(0), F.lit(per_doc - 1))).alias("turn"))
    few = _numbered(examples, smaller).select("number", F.col("measures").alias("y"))
    met = many.withColumn("number", (F.col("i") * per_doc + F.col("turn")) % min(n_good, n_bad)).join(few, "number")
    sign = F.when((F.col("i") + F.col("turn")) % 2 == 0, 1.0).otherwise(-1.0)
    prefers_x = 1.0 if larger == 1 else -1.0
    return met.select(array_to_vector(F.zip_with("x", "y", lambda x, y: (x - y) * sign)).alias("features"),
                      (sign == prefers_x).cast("double").alias("label"))


def _value_at(values: DataFrame, place: int) -> float:
    """The number at ``place``, from 0, in ascending order of the one column ``x``; exact at any size."""
    low, high = values.agg(F.min("x"), F.max("x")).first()
    while low < high:
        inside = values.where(F.col("x").between(low, high))
        stretches = (inside.groupBy(F.floor((F.col("x") - low) / (high - low) * _STRETCHES).alias("stretch"))
                     .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect())
        for s in sorted(stretches, key=lambda s: s["stretch"]):     # at most _STRETCHES + 1
            if place < s["n"]:
                low, high = s["low"], s["high"]
                break
            place -= s["n"]
    return low


def fit_strength(examples: DataFrame, labelled: DataFrame, per_doc: int = PAIRS_PER_DOC) -> tuple[np.ndarray, float]:
    """Weights of the measures, and the strength that divides good from bad.

    Both frames have doc_id, quality (0 or 1) and measures.  The weights are fitted on
    ``examples``, and the dividing strength is the quantile over all of ``labelled``.  With only one kind of example, or
    none, there is nothing to compare: the weights are 0 and every document counts as that kind,
    or as good.
    """
    kinds = {r["quality"]: r["count"] for r in examples.groupBy("quality").count().collect()}
    n_good, n_bad = kinds.get(1, 0), kinds.get(0, 0)
    if not n_good or not n_bad:
        return np.zeros(N_MEASURES), 0.0 if n_good or not n_bad else np.inf
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=100).fit(
        _preferences(examples, n_good, n_bad, per_doc))
    weights = model.coefficients.toArray()
    strength = F.aggregate(F.zip_with("measures", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w),
                           F.lit(0.0), lambda a, x: a + x)
    strengths = materialize(labelled.select(strength.alias("x"), "quality"), "strengths")
    n_bad = strengths.where("quality = 0").count()
    # Halfway between the two documents on either side of the quantile.
    return weights, (_value_at(strengths, n_bad - 1) + _value_at(strengths, n_bad)) / 2


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", learn_from: Column | None = None,
                  training_docs: int = TRAINING_DOCS) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from THRESHOLD on).

    ``labels`` says 0 or 1 for some ids; other labels and null ones are ignored.  Only rows of it
    that meet ``learn_from`` are learned from: at most ``training_docs`` for the weights, and all
    for the strength that divides good from bad.  Scores depend on the text alone: equal texts have equal scores, and null ones count as empty.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    chosen = chosen.where(learn_from) if learn_from is not None else chosen
    chosen = chosen.select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("quality"))
    labelled = docs.join(broadcast_if_small(chosen), F.col(doc_id) == F.col("__id")).select(
        F.col("__id").cast("long").alias("doc_id"), "quality", F.col(text))
    labelled = materialize(labelled.mapInArrow(_measured, "doc_id long, quality int, measures array<double>"), "labelled")
    sample = (chosen.select(F.col("__id").cast("long").alias("doc_id"), "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_docs))
    examples = materialize(labelled.join(F.broadcast(sample), ["doc_id", "quality"], "left_semi"), "examples")
    weights, divide = fit_strength(examples, labelled)
    offset = np.log(THRESHOLD / (1 - THRESHOLD))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.clip(text_measures(batch.column(1)) @ weights - divide, -30, 30)
            # The same comparison decides both columns, so rounding can't set them apart.
            good = above >= 0
            scores = 1 / (1 + np.exp(-above - offset))
            scores = np.where(good, np.maximum(scores, THRESHOLD), np.minimum(scores, np.nextafter(THRESHOLD, 0)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(good.astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(
        score, "doc_id long, score double, predicted int")


def drop_poor(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that are predicted to be bad; options as for ``score_quality``.

    Rows with the same id go together, and rows without an id stay.
    """
    poor = score_quality(docs, labels, doc_id=doc_id, **options).where("predicted = 0")
    return docs.join(poor.select(F.col("doc_id").alias("__id")).distinct(), F.col(doc_id) == F.col("__id"), "left_anti")
