"""Vector codes against a plain search of all codebook entries."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from walletlake.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, error string, code int, vector string"


def test_masks_leave_the_nearest_entry():
    rng = np.random.default_rng(3)
    for dims, entries, reach in ((4, 64, 40), (1, 64, 9), (6, 5, 3), (3, 1, 100), (2, 64, 2)):
        book = rng.integers(-reach, reach + 1, (entries, dims))
        vectors = rng.integers(-2 * reach, 2 * reach + 1, (500, dims))
        distance = np.square(vectors[:, None] - book[None]).sum(axis=2)
        entry, least = V.PartCodebook(book).nearest(vectors)
        assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
    assert len(V.PartCodebook(book).nearest(vectors[:0])[0]) == 0


def summary_of(rows, parts, entries, rounds):
    """What the codes of rows (id, vector, label) must be, by comparing everything."""
    kept = sorted((i, v, lab) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(x * 256) for x in v] for i, v, _ in kept}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for k, members in groups.items():
                books[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    codes, labels = {}, Counter()
    for i, _, label in kept:
        found = [nearest(p, cut[i][p]) for p in range(parts)]
        codes[i] = "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)
        labels[label] += codes[i][1]
    return {(i, *codes[i], labels[label], digest) for i, _, label in kept}


def test_codes_errors_and_codebooks(spark):
    rng = random.Random(4)
    rows = [(i * 3 - 40, [rng.gauss(0, 0.2) for _ in range(32)], rng.choice([None, 1, 1, 2])) for i in range(300)]
    rows = [(i, np.float32(v).tolist(), lab) for i, v, lab in rows]
    rows += [(i + 5000, rows[7][1], 1) for i in range(100)]
    rows += [(-100, None, 1), (-101, [None] * 32, None), (-102, [math.nan] + [0.0] * 31, 2), (-103, [math.inf] * 32, 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA).repartition(5)
    for entries in (64, 3):
        got = V.code_summary(V.compress_vectors(table, entries=entries)).collect()
        assert {tuple(r) for r in got} == summary_of(rows, 16, entries, 2)
        assert len(got) == 400


def test_empty_tables_and_uneven_vectors(spark):
    unusable = spark.createDataFrame([(1, None, 1, None, None, None)], SCHEMA)
    assert V.code_summary(V.compress_vectors(unusable)).count() == 0
    assert V.code_summary(V.compress_vectors(unusable.limit(0))).count() == 0
    uneven = spark.createDataFrame([(1, [0.5] * 20, 1, "", 0, ""), (2, [], None, "", 0, ""), (2, [1e30], 1, "", 0, "")], SCHEMA)
    found = V.compress_vectors(uneven)
    assert found.codebooks.shape == (16, 3, 2)
    assert {r["error"] for r in V.code_summary(found).collect()} == {0}
