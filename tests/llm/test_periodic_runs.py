"""Periodic runs against a search of all periods and starts, on short random texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from walletlake.llm import periodic_runs as R


def runs_of(words, min_words, min_repeats):
    """All maximal stretches of each period, without those that have a smaller one."""
    found = {}
    for p in range(1, len(words) // min_repeats + 1):
        s = 0
        while s + p < len(words):
            e = s
            while e + p < len(words) and words[e] == words[e + p]:
                e += 1
            if e - s + p >= max(min_words, min_repeats * p):
                found.setdefault((s, e - s + p), p)             # smaller periods come first
            s = e + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_words(rng):
    words = []
    for _ in range(rng.randrange(6)):
        unit = [rng.choice("abcd") for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 90)]
        words += [rng.choice("abcdefgh") for _ in range(rng.randrange(4))]
    return words


def test_every_run_of_random_texts_is_found():
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(1500)]
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = np.array([hash(w) for t in texts for w in t], dtype=np.int64)
    for limits in ((24, 3), (3, 3), (5, 4)):
        start, length, period = R.repeated_stretches(hashes, bounds, *limits)
        home = np.searchsorted(bounds, start, side="right") - 1
        got = [[] for _ in texts]
        for t, s, n, p in zip(home, start, length, period):
            got[t].append((s - bounds[t], n, p))
        assert got == [runs_of(t, *limits) for t in texts]


def test_documents_keep_one_period_of_each_run(spark, make_docs, odd_texts, monkeypatch):
    rng = random.Random(8)
    texts = odd_texts + [" \n".join(made_up_words(rng)) for _ in range(80)] + ["go " * 30_000, "a b c " * 8 + "end"]
    found = R.periodic_runs(make_docs(texts))
    summary = {r["doc_id"]: r for r in R.run_summary(found).collect()}
    assert len(summary) == len(texts)
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        want = [(0, 30_000, 1)] if text.startswith("go go") else [] if len(words) > 5000 else runs_of(words, 24, 3)
        assert [tuple(r) for r in row["runs"]] == want
        left = "go" if text.startswith("go go") else collapsed(words, want)
        assert row["collapsed"] == left
        short = summary[row["doc_id"]]
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (short["n_runs"], short["start"], short["length"], short["period"]) == (len(want), *best)
        assert short["exponent_milli"] == (1000 * best[1] // best[2] if want else None)
        assert short["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert short["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_long_texts_are_split_piece_by_piece(monkeypatch):
    monkeypatch.setattr(R, "PIECE_BYTES", 7)
    text = b"  one two\tthree " + b"x" * 30 + b" four\n\n five "
    assert [w for piece in R._pieces(text) for w in piece] == text.split()
    assert R._without(text, np.array([True, False, True, False, False, True])) == b"one three five"


def test_an_empty_table_has_no_rows(make_docs):
    assert R.periodic_runs(make_docs([])).count() == 0
