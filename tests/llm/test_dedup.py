from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from walletlake.llm import line_dedup
from walletlake.llm.cuckoo import CuckooFilter
from walletlake.llm.exact_dedup import exact_duplicates
from walletlake.llm.line_dedup import LineIndex, dedup_lines
from walletlake.sources.keyed_table import KeyedTable

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def shorter_texts(rows):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def lines_result(docs):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in dedup_lines(docs).collect()}


def test_lines_of_delivered_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    want = shorter_texts([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert sum(x[1] for x in want.values()) > 0 and lines_result(docs) == want


def test_lines_of_odd_texts(make_docs, odd_texts):
    line = "The same long line in many places."
    texts = odd_texts + [f"{line}\n{line}", f"  {line.upper()}\t\nown", line, f"{line}\r\n", "\u00a0" + line]
    assert lines_result(make_docs(texts)) == shorter_texts(list(enumerate(texts)))
    assert dedup_lines(make_docs([])).count() == 0


def test_lines_meet_the_filter_of_their_shard(spark, data_root, make_docs, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    want = lines_result(docs)
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", -1)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 300)         # frequent lines are split up
    assert lines_result(docs) == want
    assert dedup_lines(make_docs([])).count() == 0


def test_texts_of_very_many_lines(make_docs):
    text = "\n".join(f"line number {i} of a long text" for i in range(300_000))
    got = {r["doc_id"]: (r["n_dropped"], len(r["text"])) for r in dedup_lines(make_docs([text + "\nown"] * 2 + [text])).collect()}
    assert got == {0: (300_000, 3), 1: (300_000, 3), 2: (0, len(text))}


def test_only_lines_of_changed_documents_are_counted(spark, make_docs, monkeypatch):
    index, changed = LineIndex(spark), []
    upsert = KeyedTable.upsert
    monkeypatch.setattr(KeyedTable, "upsert", lambda self, rows, *a, **b: (changed.append(rows.count()), upsert(self, rows, *a, **b)))
    index.insert(make_docs([(i, f"This line is only in document {i}.\nAnd this one is everywhere.") for i in range(50)]))
    index.delete(spark.createDataFrame([(49,)], "id long"))
    index.insert(make_docs([(49, "And this one is everywhere.\nA line that is quite new.")]))   # the id comes back
    assert changed == [51, 2, 2]
    rows = {(r["n_docs"], r["keeper"]) for r in index.repeated.collect()}
    assert rows == {(50, 49)} and index.dropped_lines().count() == 49


def test_deleting_documents_restores_lines(spark, make_docs):
    line = "A line that four documents have."
    index = LineIndex(spark)
    index.insert(make_docs([(i, f"{line}\nown {i}") for i in range(3)]))
    assert {r["doc_id"] for r in index.dropped_lines().collect()} == {0, 1}
    index.insert(make_docs([(3, line)]))
    assert {r["doc_id"] for r in index.dropped_lines().collect()} == {0, 1, 2}
    index.delete(spark.createDataFrame([(3,), (3,)], "id long"))
    assert {r["doc_id"] for r in index.dropped_lines().collect()} == {0, 1}
    index.delete(spark.createDataFrame([(0,)], "id long"))
    assert index.dropped_lines().count() == 0


def test_cuckoo_filter_finds_what_it_holds():
    import numpy as np
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 6000)
    held = CuckooFilter.from_bytes(CuckooFilter.of(keys[:3000]).to_bytes())
    assert held.contains(keys[:3000]).all() and held.contains(keys[3000:]).mean() < 0.01
    for key in keys[:1500]:
        held.remove(int(key))
    assert held.contains(keys[1500:3000]).all() and held.contains(keys[:1500]).mean() < 0.01


def test_exact_duplicates_match_brute_force(spark, data_root, make_docs, odd_texts):
    delivered = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for docs in (delivered, make_docs(odd_texts + ["a b", "a\n b", " a b"] * 40), make_docs([])):
        rows = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in docs.select("doc_id", "text").collect()]
        size, first = Counter(t for _, t in rows), {}
        for i, t in sorted(rows):
            first.setdefault(t, i)
        want = sorted((i, first[t], size[t], i == first[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
        for slots in (1000, 3):
            assert sorted(map(tuple, exact_duplicates(docs, slots=slots).collect())) == want
