from __future__ import annotations

import re

from walletlake.llm.decontaminate import contamination, drop_contaminated, drop_spans

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(rows, items):
    table = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            table.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    out = {}
    for doc, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in table}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in table:
                    hit |= set(range(i, i + n))
                    found |= table[tuple(w[i:i + n])]
        out[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def result(docs, benchmark):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in contamination(docs, benchmark).collect()}


def test_delivered_documents(spark, data_root):
    docs, benchmark = (spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()],
                       [tuple(r) for r in benchmark.select("item_id", "text").collect()])
    assert any(x[3] for x in want.values()) and result(docs, benchmark) == want


def test_odd_texts_and_items(spark, make_docs, odd_texts):
    passage = " ".join(f"Q{i}" for i in range(20))
    texts = odd_texts + [f"before, {passage} after", passage.replace(" ", "--"), "q0 q1 q2", "one two", "É one", "a " * 40]
    items = [(1, passage), (2, "One"), (3, None), (4, ""), (5, "Q3 q4 q5"), (5, "Q3 q4 q5"), (None, "x y"), (7, "a " * 15)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = make_docs(texts)
    want = brute_force(list(enumerate(texts)), [i for i in items if i[0] is not None])
    assert result(docs, benchmark) == want
    assert result(docs, benchmark.where("false")) == brute_force(list(enumerate(texts)), [])
    assert contamination(make_docs([]), benchmark).count() == 0


def test_spans_and_documents_are_removed(spark, make_docs):
    passage = " ".join(f"Q{i}" for i in range(14))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = make_docs([f"Before, {passage}. After it.", "clean", None, passage + " tail" * 500])
    assert [r["text"] for r in drop_spans(docs, benchmark).orderBy("doc_id").collect()][:3] == ["Before, After it.", "clean", None]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
