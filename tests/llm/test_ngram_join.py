from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from walletlake.llm import ngram_join, textarrays
from walletlake.llm.components import connected_components
from walletlake.llm.ngram_join import drop_similar, similar_documents

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def result(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}


def test_delivered_documents_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert result(docs) == brute_force(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_of_edited_copies(make_docs, seed):
    """Each copy changes the one before a little, so links lead far from the first text."""
    draw = random.Random(seed)
    rows = []
    for family in range(6):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([8, 40, 130]))]
        for _ in range(25):
            rows.append(" ".join(words))
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(400)}"
            if draw.random() < 0.3 and len(words) > 6:
                words = words[draw.randrange(3):] + ["end"] * draw.randrange(2)
    draw.shuffle(rows)
    assert result(make_docs(rows)) == brute_force(list(enumerate(rows)))


def test_shared_passages_alone_do_not_link(make_docs):
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [passage + " " + " ".join(f"d{d}x{i}" for i in range(5 + d)) for d in range(60)]
    assert result(make_docs(rows)) == brute_force(list(enumerate(rows)))


def test_odd_texts(make_docs, odd_texts):
    assert result(make_docs(odd_texts)) == brute_force(list(enumerate(odd_texts)))


def test_empty_table_and_repeated_rows(make_docs):
    assert similar_documents(make_docs([])).count() == 0
    twice = make_docs([(1, "a b c"), (1, "a b c"), (2, "A b  c")])
    assert sorted(map(tuple, similar_documents(twice).collect())) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_drop_similar_keeps_the_first_and_all_columns(make_docs):
    docs = make_docs([(5, "a b c d e f"), (3, "a b c d e f"), (4, None), (9, None)])
    kept = drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 9]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_overlaps_derived_from_neighbours_equal_counted_ones(spark):
    draw = random.Random(4)
    members = []
    for _ in range(6):
        base = draw.sample(range(200), 60)
        members += [sorted({*base[draw.randrange(8):], *draw.sample(range(200), draw.randrange(12))}) for _ in range(8)]
    sets = spark.createDataFrame([(i, len(m) + i % 3, m) for i, m in enumerate(members)], "set_key long, n int, shared array<long>")
    near = [(i, max((j for j in range(48) if j != i), key=lambda j: len({*members[i]} & {*members[j]}))) for i in range(0, 48) if i % 5]
    neighbours = ngram_join._overlaps(spark.createDataFrame(near, "a long, b long"), sets)
    pairs = spark.createDataFrame([(a, b) for a in range(48) for b in range(a)], "a long, b long")
    got = {frozenset((r["a"], r["b"])): (r["overlap"], {r["a"]: r["n_a"], r["b"]: r["n_b"]})
           for r in ngram_join._derived_overlaps(pairs, sets, neighbours).collect()}
    known = {frozenset(p) for p in near}
    assert got == {frozenset((a, b)): (len({*members[a]} & {*members[b]}), {a: len(members[a]) + a % 3, b: len(members[b]) + b % 3})
                   for a in range(48) for b in range(a) if frozenset((a, b)) not in known}


def test_very_common_shingles_are_split(make_docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMMON_DOCS", 25)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [passage + f" d{d // 3} e{d % 3}" for d in range(60)] + [passage] * 30 + ["x y z " + passage, "a b c d e f"]
    assert result(make_docs(rows)) == brute_force(list(enumerate(rows)))


@pytest.mark.parametrize("chunk", [7, 64, 300])
def test_long_texts_in_pieces_have_the_same_shingles(monkeypatch, chunk):
    draw = random.Random(chunk)
    texts = [" ".join("Wx\u00e9"[:draw.randrange(1, 4)] * draw.choice([1, 2, 40]) for _ in range(n)) + " " * draw.randrange(4)
             for n in (0, 1, 4, 5, 6, 30, 400)] + [" " * 900, "q" * 900, "\n" * 500 + "a b c d" + " " * 500, None]
    for width in (1, 2, 5):
        want, offsets = textarrays.shingle_sets(pa.array(texts), width)
        with monkeypatch.context() as patched:
            patched.setattr(textarrays, "CHUNK_BYTES", chunk)
            got, places = textarrays.shingle_sets(pa.array(texts), width)
        assert np.array_equal(got, want) and np.array_equal(places, offsets)
