"""Stored tables with keyed changes: the same rows as a plain dictionary, whatever happens."""

from __future__ import annotations

import random

import pytest

from walletlake.session import work_folder
from walletlake.sources.keyed_table import KeyedTable

SCHEMA = "id long, part string, n int, gone boolean"


def contents(table):
    return {(r["id"], r["part"]): r["n"] for r in table.read().collect()}


def test_inserts_updates_and_deletes(spark):
    rng, root, want = random.Random(2), work_folder(spark, "keyed"), {}
    table = KeyedTable(spark, root, ["id", "part"], buckets=5)
    assert table.note is None and not table.exists
    for step in range(6):
        keys = rng.sample([(i, p) for i in [*range(12), None] for p in ("a", None)], 7)
        rows = [(*k, rng.randrange(99), rng.random() < 0.3) for k in keys]
        table.upsert(spark.createDataFrame(rows, SCHEMA), {"step": step}, deleted="gone")
        for i, p, n, gone in rows:
            want.pop((i, p), None)
            if not gone:
                want[i, p] = n
        assert contents(table) == want
        if step % 2:                                                # a restart finds all of it
            table = KeyedTable(spark, root, ["id", "part"])
            assert contents(table) == want and table.note == {"step": step}
    table.upsert(spark.createDataFrame([], SCHEMA), "nothing", deleted="gone")
    assert contents(table) == want and table.note == "nothing"


def test_only_touched_buckets_are_rewritten(spark):
    table = KeyedTable(spark, work_folder(spark, "keyed"), ["id"], buckets=8)
    table.upsert(spark.range(100), 1)
    before = dict(table._state["folders"])
    table.upsert(spark.range(1), 2)
    changed = [b for b, folder in table._state["folders"].items() if before[b] != folder]
    assert len(before) == 8 and len(changed) == 1


def test_a_change_that_stops_halfway_changes_nothing(spark, monkeypatch):
    root = work_folder(spark, "keyed")
    table = KeyedTable(spark, root, ["id"])
    table.upsert(spark.range(10), "first")
    monkeypatch.setattr(table, "_commit", lambda state: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.upsert(spark.range(20), "second")
    table = KeyedTable(spark, root, ["id"])
    assert table.note == "first" and table.read().count() == 10


def test_readers_keep_the_state_they_started_with(spark):
    table = KeyedTable(spark, work_folder(spark, "keyed"), ["id"], buckets=2)
    for step in range(4):
        seen = table.read() if table.exists else None
        table.upsert(spark.range(step * 10, step * 10 + 10), step)
        assert seen is None or seen.count() == step * 10
    assert len(table._made) == 2                                    # older files of its own are gone
