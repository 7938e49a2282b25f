"""Shards hold equal numbers of rows and keep most of them when their number changes."""

from __future__ import annotations

from collections import Counter

import pytest

from arenaflow.llm.sharding import assign_shards

SCHEMA = "doc_id long, note string, slot string"


@pytest.mark.parametrize("n_shards", [1, 16])
def test_equal_and_gapless(spark, n_shards):
    rows = [(i, f"n{i}", "old") for i in range(500)] + [(None, None, None)] * 3
    rows += [(1, "copy", None)] * 300
    found = assign_shards(spark.createDataFrame(rows, SCHEMA), ["doc_id"], n_shards).collect()
    assert Counter((r.doc_id, r.note) for r in found) == Counter((r[0], r[1]) for r in rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(n_shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.createDataFrame([(i, "", "") for i in range(20_000)], SCHEMA)
    before = {r.doc_id: r.shard for r in assign_shards(docs, ["doc_id"], 16).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, ["doc_id"], 17).collect()}
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 17 <= moved < 0.2


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), ["doc_id"], 4).collect() == []
