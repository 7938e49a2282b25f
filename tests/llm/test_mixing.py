"""Source mixes against a plain allocation, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from arenaflow.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, taken string"


def rows_of(sizes):
    """``sizes``: number of documents of each source."""
    rng = random.Random(8)
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = "".join(f"w{i}" + rng.choice([" ", "\n\t", "\x0b"])
                           for i in range(rng.randrange(40)))
            rows.append((len(rows), text, source, "old", "old"))
    return rows


def plain_targets(sizes, weights, budget, least, most):
    """Share by weight, take out the sources that are above their limit, and share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, free, out = (budget - least) * sum(sizes.values()), set(names), {}
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > (most - least) * sizes[s]}
        if not full:
            return out | {s: least * sizes[s] + weight[s] * level for s in free}
        for s in full:
            out[s] = most * sizes[s]
            rest -= (most - least) * sizes[s]
        free -= full
    return out


@pytest.mark.parametrize("budget, least, most", [(1.0, 0, 3), (2.0, 1, 3), (2.9, 0, 3)])
def test_sources_meet_their_targets(spark, budget, least, most):
    rows = rows_of({"b": 300, "a": 20, None: 60, "é": 5, "z": 90, "c": 1})
    rows += [(7, rows[7][1], rows[7][2], None, None)] * 50 + [(None, None, "b", None, None)] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs, [5, 2, 1], budget=budget, least_epochs=least,
                        most_epochs=most).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        assert least * row["size"] <= row.taken <= most * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    targets = plain_targets(sizes, [5, 2, 1], budget, least, most)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert target - 60 <= taken[source] <= target + 1e-6, source
    again = mix_sources(docs.repartition(5), [5, 2, 1], budget=budget, least_epochs=least,
                        most_epochs=most)
    assert sorted([(r.doc_id, r.taken) for r in found], key=str) == sorted(
        [(r.doc_id, r.taken) for r in again.collect()], key=str)


def test_mixed_documents_are_whole_and_repeated(spark):
    docs = spark.createDataFrame(rows_of({"a": 30, "b": 100}), SCHEMA)
    found = mixed_documents(docs, [3, 1], budget=1.4)
    assert found.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()}
    assert set(counts) == set(range(130))
    assert max(counts.values()) == 3
    assert found.exceptAll(docs.crossJoin(spark.range(3)).drop("id")).count() == 0


def test_empty_table_and_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), [1]).collect() == []
    row = mix_sources(spark.createDataFrame([(1, None, None, "", "")], SCHEMA), [1]).first()
    assert (row["size"], row.source_size, row.target, row.taken) == (0, 0, 0.0, 0)
