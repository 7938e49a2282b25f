"""Repeated passages against a plain search, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from arenaflow.llm import passages
from arenaflow.llm.passages import (PASSAGE, front_code, front_decode, merge_runs,
                                    with_repeated_passages, without_repeated_passages)

SCHEMA = "doc_id long, text string, kept string, chunk string"


def plain_cut(rows):
    """Spans and rest of each text, by looking up every passage."""
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - PASSAGE + 1):
            passage = data[i:i + PASSAGE]
            order = float("inf") if key is None else key
            first[passage] = min(first.get(passage, order), order)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        order = float("inf") if key is None else key
        covered = [False] * len(data)
        for i in range(len(data) - PASSAGE + 1):
            if first[data[i:i + PASSAGE]] < order:
                covered[i:i + PASSAGE] = [True] * PASSAGE
        edges = [i for i in range(len(data) + 1)
                 if (i > 0 and covered[i - 1]) != (i < len(data) and covered[i])]
        out.append((key, list(zip(edges[::2], edges[1::2])),
                    bytes(b for b, c in zip(data, covered) if not c)))
    return out


def made_up_rows():
    rng = random.Random(6)
    shared = ["".join(rng.choices("abcdé \n", k=n)) for n in (49, 50, 51, 60, 200, 400)]
    rows = [(3, None), (4, ""), (5, "x" * 300), (1, "x" * 120), (6, "ab" * 100), (2, "ba" * 40)]
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts.append("".join(rng.choices("abcdefgh é", k=rng.randrange(80))))
            piece = rng.choice(shared)
            cut = rng.randrange(len(piece)) if rng.random() < 0.4 else len(piece)
            parts.append(piece[:cut] + rng.choice(["", "!"]) + piece[cut:])
        rows.append((rng.randrange(10, 100), "".join(parts)))
    return rows + [(None, rows[9][1]), (None, "only here " * 9), (None, "only here " * 9), rows[20]]


def test_spans_and_rest_equal_a_plain_search(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA).repartition(5)
    found = [(r.doc_id, [tuple(s) for s in r.spans], bytes(r.kept))
             for r in with_repeated_passages(docs).collect()]
    assert sorted(found, key=repr) == sorted(plain_cut(rows), key=repr)


@pytest.mark.parametrize("chunk_bytes", [300, 3000])
def test_many_chunks_find_the_same(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk_bytes)
    test_spans_and_rest_equal_a_plain_search(spark)


def test_a_passage_of_many_texts_comes_to_a_range_once_for_each_chunk(spark, monkeypatch):
    text = "".join(random.Random(2).choices("abcdefgh", k=90))
    sent = spark.sparkContext.accumulator(0)
    apply = GroupedData.applyInArrow

    def counting(f):
        def counted(group):
            if "keys" in group.column_names:
                sent.add(sum(len(keys.as_py()) // 8 for keys in group["keys"]))
            return f(group)
        return counted

    monkeypatch.setattr(GroupedData, "applyInArrow",
                        lambda self, f, schema: apply(self, counting(f), schema))
    docs = spark.createDataFrame([(i, text, "x", "y") for i in range(500)], SCHEMA)
    cut = [r.doc_id for r in with_repeated_passages(docs).where("length(kept) = 0").collect()]
    assert sorted(cut) == list(range(1, 500))
    assert 0 < sent.value < 90


def test_rows_of_a_group_may_come_in_any_order(spark, monkeypatch):
    def mixed(group):
        return group.take(np.random.default_rng().permutation(len(group)))

    one, two = GroupedData.applyInArrow, PandasCogroupedOps.applyInArrow
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda self, f, schema: one(
        self, lambda group: f(mixed(group)), schema))
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", lambda self, f, schema: two(
        self, lambda left, right: f(mixed(left), mixed(right)), schema))
    test_spans_and_rest_equal_a_plain_search(spark)


def test_suffixes_are_spread_whatever_the_first_rows_hold(spark, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("абвгдежзиклмнопрст", k=400)) for _ in range(150)]
    rows = [(i, None if i % 2 else "too short") for i in range(400)]
    rows += [(400 + i, text) for i, text in enumerate(texts + texts)]
    apply = GroupedData.applyInArrow

    def bounded(f):
        def checked(group):
            if "shared" in group.column_names:
                assert sum(len(run.as_py()) for run in group["shared"]) < 2000
            return f(group)
        return checked

    monkeypatch.setattr(GroupedData, "applyInArrow",
                        lambda self, f, schema: apply(self, bounded(f), schema))
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA).coalesce(1)
    cut = [r.doc_id for r in with_repeated_passages(docs).where("size(spans) > 0").collect()]
    assert sorted(cut) == list(range(550, 700))


def test_documents_keep_whole_characters_and_their_columns(spark):
    text = "é" * 60
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, "x" + text[:25] + "ü", "a", "b"),
                                  (3, text, "a", "b"), (4, "short", "a", "b")], SCHEMA)
    found = without_repeated_passages(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, text, "a", "b"), (2, "xü", "a", "b"),
                                                   (4, "short", "a", "b")]
    assert with_repeated_passages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n_runs", [1, 2, 3, 8, 13])
def test_merged_runs_are_sorted_with_their_shared_prefixes(n_runs):
    rng = np.random.default_rng(n_runs)
    runs = []
    for _ in range(n_runs):
        run = np.unique(rng.integers(1, 4, (rng.integers(1, 60), 6)).astype(np.uint8), axis=0)
        runs.append(run)
    coded = [front_code(run) for run in runs]
    shared = np.concatenate([c[0] for c in coded])
    strings = front_decode(shared, np.concatenate([c[1] for c in coded]), 6)
    assert (strings == np.concatenate(runs)).all()
    packed = [bytes(row) for row in strings]
    order, prefixes = merge_runs(packed, shared.tolist(),
                                 np.cumsum([len(run) for run in runs]).tolist(), 6)
    result = [packed[i] for i in order]
    assert result == sorted(packed)
    for a, b, prefix in zip(result, result[1:], prefixes[1:]):
        assert prefix == next((i for i in range(6) if a[i] != b[i]), 6)
