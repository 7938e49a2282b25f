"""The quality model on texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from arenaflow.llm.quality import fit, fit_quality_model, quality_score

SCHEMA = "doc_id long, text string, score string"


def made_up_documents(n):
    """Plain sentences, and texts full of shouting, symbols or one repeated word."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdeilnorst", k=rng.randrange(2, 9)))
                 for _ in range(rng.randrange(15, 120))]
        good = i % 3 > 0
        if not good:
            words = [[w.upper() + "!!" for w in words], [w + "$$$" for w in words],
                     [w for w in words[:5] for _ in range(9)]][i // 3 % 3]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = made_up_documents(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality_model(docs, marks.where("doc_id < 300"), max_rows=150)
    scored = docs.where("doc_id >= 300").withColumn("score", quality_score(model, F.col("text")))
    found = {r.doc_id: r.score for r in scored.collect()}
    truth = dict(labels)
    assert len(found) == 300
    assert np.mean([(s >= 0.5) == truth[i] for i, s in found.items()]) > 0.97


def test_odd_rows_have_scores(spark):
    rows, labels = made_up_documents(60)
    odd = [(None, rows[0][1], None), (100, None, None), (101, "", None), (101, "", None),
           (102, "word " * 40_000, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    marks = spark.createDataFrame(labels + [(None, 1), (7, None), (100, 0), (3, 1)],
                                  "doc_id long, quality int")
    model = fit_quality_model(docs, marks)
    scores = [r[0] for r in docs.select(quality_score(model, F.col("text"))).collect()]
    assert len(scores) == len(rows + odd)
    assert all(0 <= s <= 1 for s in scores)


def test_without_labels_every_score_is_the_same(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, None)], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int")
    score = quality_score(fit_quality_model(docs, marks), F.col("text"))
    assert [round(r[0], 6) for r in docs.select(score).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(score).collect() == []


def test_fitting_keeps_little_more_than_the_features():
    rng = random.Random(5)
    # Random letters, made up for the test.
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(200)]
    tracemalloc.start()
    try:
        fit(texts, np.arange(200) % 2 == 0, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 110e6
