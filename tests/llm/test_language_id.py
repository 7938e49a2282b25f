"""The language model on texts of two languages made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from arenaflow.llm.language_id import (_forward_backward, fit_language_model, language_of,
                                       word_languages)

SYLLABLES = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "unt", "er", "ßi"]}


def made_up_text(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 5)))
                    for _ in range(n))


def corpus(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, language, rng.randrange(5, 80)), language)
            for i, language in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), rng


def test_texts_and_words_of_mixed_texts(spark):
    docs, rng = corpus(spark)
    model = fit_language_model(docs.where("doc_id < 80"))
    rows = docs.where("doc_id >= 80").select(
        "lang", language_of(model, F.col("text")).alias("found")).collect()
    assert all(r.lang == r.found.language and 0.5 < r.found.score <= 1 for r in rows)
    mixed = made_up_text(rng, "aa", 20) + "\n" + made_up_text(rng, "bb", 30)
    labels = spark.createDataFrame([(mixed,), (None,)], "text string").select(
        word_languages(model, F.col("text"))).collect()
    assert np.mean(np.array(labels[0][0]) == ["aa"] * 20 + ["bb"] * 30) > 0.9
    assert labels[1][0] == []


def test_odd_texts(spark):
    docs, _ = corpus(spark)
    model = fit_language_model(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 34",), ("kato " * 50_000,)], "text string")
    found = [r[0] for r in odd.select(language_of(model, F.col("text"))).collect()]
    assert [f.language for f in found] == ["und", "und", "und", "aa"]
    assert found[0].score == 0
    unknown = fit_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert odd.select(language_of(unknown, F.col("text")).language).distinct().collect() == [("und",)]
    assert odd.select(F.size(word_languages(unknown, F.col("text")))).distinct().collect() == [(0,)]


def test_forward_backward_equals_a_sum_over_all_label_sequences():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    bounds = np.array([0, 4, 4, 7])
    found, pairs = _forward_backward(scores.copy(), bounds, moves, True)
    expected, expected_pairs = np.zeros((7, 2)), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        weights, total = {}, 0.0
        for code in range(2 ** (b - a)):
            path = [code >> k & 1 for k in range(b - a)]
            weight = np.exp(sum(scores[a + k, y] for k, y in enumerate(path))
                            + sum(moves[x, y] for x, y in zip(path, path[1:])))
            weights[tuple(path)] = weight
            total += weight
        for path, weight in weights.items():
            for k, y in enumerate(path):
                expected[a + k, y] += weight / total
            for x, y in zip(path, path[1:]):
                expected_pairs[x, y] += weight / total
    assert np.allclose(found, expected)
    assert np.allclose(pairs, expected_pairs)
