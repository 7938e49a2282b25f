"""Phrase collocations against a plain count over built texts, and against SQL."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenaflow.llm import collocations, jobs
from tests.helpers import assert_same, duck


def plain(rows, max_words, min_count, top):
    """(group, phrase, a, l, r, n, score) of the best phrases, in order."""
    counts, totals = Counter(), Counter()
    for text, group in rows:
        group = group or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[group] += len(words)
            counts.update((group, *words[i:i + k]) for k in range(1, max_words + 1)
                          for i in range(len(words) - k + 1))
    common = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    found = []
    for (group, *words), a in common.items():
        inside = [n for (g, *other), n in common.items() if g == group and len(other) > len(words)
                  and any(other[i:i + len(words)] == words for i in range(len(other)))]
        if any(100 * n >= 50 * a for n in inside):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(group, *words[:k])], counts[(group, *words[k:])]
            cuts.append((10**6 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((group, " ".join(words), a, left, right, totals[group], score))
    found.sort(key=lambda f: (f[0], -f[6], -f[2], f[1].encode()))
    ranks = Counter()
    for f in found:
        ranks[f[0]] += 1
        if ranks[f[0]] <= top:
            yield (f[0], ranks[f[0]], *f[1:])


TEXTS = [
    ("New York is big. New York City, New York City!", "en"), ("new york\tnew york  city", "en"),
    ("a a a a a a a a", "en"), ("a a a a. a a a", "de"), (None, "en"), ("", "de"), (" \t.,;", "fr"),
    ("É é É é\x0bÉ é É é\rthe end", "fr"), ("one two three four " * 40, "en"),
    ("one two three four " * 40, "en"), ("x" * 3000 + " y " + "x" * 3000 + " y", "de"),
    ("end.of the end of the end", None), ("K K K K K", None)]


@pytest.mark.parametrize("max_words, top", [(2, 50), (3, 50), (4, 3)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, max_words, top):
    monkeypatch.setattr(collocations, "COMBINED_BYTES", 100)
    docs = spark.createDataFrame([(*t, 1, "x") for t in TEXTS * 2],
                                 "text string, source string, n int, start string")
    got = collocations.collocations(docs.repartition(5), group=F.col("source"),
                                    max_words=max_words, min_count=3, top=top)
    assert got.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = list(plain(TEXTS * 2, max_words, 3, top))
    assert len(want) >= 8
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_rows_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_phrases_by_language_equal_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(jobs.phrases_by_language(spark, tables_dir), duck(tables_dir),
                       collocations.PHRASES_BY_LANGUAGE_SQL.replace(
                           "FROM documents", f"FROM '{tables_dir}/documents.parquet'"))
