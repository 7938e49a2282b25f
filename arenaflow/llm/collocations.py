"""Phrase collocation mining: which words stand together more often than their parts suggest.

Only the longest windows are ever counted. Each word starts one window: itself and
the words that follow it in its piece of text, padded where the piece ends. Every
occurrence of a shorter phrase is the start of exactly one such window, so the
counts of all shorter phrases are sums over the last columns, which ROLLUP adds up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from arenaflow.llm.text_arrays import text_slices
from arenaflow.session import scratch_path

#: Characters that end a piece of text; no phrase reaches over one.
BREAKS = b".,;:!?\n\x0b\f\r"
COMBINED_BYTES = 1 << 23
"""Equal windows are combined within so much text before they are shuffled."""

OUTPUT_ROWS = 1 << 16

_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
_IN_WORD = ~_IS_BREAK & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _count_windows(groups: np.ndarray, data: np.ndarray, bounds: np.ndarray,
                   max_words: int) -> tuple[np.ndarray, list[pa.Array], np.ndarray]:
    """The different windows of some texts in alphabetical order: groups, words and counts."""
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    text = (np.searchsorted(bounds, starts, "right") - 1).astype(np.int32)
    piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[starts] + text

    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    del starts, ends
    words = pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(offsets.astype(np.int64)),
                                             pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    by_name = pc.array_sort_indices(words.dictionary).to_numpy()
    rank = np.empty(len(by_name), np.int32)
    rank[by_name] = np.arange(1, len(by_name) + 1)
    columns = [groups[text], rank[words.indices.to_numpy()]]
    for i in range(1, max_words):
        column = np.zeros(len(text), np.int32)
        column[:-i] = np.where(piece[i:] == piece[:-i], columns[1][i:], 0)
        columns.append(column)

    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    first = np.ones(len(order), bool)
    first[1:] = reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(first)
    names = pa.concat_arrays([pa.array([None], pa.large_string()), words.dictionary.take(by_name)])
    return (columns[0][first], [names.take(pa.array(c[first])) for c in columns[1:]],
            np.diff(np.append(first, len(order))))


def longest_windows(docs: DataFrame, text: str, group: Column, max_words: int) -> DataFrame:
    """The windows of all texts: group, window (its words with spaces between them) and n.

    Words are in lower case (only A-Z change) and consist of anything but spaces,
    tabs and ``BREAKS``. A window that reaches over the end of its piece has fewer
    words. Equal windows are combined within a few megabytes of text, so a window may
    have many rows; their order makes them compress well."""
    space = pa.scalar(" ", pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).dictionary_encode()
            groups, done = keys.indices.to_numpy(), 0
            for data, bounds in text_slices(batch.column(1), COMBINED_BYTES):
                here = groups[done:done + len(bounds) - 1]
                done += len(here)
                found, words, n = _count_windows(here, data, bounds, max_words)
                for i in range(0, len(n), OUTPUT_ROWS):
                    rows = slice(i, i + OUTPUT_ROWS)
                    window = pc.binary_join_element_wise(*[w[rows] for w in words], space,
                                                         null_handling="skip")
                    yield pa.RecordBatch.from_arrays(
                        [keys.dictionary.take(pa.array(found[rows])).cast(pa.string()),
                         window.cast(pa.string()), pa.array(n[rows])],
                        names=["group", "window", "n"])

    return docs.select(group.alias("group"), F.col(text).alias("text")).mapInArrow(
        count, "group string, window string, n bigint")


def phrase_counts(windows: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Occurrences of every phrase that has ``min_count`` or more: group, words, n.

    ``words`` is an array; the empty one has the number of all words of the group."""
    # All windows with the same start meet in one task, which sees the whole counts of both.
    start = F.substring_index("window", " ", max_words - 1)
    counted = windows.repartition(start, "group").groupBy(
        start.alias("start"), "group", "window").agg(F.sum("n").alias("n"))
    of_start = F.sum("n").over(Window.partitionBy("start", "group"))
    # What is rare only matters as part of the sums of shorter phrases.
    common = (counted.withColumn("_of_start", of_start)
              .select("group", "n", F.when(F.col("n") >= min_count, F.col("window"))
                      .when(F.col("_of_start") >= min_count, F.col("start"))
                      .otherwise(F.nullif(F.substring_index("start", " ", max_words - 2), F.lit("")))
                      .alias("window"))
              .groupBy("group", "window").agg(F.sum("n").alias("n")))
    names = [f"word_{i}" for i in range(1, max_words + 1)]
    words = F.split("window", " ")
    sums = (common.select("group", "n", *[F.get(words, F.lit(i)).alias(name)
                                          for i, name in enumerate(names)])
            .rollup("group", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("_left_out")))
    length = reduce(lambda rest, k: F.when(F.col("_left_out") == 2 ** (max_words - k) - 1, k)
                    .otherwise(rest), range(max_words + 1), F.lit(None))
    words = F.slice(F.array(*names), F.lit(1), F.col("_length"))
    # Sums over padding repeat a shorter phrase: their last word is null.
    return (sums.withColumn("_length", length)
            .where(F.col("_length").isNotNull() & ((F.col("n") >= min_count)
                                                   | (F.col("_length") == 0)))
            .select("group", words.alias("words"), "n")
            .where((F.size("words") == 0) | F.get("words", F.size("words") - 1).isNotNull()))


def collocations(docs: DataFrame, text: str = "text", group: Column | None = None,
                 max_words: int = 3, min_count: int = 10, max_share: float = 0.5,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each group, best first.

    A phrase with a occurrences can be cut into a first part with l occurrences
    and a rest with r. Its score is the smallest ``floor(1000000 a a / (l r))`` of
    all cuts, so it is high only if no part often stands without the other.
    Phrases with fewer than ``min_count`` occurrences don't count, nor do those
    that are part of a longer phrase with at least ``max_share`` of their
    occurrences. All counts are exact and cover every text.

    Columns: group, rank, phrase, a, l, r, n (words of the group), score. Ties go
    by more occurrences, then by the bytes of the phrase. A null text is empty
    and a null group is named ``und``; repeated rows count each time; without rows
    there are no phrases.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")
    named = F.coalesce(F.lit(None).cast("string") if group is None else group, F.lit("und"))
    windows = longest_windows(docs, text, named, max_words)
    phrase_counts(windows, max_words, min_count).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.where(F.size("words") == 0).select("group", F.col("n").alias("total"))
    phrases = counts.where(F.size("words") > 1).select("group", "words", F.col("n").alias("a"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k))))
    covered = (phrases.where(F.size("words") > 2)
               .select("group", F.explode(inner).alias("words"), F.col("a").alias("longer"))
               .groupBy("group", "words").agg(F.max("longer").alias("longer")))
    percent = round(100 * max_share)
    kept = phrases.join(covered, ["group", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))

    cuts = kept.select("group", "words", "a",
                       F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")),
                             "rest": F.slice("words", F.col("k") + 1, F.size("words"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("group", F.col("words").alias(part), F.col("n").alias(name)),
                         ["group", part])
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"_above": F.lit(1000000).cast("decimal(7,0)") * a * a, "_below": l * r})
    cuts = cuts.withColumn("score", F.expr("_above div _below"))
    worst = cuts.groupBy("group", "words").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    found = worst.select("group", F.array_join("words", " ").alias("phrase"), "cut.a", "cut.l",
                         "cut.r", "cut.score")
    best_first = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .join(totals, "group")
            .select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))


PHRASES_BY_LANGUAGE_SQL = """
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\\x0A-\\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[ \\t]+'), lambda w: w <> '') AS words
  FROM pieces
), occurrences AS (
  SELECT lang, size, words[i:i + size - 1] AS words
  FROM (SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS i
        FROM words, (VALUES (1), (2), (3)) sizes(size))
), f AS (
  SELECT lang, size, words, CAST(count(*) AS HUGEINT) AS n FROM occurrences GROUP BY ALL
), totals AS (
  SELECT lang, sum(n) AS n FROM f WHERE size = 1 GROUP BY lang
), candidates AS (
  SELECT * FROM f WHERE size > 1 AND n >= 10
), covered AS (
  SELECT DISTINCT c.lang, c.words FROM candidates c JOIN (
    SELECT lang, words[1:2] AS words, n FROM candidates WHERE size = 3
    UNION ALL SELECT lang, words[2:3], n FROM candidates WHERE size = 3
  ) t ON c.lang = t.lang AND c.words = t.words WHERE 100 * t.n >= 50 * c.n
), kept AS (
  SELECT lang, size, words, n FROM candidates ANTI JOIN covered USING (lang, words)
), parts AS (
  SELECT lang, words, n AS a, 1 AS k, words[1:1] AS first, words[2:size] AS rest FROM kept
  UNION ALL SELECT lang, words, n, 2, words[1:2], words[3:3] FROM kept WHERE size = 3
), cuts AS (
  SELECT c.lang, c.words, a, k, l.n AS l, r.n AS r, (1000000 * a * a) // (l.n * r.n) AS score
  FROM parts c JOIN f l ON l.lang = c.lang AND l.words = c.first
    JOIN f r ON r.lang = c.lang AND r.words = c.rest
), worst AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1
), ranked AS (
  SELECT *, array_to_string(words, ' ') AS phrase FROM worst
  QUALIFY row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC,
    array_to_string(words, ' ')) <= 2000
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, CAST(a AS BIGINT) AS a, CAST(l AS BIGINT) AS l, CAST(r AS BIGINT) AS r,
  CAST(t.n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM ranked JOIN totals t USING (lang)"""
"""The result of :func:`collocations` per language of ``documents`` (DuckDB dialect)."""
