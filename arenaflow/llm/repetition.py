"""Quality rules on how much of a text repeats itself.

Rolling hashes find the word n-grams and lines that a text holds more than
once; the rules limit the share of its characters that lies inside them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arenaflow.llm.text_arrays import (mixed, span_hashes, sums_between, text_slices,
                                       word_spans)

#: Largest share of a text's word characters inside repeats of its n-grams, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "dup_line_chars"]
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Positions whose key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64)
    twice = twice[np.concatenate(([True], twice[1:] != twice[:-1]))]
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return np.flatnonzero(twice[at] == keys)


def _later(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Those of ``positions`` whose key already occurs at an earlier one."""
    first = np.unique(keys[positions], return_index=True)[1]
    keep = np.ones(len(positions), bool)
    keep[first] = False
    return positions[keep]


def _covered(positions: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that starts at one of ``positions``."""
    change = np.zeros(n_words + 1, np.int64)
    change[positions] += 1
    change[positions + length] -= 1
    return np.cumsum(change[:-1]) > 0


def _measures(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    n_texts = len(bounds) - 1
    starts, ends, first_word = word_spans(data, bounds)
    n_words = np.diff(first_word)
    code_points = (data & 0xC0) != 0x80
    points_before = np.concatenate(([0], np.cumsum(code_points)))
    chars = points_before[ends] - points_before[starts]
    out = {"n_words": n_words, "word_chars": sums_between(chars, first_word),
           "n_symbols": sums_between(_IS_SYMBOL[data], bounds)}

    text_of_word = np.repeat(np.arange(n_texts), n_words)
    text_codes = mixed(np.arange(1, n_texts + 1, dtype=np.uint64))
    words = span_hashes(data, starts, ends)
    grams = text_codes[text_of_word]
    words_left = first_word[1:][text_of_word] - np.arange(len(words))
    for n in range(1, max(*NGRAM_LIMITS, WINDOW_WORDS) + 1):
        if len(words) < n:
            grams = grams[:0]
        else:
            grams = mixed(grams[:len(words) - n + 1] + np.uint64(n)) + words[n - 1:]
        if n not in NGRAM_LIMITS and n != WINDOW_WORDS:
            continue
        whole = np.flatnonzero(words_left[:len(grams)] >= n)
        keys = grams[whole]
        repeated = _repeated(keys)
        if n == WINDOW_WORDS:
            out["n_repeat_words"] = sums_between(_covered(whole[repeated], n, len(words)),
                                                 first_word)
        if n in NGRAM_LIMITS:
            inside = _covered(whole[_later(keys, repeated)], n, len(words))
            out[f"dup_{n}gram_chars"] = sums_between(chars * inside, first_word)

    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    edge[1:][data == 0x0A] = True
    line_starts = np.flatnonzero(edge[:-1])
    line_ends = np.append(line_starts[1:], len(data)) if len(line_starts) else line_starts
    closed = data[line_ends - 1] == 0x0A
    text_of_line = np.searchsorted(bounds, line_starts, "right") - 1
    word_at = np.searchsorted(starts, np.append(line_starts, len(data)))
    with_word = np.flatnonzero(np.diff(word_at) > 0)
    keys = (span_hashes(data, line_starts, line_ends - closed)
            ^ text_codes[text_of_line])[with_word]
    again = with_word[_later(keys, _repeated(keys))]
    line_chars = sums_between(chars, word_at)
    out["n_dup_lines"] = np.bincount(text_of_line[again], minlength=n_texts)
    out["dup_line_chars"] = np.bincount(text_of_line[again], line_chars[again],
                                        minlength=n_texts).astype(np.int64)
    return out


_FIELDS = _COUNTS + [f"dup_{n}gram_chars" for n in NGRAM_LIMITS]


@F.arrow_udf(returnType=StructType([StructField(name, LongType()) for name in _FIELDS]))
def repetition_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, characters, symbols and repeats of each whole text."""
    parts = [_measures(data, bounds) for data, bounds in text_slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[name] for p in parts] or [np.zeros(0)]).astype(np.int64))
         for name in _FIELDS], names=_FIELDS)


def with_repetition_verdict(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the repetition measures of each text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 20 words and texts with over 30% of
    their words in repeated 8-word windows. ``kept`` is false for those, and
    where repeats of n-grams or lines hold more of the word characters than
    ``NGRAM_LIMITS`` and ``LINE_LIMIT`` allow.

    A null or empty text has no words: it fails. Every row is judged on its own,
    so repeated rows get equal results. Columns of ``docs`` that have the name
    of a result are replaced, others are kept.
    """
    def over(part: str, limit: float) -> Column:
        return F.col(part) > F.col("word_chars") * F.lit(limit)

    measured = docs.withColumn("_repetition", repetition_measures(F.col(text)))
    measured = measured.withColumns({n: F.col("_repetition")[n] for n in _FIELDS})
    repeats = over("dup_line_chars", LINE_LIMIT)
    for n, limit in NGRAM_LIMITS.items():
        repeats = repeats | over(f"dup_{n}gram_chars", limit)
    return (measured.drop("_repetition")
            .withColumn("base_failed", (F.col("n_words") < 20)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~repeats))
