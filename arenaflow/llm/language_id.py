"""Language of texts and of their words, by a linear-chain conditional random field.

Each word has affix, byte n-gram and lexicon features; learned transitions say
how likely neighbouring words share a language. Forward-backward gives every
word's probabilities given its whole text, also where a text switches language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField, StructType)

from arenaflow.llm.text_arrays import span_hashes, text_slices, word_spans

TRAINING_TEXTS = 300
"""Texts of each language that a model is fitted on, about."""
TRAINING_CHARS = 3000
"""Length of the passage that is taken from each of them, at a place set by a hash."""

FEATURE_BITS = 17
_SLICE = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """``weights[feature, language]``; ``transitions[from, to]`` are log potentials."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 text."""
    low = _LOWER[data]
    if len(data) > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        low[1:][capital] += 32
    return low


def _word_features(low: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Features of the given words: affixes, the word itself and its byte trigrams.

    Returns feature ids and, for each of them, the number of its word.
    """
    length = ends - starts
    n_words = np.arange(len(starts))
    padded = np.concatenate((low, np.zeros(3, np.uint8)))

    def hashed(codes: np.ndarray, kind: int) -> np.ndarray:
        return ((codes * np.uint32(8) + np.uint32(kind)) * np.uint32(0x9E3779B1)
                >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)

    ids, owners = [hashed((words >> np.uint64(40)).astype(np.uint32), 6)], [n_words]
    prefix, suffix = np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.uint32)
    for n in range(3):
        prefix |= np.where(length > n, padded[starts + n], 0).astype(np.uint32) << np.uint32(8 * n)
        suffix |= np.where(length > n, padded[np.maximum(ends - 1 - n, 0)],
                           0).astype(np.uint32) << np.uint32(8 * n)
        ids += [hashed(prefix, n), hashed(suffix, 3 + n)]
        owners += [n_words, n_words]
    n_trigrams = np.maximum(length - 2, 0)
    owner = np.repeat(n_words, n_trigrams)
    at = starts[owner] + np.arange(len(owner)) - (np.cumsum(n_trigrams) - n_trigrams)[owner]
    codes = (padded[at].astype(np.uint32) | padded[at + 1].astype(np.uint32) << np.uint32(8)
             | padded[at + 2].astype(np.uint32) << np.uint32(16))
    return np.concatenate((*ids, hashed(codes, 7))), np.concatenate((*owners, owner))


def _distinct_words(data: np.ndarray, bounds: np.ndarray):
    """Features of the distinct words, each word's place among them, texts' first words."""
    low = _lower(data)
    starts, ends, first_word = word_spans(data, bounds)
    words = span_hashes(low, starts, ends)
    _, shown, place = np.unique(words, return_index=True, return_inverse=True)
    ids, owners = _word_features(low, starts[shown], ends[shown], words[shown])
    return ids, owners, place, first_word


def _emissions(weights: np.ndarray, ids: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Log potentials of the languages of ``n`` words, from their features."""
    return np.stack([np.bincount(owners, weights[ids, k], n).astype(float)
                     for k in range(weights.shape[1])], 1)


def _forward_backward(scores: np.ndarray, first_word: np.ndarray, transitions: np.ndarray,
                      count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's probabilities and, if wanted, the expected count of each transition.

    All texts advance by one word at a time, the longest first in each step.
    """
    lengths = np.diff(first_word)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    n_steps = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(n_steps + 1), "right")
    begin = np.concatenate(([0], np.cumsum(active)))
    text = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(len(scores)) - first_word[text]
    place = begin[step] + rank[text]

    potential = np.empty_like(scores)
    potential[place] = np.exp(scores - scores.max(1, keepdims=True))
    moves = np.exp(transitions)
    ahead, behind = potential.copy(), np.ones_like(potential)
    for t in range(n_steps):
        here = ahead[begin[t]:begin[t + 1]]
        if t:
            here *= ahead[begin[t - 1]:begin[t - 1] + active[t]] @ moves
        here /= here.sum(1, keepdims=True)
    for t in range(n_steps - 2, -1, -1):
        after = slice(begin[t + 1], begin[t + 2])
        here = behind[begin[t]:begin[t] + active[t + 1]]
        here[:] = (potential[after] * behind[after]) @ moves.T
        here /= here.sum(1, keepdims=True)
    both = ahead * behind
    both /= both.sum(1, keepdims=True)
    if not count_moves:
        return both[place], None
    later = np.flatnonzero(step > 0)
    pairs = np.einsum("ni,ij,nj->nij", ahead[place[later - 1]], moves,
                      (potential * behind)[place[later]])
    return both[place], (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit(passages: dict[str, list[str]], rounds: int = 4) -> LanguageModel:
    """Fit a model on passages of each language.

    The field learns from made-up code-switched texts: pieces of 3 to 30 words
    of one language, joined to texts of one to four pieces.
    """
    languages = sorted(passages)
    rng = np.random.default_rng(11)
    pieces = []
    for k, language in enumerate(languages):
        for passage in passages[language]:
            words = passage.encode().split()
            at = 0
            while at < len(words):
                n = int(rng.integers(3, 31))
                pieces.append((k, words[at:at + n]))
                at += n
    n_languages = len(languages)
    weights = np.zeros((1 << FEATURE_BITS, n_languages))
    transitions = np.zeros((n_languages, n_languages))
    if n_languages < 2 or not pieces:
        return LanguageModel(languages, weights, transitions)
    seen = np.full(1 << FEATURE_BITS, 1e-2)
    seen_moves = np.full(transitions.shape, 1.0)
    for _ in range(rounds):
        order = rng.permutation(len(pieces))
        at = 0
        while at < len(order):
            texts, truth = [], []
            for _ in range(100):
                chosen = [pieces[i] for i in order[at:at + int(rng.integers(1, 5))]]
                at += len(chosen)
                texts.append(b" ".join(w for _, words in chosen for w in words).decode())
                truth += [k for k, words in chosen for _ in words]
            data, bounds = next(text_slices(pa.array(texts), 1 << 40))
            ids, owners, place, first_word = _distinct_words(data, bounds)
            scores = _emissions(weights, ids, owners, place.max(initial=-1) + 1)[place]
            truth = np.array(truth)
            found, pairs = _forward_backward(scores, first_word, transitions, True)
            found[np.arange(len(truth)), truth] -= 1
            follows = np.ones(len(truth), bool)
            follows[first_word[:-1][first_word[:-1] < len(truth)]] = False
            follows = np.flatnonzero(follows)
            np.subtract.at(pairs, (truth[follows - 1], truth[follows]), 1)
            errors = np.stack([np.bincount(place, found[:, k]) for k in range(n_languages)], 1)
            used, slot = np.unique(ids, return_inverse=True)
            gradient = np.stack([np.bincount(slot, errors[owners, k], len(used))
                                 for k in range(n_languages)], 1)
            gradient += 1e-3 * weights[used]
            seen[used] += (gradient ** 2).mean(1)
            weights[used] -= 0.2 * gradient / np.sqrt(seen[used])[:, None]
            seen_moves += pairs ** 2
            transitions -= 0.2 * pairs / np.sqrt(seen_moves)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang",
                       key: str = "doc_id", max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on about ``max_texts`` rows of ``docs`` for each value of ``language``.

    Rows with a null key, text or language are not used.
    """
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                        F.col(language).alias("_language")).dropna()
    counts = {r["_language"]: r["n"]
              for r in known.groupBy("_language").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items()
                           for x in (k, min(1.0, 1.2 * max_texts / n))])
    picked = F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(1_000_000)) < share[F.col("_language")] * 1e6
    at = F.pmod(F.xxhash64("_key", F.lit(2)),
                F.greatest(F.length("_text") - TRAINING_CHARS, F.lit(1))).cast("int") + 1
    passages: dict[str, list[str]] = {}
    rows = (known.where(picked)
            .select("_language", F.substring(F.col("_text"), at, F.lit(TRAINING_CHARS)).alias("_text"))
            .distinct().limit(2 * max_texts * len(counts)).collect())
    for row in sorted(rows):
        passages.setdefault(row["_language"], []).append(row["_text"])
    return fit(passages)


def _probabilities(model: LanguageModel, texts: pa.Array):
    """Word probabilities and first words, for slices of ``texts``."""
    for data, bounds in text_slices(texts, _SLICE):
        ids, owners, place, first_word = _distinct_words(data, bounds)
        scores = _emissions(model.weights, ids, owners, place.max(initial=-1) + 1)[place]
        yield _forward_backward(scores, first_word, model.transitions)[0], first_word


def language_of(model: LanguageModel, text: Column) -> Column:
    """A text's main language and score, the mean probability over its words.

    A null text, one without a letter, and any text under a model that knows no
    language, has language ``und`` and score 0.
    """
    kind = StructType([StructField("language", StringType()), StructField("score", DoubleType())])

    @F.arrow_udf(returnType=kind)
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for found, first_word in _probabilities(model, texts):
            total = np.zeros((len(found) + 1, found.shape[1]))
            np.cumsum(found, axis=0, out=total[1:])
            mean = np.diff(total[first_word], axis=0) / np.maximum(np.diff(first_word), 1)[:, None]
            best.append(mean.argmax(1))
            score.append(np.clip(mean.max(1), 0, 1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))],
                                          names=["language", "score"])

    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def word_languages(model: LanguageModel, text: Column) -> Column:
    """The most probable language of each word of a text, in order; none for a null text."""
    @F.arrow_udf(returnType=ArrayType(StringType()))
    def label(texts: pa.Array) -> pa.Array:
        best, offsets = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for found, first_word in _probabilities(model, texts):
            best.append(found.argmax(1))
            offsets.append(first_word[1:] + offsets[-1][-1])
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), names)

    return label(text) if model.languages else F.array().cast("array<string>")
