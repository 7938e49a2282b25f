"""Quality classifier: a linear model on n-gram indicators scaled by class log-count ratios.

A text is described by which byte n-grams it holds, and by how long its runs of
one repeated word are. Each indicator is scaled by the naive Bayes log-count
ratio of its feature, and a linear hinge-loss model is fitted on the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

from arenaflow.llm.text_arrays import span_hashes, text_slices, word_spans

MAX_TRAINING_ROWS = 2000
"""Labelled texts of each class that a model is fitted on, at most."""
MAX_TRAINING_CHARS = 50_000
"""Texts longer than this are not used for fitting; they are scored whole."""

FEATURE_BITS = 18
_N_FEATURES = 1 << FEATURE_BITS
_LENGTHS = (2, 3, 4)


@dataclass(frozen=True)
class QualityModel:
    """Weights of a fitted model; ``slope`` and ``shift`` turn a margin into a probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: text numbers and feature ids, ordered by text."""
    n_texts = len(bounds) - 1
    text_of_byte = np.repeat(np.arange(n_texts, dtype=np.uint64) << np.uint64(FEATURE_BITS),
                             np.diff(bounds))
    found = []
    codes = np.zeros(len(data), np.uint32)
    for n in range(1, max(_LENGTHS) + 1):
        codes = codes[:len(data) - n + 1] << np.uint32(8) | data[n - 1:] if len(data) >= n \
            else codes[:0]
        if n in _LENGTHS:
            ids = (codes + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
            within = text_of_byte[:len(codes)] == text_of_byte[n - 1:]
            found.append((text_of_byte[:len(codes)] | ids)[within])
    starts, ends, first_word = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    run = np.zeros(len(words), np.int64)
    text_of_word = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(first_word))
    if len(words):
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (text_of_word[1:] != text_of_word[:-1])
        places = np.arange(len(words))
        run = np.minimum(places - np.maximum.accumulate(np.where(new, places, 0)), 5)
    found.append(text_of_word << np.uint64(FEATURE_BITS) | run.astype(np.uint64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return ((keys >> np.uint64(FEATURE_BITS)).astype(np.int64),
            (keys & np.uint64(_N_FEATURES - 1)).astype(np.int64))


def _margins(model: QualityModel, texts: pa.Array) -> np.ndarray:
    out = [np.zeros(0)]
    scaled = model.ratios * model.weights
    squares = model.ratios ** 2
    for data, bounds in text_slices(texts):
        text, feature = _features(data, bounds)
        n = len(bounds) - 1
        norm = np.sqrt(np.bincount(text, squares[feature], n)) + 1e-9
        out.append(np.bincount(text, scaled[feature], n) / norm + model.bias)
    return np.concatenate(out)


def fit(texts: list[str], good: np.ndarray, rounds: int = 12, cost: float = 1.0) -> QualityModel:
    """Fit a model on ``texts``, of which those marked in ``good`` are of class 1.

    With texts of one class only, every score is that class's share; with none, 0.5.
    """
    good = np.asarray(good, bool)
    zero = np.zeros(_N_FEATURES)
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        return QualityModel(zero, zero, 0.0, 1.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    # Ids take four bytes, and scaled indicators are made when they are needed: the texts'
    # features are the largest thing that fitting keeps in memory.
    rows, n_texts, counts = [], 0, np.ones((2, _N_FEATURES))
    for data, bounds in text_slices(pa.array(texts, pa.large_string())):
        text, feature = _features(data, bounds)
        of_good = good[n_texts + text]
        for side in (0, 1):
            counts[side] += np.bincount(feature[of_good == side], minlength=_N_FEATURES)
        rows += np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, len(bounds) - 1)))
        n_texts += len(bounds) - 1
    ratios = np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))
    norms = [np.linalg.norm(ratios[r]) + 1e-9 for r in rows]

    rng = np.random.default_rng(3)
    order = rng.permutation(len(rows))
    held_back, fitted = order[:len(order) // 5], order[len(order) // 5:]
    sign = np.where(good, 1.0, -1.0)
    weights, bias, duals = np.zeros(_N_FEATURES), 0.0, np.zeros(len(rows))
    for _ in range(rounds):
        for i in rng.permutation(fitted):
            values = ratios[rows[i]] / norms[i]
            gradient = sign[i] * (weights[rows[i]] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / 2, 0.0), cost)
            step, duals[i] = (dual - duals[i]) * sign[i], dual
            if step:
                weights[rows[i]] += step * values
                bias += step
    margins = np.array([weights[rows[i]] @ (ratios[rows[i]] / norms[i]) + bias for i in held_back])
    slope, shift = _probability_scale(margins, good[held_back])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), float(bias),
                        slope, shift)


def _probability_scale(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the class on the margin, by Newton steps with smoothed targets."""
    if good.all() or not good.any():
        return 2.0, 0.0
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    at = np.array([2.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (at - [2.0, 0.0]))
    return (float(at[0]), float(at[1])) if at[0] > 0 else (2.0, 0.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                      text: str = "text", label: str = "quality",
                      max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` marks 0 or 1.

    Of each class, ``max_rows`` keys with the smallest hashes are used. Rows
    with a null key, text or label, and texts without a label, are left out; of
    rows that share a key the smallest text counts.
    """
    def of_class(value: int) -> DataFrame:
        keys = (labels.where((F.col(label) == value) & F.col(key).isNotNull())
                .select(F.col(key).alias("_key")).distinct())
        return keys.orderBy(F.xxhash64("_key"), "_key").limit(max_rows).withColumn(
            "_good", F.lit(value == 1))

    chosen = of_class(1).unionByName(of_class(0))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .where(F.length("_text") <= MAX_TRAINING_CHARS)
            .join(F.broadcast(chosen), "_key")
            .groupBy("_key", "_good").agg(F.min("_text").alias("_text"))
            .orderBy("_key", "_good").collect())
    return fit([r["_text"] for r in rows], np.array([r["_good"] for r in rows], bool))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is of class 1; a null counts as an empty text."""
    @F.arrow_udf(returnType=DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        margins = np.clip(model.slope * _margins(model, texts) + model.shift, -30, 30)
        return pa.array(1 / (1 + np.exp(-margins)))

    return score(text)
