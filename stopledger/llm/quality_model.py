"""Text quality by a factorisation machine.

Features are hashed words, structure statistics in steps (such as the share of symbols or of repeated
lines) and metadata.  Every feature has a weight and a short vector, and each pair of features
contributes the product of their vectors.  The sum over all pairs is half of the squared sum minus
the sum of squares, so a text is scored in time linear in its length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns, slices, text_bytes
from stopledger.llm.fitting import calibrate, collect_within_memory, labelled_sample, log_odds, sigmoid, split_for_calibration
from stopledger.llm.rule_ledger import MEASURES, measure
from stopledger.llm.word_hashes import LOWER, NOT_SPACE, SpanHasher, split_words

WORD_BITS = 16
WORDS = 1 << WORD_BITS
RANK = 4
STEPS, RATE, MOMENTUM = 80, 1.0, 0.9
#: Shares that are features, each cut into so many steps: measurement, what it is a share of.
SHARES = [
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_upper", "n_letters"),
    ("n_stuttered", "n_words"),
    ("n_lines", "n_words"),
]
SHARE_STEPS = 12
#: Sizes are cut by powers of two: words, and the characters that the metadata states.
SIZES = 2
SIZE_STEPS = 32
FEATURES = WORDS + len(SHARES) * SHARE_STEPS + SIZES * SIZE_STEPS
#: Weight of all words together against one statistic.
WORD_SHARE = 0.5

_SCORE = T.StructType([T.StructField("score", T.DoubleType())])
_BAG = T.StructType([T.StructField("features", T.BinaryType()), T.StructField("values", T.BinaryType())])


class QualityModel(NamedTuple):
    weights: np.ndarray
    vectors: np.ndarray
    bias: float
    slope: float
    intercept: float


def _features(data: np.ndarray, starts: np.ndarray, stated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of everything that is not zero."""
    rows = len(starts) - 1
    words = split_words(data, starts, NOT_SPACE)
    hashes = SpanHasher(data, fold=LOWER)(words.start, words.end)
    count = np.diff(words.first)
    own = dict(zip(MEASURES, measure(data, starts)))
    row = [words.row]
    feature = [(hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
    value = [np.repeat(WORD_SHARE / np.sqrt(np.maximum(count, 1)), count)]
    first = WORDS
    for part, whole in SHARES:
        share = own[part] / np.maximum(own[whole], 1)
        # Finer steps near zero, where most texts are.
        step = np.ceil(np.sqrt(np.clip(share, 0, 1)) * (SHARE_STEPS - 1)).astype(np.int64)
        feature.append(first + step)
        first += SHARE_STEPS
    for size in (count, stated):
        feature.append(first + np.ceil(np.log2(np.clip(size, 0, 2**30) + 1)).astype(np.int64))
        first += SIZE_STEPS
    statistics = len(SHARES) + SIZES
    row += [np.arange(rows)] * statistics
    value += [np.full(rows, 1 / np.sqrt(statistics))] * statistics
    return np.concatenate(row), np.concatenate(feature), np.concatenate(value)


def _sums(model: QualityModel, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Raw score per row, and the sums of its features' vectors."""
    raw = np.bincount(row, weights=value * model.weights[feature], minlength=rows) + model.bias
    sums = np.empty((RANK, rows))
    for f in range(RANK):
        term = value * model.vectors[f][feature]
        sums[f] = np.bincount(row, weights=term, minlength=rows)
        raw += (sums[f] ** 2 - np.bincount(row, weights=term**2, minlength=rows)) / 2
    return raw, sums


def _by_slice(texts: pa.Array, stated: pa.Array):
    """Features of whole texts in slices; unknown metadata counts as zero."""
    data, starts = text_bytes(texts)
    known = np.asarray(stated.fill_null(0))
    for a, b in slices(starts):
        yield b - a, *_features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], known[a:b])


def train(bags: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> QualityModel:
    """Fit all weights and vectors together by gradient descent, and calibrate on the rest of the rows."""
    row = np.repeat(np.arange(len(bags)), [len(feature) for feature, _ in bags])
    feature = np.concatenate([np.zeros(0, np.int32), *[f for f, _ in bags]])
    value = np.concatenate([np.zeros(0, np.float32), *[v for _, v in bags]]).astype(np.float64)
    fit = split_for_calibration(label)
    vectors = np.random.default_rng(3).normal(0, 0.05 * fit.any(), (RANK, FEATURES))
    model = QualityModel(np.zeros(FEATURES), vectors, log_odds(label[fit]), 1.0, 0.0)
    pace_weights, pace_vectors = np.zeros(FEATURES), np.zeros((RANK, FEATURES))
    for _ in range(STEPS if fit.any() else 0):
        raw, sums = _sums(model, row, feature, value, len(bags))
        error = np.where(fit, sigmoid(raw) - label, 0) / fit.sum()
        by_entry = error[row] * value
        pace_weights = MOMENTUM * pace_weights - RATE * np.bincount(feature, weights=by_entry, minlength=FEATURES)
        squares = np.bincount(feature, weights=by_entry * value, minlength=FEATURES)
        for f in range(RANK):
            slope = np.bincount(feature, weights=by_entry * sums[f][row], minlength=FEATURES) - squares * model.vectors[f]
            pace_vectors[f] = MOMENTUM * pace_vectors[f] - RATE * slope
        model = model._replace(weights=model.weights + pace_weights, vectors=model.vectors + pace_vectors, bias=model.bias - RATE * error.sum())
    raw, _ = _sums(model, row, feature, value, len(bags))
    slope, intercept = calibrate(raw[~fit], label[~fit])
    return model._replace(slope=slope, intercept=intercept)


def score_texts(texts: pa.Array, stated: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text."""
    raw = [_sums(model, row, feature, value, rows)[0] for rows, row, feature, value in _by_slice(texts, stated)]
    return sigmoid(model.slope * np.concatenate([np.zeros(0), *raw]) + model.intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", characters: str = "n_chars") -> QualityModel:
    """Train on a bounded sample of labelled documents; ``usable`` picks the labels that may be seen."""

    def bags(texts: pa.Array, stated: pa.Array) -> list[pa.Array]:
        features, values = [], []
        for rows, row, feature, value in _by_slice(texts, stated):
            order = np.argsort(row, kind="stable")
            cuts = np.cumsum(np.bincount(row, minlength=rows))[:-1]
            features += [part.astype(np.int32).tobytes() for part in np.split(feature[order], cuts)]
            values += [part.astype(np.float32).tobytes() for part in np.split(value[order], cuts)]
        return [pa.array(features, pa.binary()), pa.array(values, pa.binary())]

    sample = add_columns(labelled_sample(docs, labels, label, usable), bags, _BAG, ["labelled_key", "label_value"], others=[characters])
    rows = collect_within_memory(sample, ["features", "values"])
    found = [(np.frombuffer(row["features"], np.int32), np.frombuffer(row["values"], np.float32)) for row in rows]
    return train(found, np.array([row["label_value"] for row in rows], np.float64))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text", characters: str = "n_chars") -> DataFrame:
    """``doc`` and its ``score`` between 0 and 1, for null and empty texts too.

    Inputs are the text and the number of characters that its metadata states, nothing else.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, lambda texts, stated: [pa.array(score_texts(texts, stated, sent.value))], _SCORE, keep, text, [characters])
