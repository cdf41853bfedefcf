"""Toxicity from a bag of subwords.

Every word is broken into character n-grams with its borders marked.  Each n-gram has an embedding;
a text's n-grams are averaged, those that tell the labels apart weighing more, and a linear softmax
reads the average.  The embeddings and the softmax are trained together.  A misspelt word keeps most
of its n-grams and so most of its meaning.

After training only the n-grams' products with the softmax matter, so scoring looks up one number
per n-gram.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns, binary_lists, in_slices, slices, text_bytes
from stopledger.llm.fitting import calibrate, collect_within_memory, labelled_sample, log_odds, sigmoid, split_for_calibration
from stopledger.llm.word_hashes import ALPHANUMERIC, LOWER

#: Bytes of an n-gram, word borders included.
GRAM_BYTES = (5, 7)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
#: Texts of the sample that an n-gram must occur in.
LEAST_TEXTS = 3
#: Texts of either label added to those that have an n-gram, so that rare ones tell little.
SMOOTHING = 2.0
STEPS, RATE, MOMENTUM = 60, 8.0, 0.9
#: Entries of bags that training handles at once, so that its working arrays stay small.
ENTRIES_AT_ONCE = 1 << 19

_SCORE = T.StructType([T.StructField("score", T.DoubleType())])
_BAG = T.StructType([T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())])


class ToxicityModel(NamedTuple):
    """Per bucket its weight in the average and its contribution; then how scores become probabilities."""

    weight: np.ndarray
    contribution: np.ndarray
    bias: float
    slope: float
    intercept: float


def _bordered(texts: pa.Array) -> pa.Array:
    """Texts with a space at both ends, so that the first and last word have borders too."""
    empty = pa.scalar("", pa.string())
    return pc.binary_join_element_wise(empty, pc.fill_null(texts.cast(pa.string()), ""), empty, pa.scalar(" ", pa.string()))


def _grams(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram size: where n-grams of one word begin, and their buckets."""
    lower = LOWER[data]
    in_word = ALPHANUMERIC[lower]
    clean = np.concatenate([np.where(in_word, lower, 32).astype(np.uint8), np.zeros(8, np.uint8)])
    word = np.ndarray(len(data), "<u8", clean, strides=(1,)).astype(np.uint64)
    breaks = np.concatenate([[0], np.cumsum(~in_word)])
    found = []
    for size in GRAM_BYTES:
        last = max(0, len(data) - size + 1)
        # Only the first and last byte may be a border; rows end and begin with one each.
        at = np.flatnonzero(breaks[size - 1 : size - 1 + last] == breaks[1 : last + 1])
        mixed = ((word[at] & np.uint64((1 << 8 * size) - 1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93)
        found.append((at, (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
    return found


def _bags(texts: pa.Array) -> list[pa.Array]:
    """Distinct buckets of every text and how often each occurs."""
    data, starts = text_bytes(_bordered(texts))
    buckets, counts, sizes = [], [], []
    for a, b in slices(starts):
        own = starts[a : b + 1] - starts[a]
        keys = [(np.searchsorted(own, at, "right") - 1) * BUCKETS + bucket for at, bucket in _grams(data[starts[a] : starts[b]], own)]
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        buckets.append((key % BUCKETS).astype(np.uint32))
        counts.append(count.astype(np.uint32))
        sizes.append(np.bincount(key // BUCKETS, minlength=b - a))
    if not sizes:
        return [pa.array([], pa.binary())] * 2
    sizes = np.concatenate(sizes)
    return [binary_lists(np.concatenate(buckets), sizes), binary_lists(np.concatenate(counts), sizes)]


def _parts(sizes: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Ranges of whole bags: the texts, their entries, and the text of every entry, counted from the first."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in slices(starts, ENTRIES_AT_ONCE):
        yield slice(a, b), slice(starts[a], starts[b]), np.repeat(np.arange(b - a), sizes[a:b])


def _tellingness(sizes: np.ndarray, bucket: np.ndarray, label: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """Per bucket, how much more often texts of one label have it than the others, as a log-ratio without sign.

    It is 0 for buckets that few texts have.
    """
    of_label = [fit & (label == value) for value in (0, 1)]
    texts, having = np.zeros(BUCKETS), np.zeros((2, BUCKETS))
    for rows, entries, row in _parts(sizes):
        texts += np.bincount(bucket[entries], minlength=BUCKETS)
        for value, chosen in enumerate(of_label):
            having[value] += np.bincount(bucket[entries][chosen[rows][row]], minlength=BUCKETS)
    frequency = [(having[value] + SMOOTHING) / (chosen.sum() + 2 * SMOOTHING) for value, chosen in enumerate(of_label)]
    return np.where(texts >= LEAST_TEXTS, np.abs(np.log(frequency[1] / frequency[0])), 0).astype(np.float32)


def train(sizes: np.ndarray, bucket: np.ndarray, count: np.ndarray, label: np.ndarray) -> ToxicityModel:
    """Fit embeddings and softmax on most of the bags by gradient descent, and calibrate on the rest.

    ``bucket`` and ``count`` hold all bags one after another, ``sizes`` entries each.  Every pass goes
    through them part by part, so beside them only one number per entry is kept.
    """
    fit = split_for_calibration(label)
    weight = _tellingness(sizes, bucket, label, fit)
    value = np.empty(len(bucket), np.float32)
    for rows, entries, row in _parts(sizes):
        own, times = weight[bucket[entries]], count[entries].astype(np.float32)
        length = np.sqrt(np.bincount(row, weights=times * own**2, minlength=rows.stop - rows.start))
        value[entries] = times * own / np.maximum(length, 1e-9)[row]

    bias = log_odds(label[fit])
    generator = np.random.default_rng(5)
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    softmax = generator.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    softmax[:, 0] = -softmax[:, 1]
    pace_embeddings, pace_softmax = np.zeros_like(embeddings), np.zeros_like(softmax)

    def raw() -> np.ndarray:
        logits = embeddings @ softmax
        margin, total = logits[:, 1] - logits[:, 0], np.zeros(len(sizes))
        for rows, entries, row in _parts(sizes):
            total[rows] = np.bincount(row, weights=value[entries] * margin[bucket[entries]], minlength=rows.stop - rows.start)
        return total + bias

    for _ in range(STEPS if fit.any() else 0):
        error = np.where(fit, sigmoid(raw()) - label, 0) / fit.sum()
        by_bucket = np.zeros(BUCKETS)
        for rows, entries, row in _parts(sizes):
            by_bucket += np.bincount(bucket[entries], weights=value[entries] * error[rows].astype(np.float32)[row], minlength=BUCKETS)
        difference = np.stack([-by_bucket, by_bucket], axis=1).astype(np.float32)
        to_softmax = embeddings.T @ difference
        pace_embeddings *= MOMENTUM
        pace_embeddings -= RATE * (difference @ softmax.T)
        pace_softmax = MOMENTUM * pace_softmax - 0.01 * RATE * to_softmax
        embeddings += pace_embeddings
        softmax += pace_softmax
        bias -= float(error.sum())
    scores = raw()
    logits = embeddings @ softmax
    slope, intercept = calibrate(scores[~fit], label[~fit])
    return ToxicityModel(weight, (weight * (logits[:, 1] - logits[:, 0])).astype(np.float32), bias, slope, intercept)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of label 1 for each text."""

    def measure(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, squares = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
        for at, bucket in _grams(data, starts):
            total[at + 1] += model.contribution[bucket]
            squares[at + 1] += model.weight[bucket] ** 2
        return np.diff(np.cumsum(total)[starts]), np.diff(np.cumsum(squares)[starts])

    total, squares = in_slices(_bordered(texts), measure)
    raw = total / np.sqrt(np.maximum(squares, 1e-9)) + model.bias
    return sigmoid(model.slope * raw + model.intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of labelled documents; ``usable`` picks the labels that may be seen."""
    sample = add_columns(labelled_sample(docs, labels, label, usable), _bags, _BAG, ["labelled_key", "label_value"])
    rows = collect_within_memory(sample, ["buckets", "counts"])
    sizes = np.array([len(row["buckets"]) // 4 for row in rows], np.int64)
    bucket = np.frombuffer(b"".join(row["buckets"] for row in rows), np.int32)
    count = np.frombuffer(b"".join(row["counts"] for row in rows), np.uint32)
    label = np.array([row["label_value"] for row in rows], np.float64)
    del rows  # training needs the memory
    return train(sizes, bucket, count, label)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``doc`` and its ``score`` between 0 and 1, for null and empty texts too; only the text is read."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, lambda texts: [pa.array(score_texts(texts, sent.value))], _SCORE, keep, text)
