"""What the trained text classifiers share: a bounded sample of labelled rows, and calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stopledger.session import new_run_folder

#: Labelled documents that a classifier is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 4096
#: Bytes of features that the sample may have, so that very long texts can't fill the driver's memory.
SAMPLE_BYTES = 100_000_000
#: A document with more than this share of them is not used for fitting.
LARGEST_SHARE = 1 / 64
#: Share of the sample that only calibrates the score.
CALIBRATION_SHARE = 0.25


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, key: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents with their ``label`` (0 or 1): at most ``rows`` of the labels that are ``usable``.

    The sample is small enough to be sent to the tasks that read the documents, so no text is
    shuffled.  Null labels are left out.
    """
    chosen = (
        labels.where(usable & F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("labelled_key"))
        .agg(F.max(label).cast("int").alias("label_value"))
        .orderBy(F.xxhash64("labelled_key"), "labelled_key")
        .limit(rows)
    )
    return docs.join(F.broadcast(chosen), F.col(f"`{key}`") == F.col("labelled_key"))


def collect_within_memory(bags: DataFrame, features: list[str], most: int | None = None) -> list[Row]:
    """Rows of a labelled sample whose binary ``features`` columns hold at most ``most`` bytes together.

    Documents come in the order in which the sample was drawn, all rows of an id or none.  The sample
    is written first, so only its sizes are read to choose them.
    """
    most = SAMPLE_BYTES if most is None else most
    path = new_run_folder(bags.sparkSession, "sample")
    bags.select("doc.*", *features).write.parquet(path)
    stored = bags.sparkSession.read.parquet(path)
    size = sum((F.octet_length(name).cast("long") for name in features), F.lit(0))
    sizes = stored.groupBy("labelled_key").agg(F.sum(size).alias("size")).where(F.col("size") <= most * LARGEST_SHARE)
    # One row per label of the sample, so a single ordering is small.
    drawn = Window.orderBy(F.xxhash64("labelled_key"), "labelled_key")
    chosen = sizes.withColumn("total", F.sum("size").over(drawn)).where(F.col("total") <= most).select("labelled_key")
    return sorted(stored.join(F.broadcast(chosen), "labelled_key").collect(), key=lambda row: (row["labelled_key"], bytes(row[features[0]])))


def split_for_calibration(label: np.ndarray) -> np.ndarray:
    """Marks rows for fitting (the others calibrate), the same share of either label."""
    fit = np.ones(len(label), bool)
    generator = np.random.default_rng(11)
    for value in (0, 1):
        own = generator.permutation(np.flatnonzero(label == value))
        fit[own[: int(len(own) * CALIBRATION_SHARE)]] = False
    return fit


def log_odds(label: np.ndarray) -> float:
    """Log-odds of label 1, with one row of either label added."""
    return float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def calibrate(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into log-odds, by logistic regression on unseen rows."""
    if len(np.unique(label)) < 2:
        return 1.0, 0.0
    centre, width = raw.mean(), raw.std() + 1e-9
    x = np.stack([(raw - centre) / width, np.ones(len(raw))], axis=1)
    ones = label.sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
    weights = np.array([0.0, log_odds(label)])
    for _ in range(100):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - target) + np.array([1e-2, 0]) * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-6])
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
    return float(weights[0] / width), float(weights[1] - weights[0] * centre / width)
