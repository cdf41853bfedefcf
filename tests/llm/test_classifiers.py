"""Classifiers learn made-up labels and score held-out texts; odd rows get a score too."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopledger.llm import fitting, quality_model, toxicity_model
from tests.llm.conftest import table


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, texts with insults made up for this test, and texts full of symbols."""
    random.seed(12)
    made = []
    for i in range(900):
        words = ["".join(random.choices(["ba", "ro", "ti", "ne", "su", "la"], k=random.randint(1, 4))) for _ in range(random.randint(25, 90))]
        if i % 5 == 0:
            for at in random.sample(range(len(words)), 4):
                words[at] = random.choice(["grumblefoot", "snotwhisker", "dunderclod"])
        if i % 4 == 0:
            words = [w + random.choice(["###", "$$", "|"]) for w in words]
        made.append(" ".join(words))
    return made


def labels(spark, texts):
    return spark.createDataFrame([(i, int(i % 5 == 0), int(i % 4 != 0)) for i in range(len(texts))], "doc_id long, toxic int, quality int")


def test_toxicity_of_unseen_texts_and_misspellings(spark, texts, odd, none):
    docs = table(spark, texts)
    model = toxicity_model.fit_toxicity(docs, labels(spark, texts), F.col("doc_id") % 3 != 0)
    scores = {r["doc"]["doc_id"]: r["score"] for r in toxicity_model.score_toxicity(docs, model, ["doc_id"]).collect()}
    unseen = range(0, len(texts), 3)
    assert np.mean([(scores[i] >= 0.3) == (i % 5 == 0) for i in unseen]) > 0.95
    misspelt = [texts[i].replace("grumblefoot", "grumblefo0t").replace("snotwhisker", "snotwhiskerr").replace("dunderclod", "dunderc1od") for i in range(0, 900, 15)]
    found = toxicity_model.score_toxicity(table(spark, misspelt), model, ["doc_id"]).collect()
    assert np.mean([r["score"] >= 0.3 for r in found]) > 0.7
    assert all(0 <= r["score"] <= 1 for r in toxicity_model.score_toxicity(odd, model, ["doc", "score"]).collect())
    assert toxicity_model.score_toxicity(none, model, ["doc_id"]).count() == 0


def made_up_bags(texts, entries):
    """Random bags, made up for the tests; some are empty."""
    generator = np.random.default_rng(3)
    sizes = np.where(np.arange(texts) % 50 == 7, 0, entries)
    bucket = generator.integers(0, toxicity_model.BUCKETS, sizes.sum()).astype(np.int32)
    return sizes, bucket, generator.integers(1, 4, len(bucket)).astype(np.uint32), (np.arange(texts) % 3 == 0).astype(float)


def test_toxicity_training_needs_little_more_memory_than_its_sample(monkeypatch):
    monkeypatch.setattr(toxicity_model, "STEPS", 2)
    bags = made_up_bags(4000, 2000)
    tracemalloc.start()
    toxicity_model.train(*bags)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1.5 * (bags[1].nbytes + bags[2].nbytes) + 50e6


def test_toxicity_training_in_parts_learns_the_same(monkeypatch):
    bags = made_up_bags(300, 400)
    whole = toxicity_model.train(*bags)
    monkeypatch.setattr(toxicity_model, "ENTRIES_AT_ONCE", 1000)
    for a, b in zip(whole, toxicity_model.train(*bags)):
        assert np.allclose(a, b, rtol=1e-3, atol=1e-5)


def test_quality_of_unseen_texts(spark, texts, odd, none):
    docs = table(spark, texts)
    model = quality_model.fit_quality(docs, labels(spark, texts), F.col("doc_id") % 3 != 0)
    scores = {r["doc"]["doc_id"]: r["score"] for r in quality_model.score_quality(docs, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 4 != 0) for i in range(0, len(texts), 3)]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality_model.score_quality(odd, model, ["doc", "score"]).collect())
    assert quality_model.score_quality(none, model, ["doc_id"]).count() == 0


def test_pairs_in_linear_time_equal_all_pairs():
    generator = np.random.default_rng(1)
    model = quality_model.QualityModel(generator.normal(size=9), generator.normal(size=(quality_model.RANK, 9)), 0.5, 1.0, 0.0)
    value, feature = generator.normal(size=9), np.arange(9)
    pairs = sum(value[i] * value[j] * (model.vectors[:, i] @ model.vectors[:, j]) for i in range(9) for j in range(i))
    raw, _ = quality_model._sums(model, np.zeros(9, int), feature, value, 1)
    assert np.isclose(raw[0], 0.5 + value @ model.weights + pairs)


def test_without_labels_every_text_gets_a_score(spark, odd):
    nothing = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for fit, score in ((toxicity_model.fit_toxicity, toxicity_model.score_toxicity), (quality_model.fit_quality, quality_model.score_quality)):
        assert {round(r["score"], 6) for r in score(odd, fit(odd, nothing, F.lit(True)), ["doc_id"]).collect()} == {0.5}


def test_sample_is_bounded_in_size(spark):
    """The bags are made up: one is too large for its share, and the rest do not all fit."""
    rows = [(i, 1, b"f" * (50 if i == 7 else 5), b"v" * 5) for i in range(100)] + [(3, 1, b"f" * 5, b"v" * 5)]
    bags = spark.createDataFrame(rows, "labelled_key long, label_value int, features binary, values binary")
    bags = bags.select(F.struct("labelled_key", "label_value").alias("doc"), "features", "values")
    chosen = fitting.collect_within_memory(bags, ["features", "values"], 64 * 20)
    kept = [r["labelled_key"] for r in chosen]
    assert len(kept) == 100 and 7 not in kept and kept.count(3) == 2
    chosen = fitting.collect_within_memory(bags.where("doc.labelled_key != 3"), ["features", "values"], 64 * 10)
    assert len(chosen) == 64
