"""Learned predictors meet their held-out quality bars and predict only seen values."""

import pytest
from pyspark.sql import functions as F

from stopledger.operators import learning
from stopledger.operators.prediction import validate_requests
from stopledger.sources.tables import read_stops, read_table


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return read_stops(spark, sf001), read_table(spark, sf001, "predict_requests")


@pytest.mark.parametrize("label", ["stop_outcome", "violation"])
def test_class_model_beats_majority_class(inputs, label):
    stops, requests = inputs
    predictions, evaluation, _ = learning.learn_class(stops, requests, label)
    assert evaluation.held_out_rows > 0
    assert evaluation.value >= evaluation.baseline
    column = f"predicted_{label.replace('stop_', '')}"
    valid = validate_requests(requests).where("is_valid").count()
    assert predictions.count() == valid
    assert predictions.select("request_id").distinct().count() == valid
    seen = stops.where(F.col(label).isNotNull()).select(F.col(label).alias(column)).distinct()
    assert predictions.join(seen, column, "left_anti").count() == 0


def test_arrest_probability_is_calibrated_and_ranks(inputs):
    stops, requests = inputs
    predictions, evaluation, model = learning.learn_arrest_probability(stops, requests)
    assert evaluation.value >= 0.6
    assert abs(learning.mean_probability_on(model, stops) - evaluation.baseline) <= 0.02
    bounds = predictions.agg(F.min("arrest_probability"), F.max("arrest_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_hold_out_keeps_copies_together(inputs):
    stops, _ = inputs
    sides = stops.groupBy("stop_id").agg(F.count_distinct(learning.held_out(F.col("stop_id"))).alias("sides"))
    assert sides.where("sides > 1").count() == 0
    share = stops.select(F.avg(learning.held_out(F.col("stop_id")).cast("double"))).first()[0]
    assert 0.07 < share < 0.13
