"""Prediction jobs: validate, precompute cohorts, score and narrate requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators import backtest, prediction
from stopledger.session import new_run_folder
from stopledger.sources.ledger_store import write_snapshot
from stopledger.sources.tables import read_stops, read_table


def validate_requests(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Check every request; write the invalid ones to a quarantine table."""
    quarantine = quarantine or new_run_folder(spark, "request_quarantine")
    checked = prediction.validate_requests(read_table(spark, tables, "predict_requests"))
    stored = write_snapshot(checked, quarantine + "/checked")
    stored.where(~F.col("is_valid")).write.mode("errorifexists").parquet(quarantine + "/invalid")
    return stored


def cohort_table(spark: SparkSession, tables: str) -> DataFrame:
    """Size and modal outcome and violation of every six-attribute cohort of past stops."""
    return prediction.cohort_table(read_stops(spark, tables))


def predict_stop_outcomes(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Score every request and write one scored row per request."""
    target = target or new_run_folder(spark, "predict_stop_outcomes")
    scored = prediction.predict_stop_outcomes(read_stops(spark, tables), read_table(spark, tables, "predict_requests"))
    return write_snapshot(scored, target)


def stop_moment_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's stop date and time as the summary prints them."""
    return prediction.stop_moment_labels(read_table(spark, tables, "predict_requests"))


def narrate_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """The plain-language summary of every scored request."""
    requests = read_table(spark, tables, "predict_requests")
    scored = prediction.predict_stop_outcomes(read_stops(spark, tables), requests)
    return prediction.narrate_predictions(requests, scored)


def backtest_predictor(spark: SparkSession, tables: str) -> DataFrame:
    """How often the predictor would have been right in past years, against the most common outcome."""
    return backtest.backtest_predictor(read_stops(spark, tables))
