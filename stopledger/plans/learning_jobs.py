"""Learning jobs: fit on the ledger, evaluate on held-out stops, predict every valid request.

Each job writes its held-out evaluation to ``<run folder>/evaluation`` and logs it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import learning
from stopledger.session import new_run_folder
from stopledger.sources.tables import read_stops, read_table

log = logging.getLogger(__name__)


def _report(spark: SparkSession, job: str, evaluation: learning.Evaluation, run_folder: str | None) -> None:
    run = run_folder or new_run_folder(spark, job)
    spark.createDataFrame([evaluation.as_row()], learning.EVALUATION_SCHEMA).write.mode("errorifexists").parquet(
        f"{run}/evaluation"
    )
    log.info("%s held-out %s %.4f (baseline %.4f, %d rows)", job, evaluation.metric, evaluation.value,
             evaluation.baseline, evaluation.held_out_rows)


def learn_stop_outcome(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Predicted stop outcome for every valid request."""
    predictions, evaluation, _ = learning.learn_class(
        read_stops(spark, tables), read_table(spark, tables, "predict_requests"), "stop_outcome"
    )
    _report(spark, "learn_stop_outcome", evaluation, run_folder)
    return predictions


def learn_violation(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Predicted violation class for every valid request."""
    predictions, evaluation, _ = learning.learn_class(
        read_stops(spark, tables), read_table(spark, tables, "predict_requests"), "violation"
    )
    _report(spark, "learn_violation", evaluation, run_folder)
    return predictions


def learn_arrest_probability(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Estimated arrest probability for every valid request."""
    predictions, evaluation, _ = learning.learn_arrest_probability(
        read_stops(spark, tables), read_table(spark, tables, "predict_requests")
    )
    _report(spark, "learn_arrest_probability", evaluation, run_folder)
    return predictions
