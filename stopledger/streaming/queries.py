"""The streaming queries: headline numbers, hourly county counts, vehicle alerts,
request scoring and workbook ingestion.

Each ``start_*`` function takes a streaming DataFrame and folders for its checkpoint and
output, starts the query and returns it; each ``read_*`` function reads the current result.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopledger.functions import count_true
from stopledger.operators.metrics import core_metrics
from stopledger.operators.prediction import score_requests
from stopledger.session import path_exists
from stopledger.sources.sheets import type_sheet_rows
from stopledger.streaming.sinks import (
    compact,
    for_each_epoch,
    latest_per_key,
    latest_snapshot,
    read_current,
    read_epochs,
)


#: The setting that names where a query started next keeps its state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _writer(df: DataFrame, checkpoint: str, once: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; a restarted one keeps the store it began with."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def start_core_metrics(stops: DataFrame, checkpoint: str, output: str, once: bool = True) -> StreamingQuery:
    """Keep the four headline numbers current; each batch writes the running totals."""
    totals = core_metrics(stops)
    return _writer(totals, checkpoint, once).outputMode("complete").foreachBatch(for_each_epoch(output)).start()


def read_core_metrics(spark: SparkSession, output: str) -> DataFrame:
    return latest_snapshot(read_epochs(spark, output))


def _sum_hours(batches: DataFrame) -> DataFrame:
    return batches.groupBy("country_name", "window_start").agg(F.sum("stops").alias("stops"), F.sum("arrests").alias("arrests"))


def read_hourly_county_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts: the sum of what every batch added to each (county, hour)."""
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return read_current(spark, output, _sum_hours).select("country_name", "window_start", end.alias("window_end"), "stops", "arrests")


def compact_hourly_county_counts(spark: SparkSession, output: str) -> int:
    """Fold the written batches into a snapshot so reads stay bounded on a long-running stream."""
    return compact(spark, output, _sum_hours)


#: Files that a micro-batch writes per month at most.
MONTH_FILES = 16


def _write_by_month(df: DataFrame, root: str, day_column: str, batch_id: int) -> None:
    """Write a micro-batch partitioned by month and batch id; a replay overwrites only its own folders.

    The batch is shuffled by month and plate, so a month becomes a few files rather than one per
    task, and no month is written by a single task.
    """
    (
        df.withColumn("month", F.date_format(day_column, "yyyy-MM"))
        .withColumn("epoch", F.lit(batch_id))
        .repartition("month", F.pmod(F.xxhash64("vehicle_number"), F.lit(MONTH_FILES)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "epoch")
        .parquet(root)
    )


def _read_days(spark: SparkSession, root: str, day_column: str, days: list) -> DataFrame | None:
    """Rows of the given days, reading only the month folders that can hold them."""
    months = [f"{root}/month={month}" for month in sorted({d.strftime("%Y-%m") for d in days})]
    present = [month for month in months if path_exists(spark, month)]
    if not present:
        return None
    rows = spark.read.option("basePath", root).parquet(*present)
    return (
        rows.drop("month")
        .withColumn("epoch", F.col("epoch").cast("bigint"))
        .withColumn(day_column, F.col(day_column).cast("date"))
        .where(F.col(day_column).isin(*days))
    )


def _entries(stops: DataFrame) -> DataFrame:
    """Per ``stop_id``, the earliest load so far and every (plate, date) that any load gave it.

    As a streaming aggregate this is the state of the alert stream: one small row per stop entry.
    """
    placed = F.col("vehicle_number").isNotNull() & F.col("stop_date").isNotNull()
    return stops.groupBy("stop_id").agg(
        F.min(F.struct("loaded_at", "vehicle_number", "stop_date", "stop_time")).alias("first"),
        F.collect_set(F.when(placed, F.struct("vehicle_number", "stop_date"))).alias("places"),
    )


def _places(entries: DataFrame) -> DataFrame:
    """One row per place of an entry: its time where the earliest load puts it, null where it is not."""
    current = (F.col("vehicle_number") == F.col("first.vehicle_number")) & (F.col("stop_date") == F.col("first.stop_date"))
    placed = entries.select("stop_id", "first", F.inline("places"))
    return placed.select("stop_id", "vehicle_number", "stop_date", F.when(current, F.col("first.stop_time")).alias("stop_time"))


ALERT_SCHEMA = "stop_id bigint, vehicle_number string, alert_moment timestamp, stops_in_window bigint"


def read_vehicle_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that hold now, one row per stop."""
    rows = read_epochs(spark, alerts, ALERT_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    current = latest_per_key(rows.drop("month"), ["stop_id", "vehicle_number", "alert_moment"])
    return current.where("stops_in_window is not null")


def start_request_scoring(
    requests: DataFrame, cohorts: DataFrame, checkpoint: str, output: str, once: bool = True
) -> StreamingQuery:
    """Score requests as they arrive against a fixed cohort table; the file sink commits once."""
    scored = score_requests(requests, cohorts)
    return _writer(scored, checkpoint, once).outputMode("append").format("parquet").option("path", output).start()


def start_sheet_ingest(lines: DataFrame, checkpoint: str, output: str, once: bool = True) -> StreamingQuery:
    """Type workbook lines as they arrive and append them to the target exactly once."""
    typed = type_sheet_rows(lines)
    return _writer(typed, checkpoint, once).outputMode("append").format("parquet").option("path", output).start()
