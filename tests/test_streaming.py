"""Streams that are stopped and restarted end with the same result as the batch jobs.

Each test lands a table in several files (oldest load first), runs the stream over the first
half, restarts it from its checkpoint after the rest has landed, and compares.
"""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopledger.operators import metrics, prediction
from stopledger.sources import sheets
from stopledger.sources.tables import read_stops, read_table
from stopledger.streaming import queries
from stopledger.streaming.sinks import run_until_caught_up
from stopledger.streaming.sources import stream_table
from tests.conftest import normal_rows, sort_key

SLICES = 4


def land_in_slices(df, order_column, folder):
    """Write ``df`` as SLICES Parquet files named in ``order_column`` order; return their paths."""
    staging = tempfile.mkdtemp(prefix="stopledger-landing-")
    bounded = df.withColumn("slice", F.ntile(SLICES).over(Window.orderBy(order_column)))
    paths = []
    for i in range(1, SLICES + 1):
        out = os.path.join(staging, f"s{i}")
        bounded.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(out)
        part = glob.glob(os.path.join(out, "part-*.parquet"))[0]
        paths.append(part)
    os.makedirs(folder, exist_ok=True)
    return paths


def same(df_a, df_b):
    a = sorted(normal_rows(df_a.collect()), key=sort_key)
    b = sorted(normal_rows(df_b.collect()), key=sort_key)
    assert a == b


def run_in_two_halves(spark, name, order_column, start, source_df):
    root = tempfile.mkdtemp(prefix="stopledger-stream-")
    landing = os.path.join(root, "landing")
    parts = land_in_slices(source_df, order_column, landing)
    for half in (parts[: SLICES // 2], parts[SLICES // 2 :]):
        for path in half:
            shutil.copy(path, os.path.join(landing, f"{len(os.listdir(landing)):03d}.parquet"))
        stream = stream_table(spark, landing, name, max_files_per_trigger=1)
        run_until_caught_up(start(stream, root))
    return root


@pytest.fixture(scope="module")
def stops(spark, sf001):
    return read_stops(spark, sf001)


def test_core_metrics_stream_survives_restart(spark, stops):
    root = run_in_two_halves(
        spark, "stop_log", "loaded_at",
        lambda s, r: queries.start_core_metrics(s, f"{r}/ck", f"{r}/out"), stops,
    )
    same(queries.read_core_metrics(spark, f"{root}/out"), metrics.core_metrics(stops))


def test_request_stream_scores_each_request_once(spark, sf001, stops):
    requests = read_table(spark, sf001, "predict_requests")
    cohorts = prediction.cohort_table(stops)
    root = run_in_two_halves(
        spark, "predict_requests", "submitted_at",
        lambda s, r: queries.start_request_scoring(s, cohorts, f"{r}/ck", f"{r}/out"), requests,
    )
    same(spark.read.parquet(f"{root}/out"), prediction.predict_stop_outcomes(stops, requests))


def test_sheet_stream_ingests_each_line_once(spark, sf001):
    lines = read_table(spark, sf001, "sheet_rows")
    root = run_in_two_halves(
        spark, "sheet_rows", "file_id",
        lambda s, r: queries.start_sheet_ingest(s, f"{r}/ck", f"{r}/out"), lines,
    )
    same(spark.read.parquet(f"{root}/out"), sheets.type_sheet_rows(lines))
