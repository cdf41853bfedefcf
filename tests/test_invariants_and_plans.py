"""Invariants of the results, and checks on the physical plans Spark chooses."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from stopledger.jobs import all_jobs
from stopledger.operators import metrics, prediction, reports
from stopledger.sources.tables import read_stops, read_table


@pytest.fixture(scope="module")
def stops(spark, sf001):
    return read_stops(spark, sf001)


def physical_plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_shares_add_up_to_about_100(stops):
    for df, key, share in [
        (reports.gender_share_by_country(stops), "country_name", "percentage_of_stops"),
        (reports.violation_trends_by_race(stops), "driver_race", "percent_of_race"),
        (reports.demographics_by_country(stops), "country_name", "percent_of_country"),
    ]:
        totals = df.groupBy(key).agg(F.sum(share).alias("t"), F.count(F.lit(1)).alias("n")).collect()
        for row in totals:
            assert abs(row["t"] - 100) <= 0.005 * row["n"] + 1e-9, (key, row)
    total = metrics.gender_counts(stops).agg(F.sum("share_percentage")).first()[0]
    assert abs(total - 100) < 0.05


def test_last_running_total_is_the_county_total(stops):
    yearly = reports.yearly_country_breakdown(stops)
    last = yearly.groupBy("country_name").agg(
        F.max_by("cumulative_stops", "year").alias("cum"), F.sum("total_stops").alias("total"),
        F.max_by("cumulative_arrests", "year").alias("cum_a"), F.sum("total_arrests").alias("total_a"),
    )
    assert last.where((F.col("cum") != F.col("total")) | (F.col("cum_a") != F.col("total_a"))).count() == 0


def test_one_prediction_per_request(stops, spark, sf001):
    requests = read_table(spark, sf001, "predict_requests")
    scored = prediction.predict_stop_outcomes(stops, requests)
    assert scored.count() == requests.count() == scored.select("request_id").distinct().count()
    statuses = {r[0] for r in scored.select("status").distinct().collect()}
    assert statuses <= {"invalid", "matched", "fallback", "error"}


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_report_plan_has_one_scan_and_no_python(spark, sf001, name):
    df = all_jobs()[name](spark, sf001)
    plan = physical_plan(df)
    assert plan.count("FileScan parquet ") == 1, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize(
    "name",
    ["core_metrics", "column_modes", "ledger_quality_report", "find_repeated_stops", "vehicle_movement_trail",
     "repeat_vehicle_alerts", "cohort_table", "type_sheet_rows", "county_scorecard", "vehicle_history"],
)
def test_no_python_in_ledger_plans(spark, sf001, name):
    plan = physical_plan(all_jobs()[name](spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_report_filters_reach_the_scan(spark, sf001):
    df = reports.arrest_rate_by_country_violation(read_stops(spark, sf001))
    formatted = physical_plan(df, "formatted")
    assert "PushedFilters: [IsNotNull(country_name), IsNotNull(violation)]" in formatted
    assert "ReadSchema: struct<country_name:string,violation:string,is_arrested:boolean>" in formatted
