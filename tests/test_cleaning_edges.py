"""Edge cases of profiling, filling, typing, duplicates and ledger writes.

Small ledgers and sheet lines built here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stopledger.operators import cleaning, duplicates
from stopledger.sources import ledger_store, loads, sheets
from stopledger.schema import LEDGER_COLUMNS
from stopledger.sources.tables import EmptyLedgerError, read_stops, read_table, require_rows
from tests.builders import sheet_frame, stops_frame


def test_mode_fill_takes_smallest_of_tied_values_and_leaves_all_null_columns(spark):
    races = ["b", "a", "b", "a", None, None, None]
    df = stops_frame(spark, [{"driver_race": r} for r in races])
    filled = cleaning.impute_mode(df)
    assert [r[0] for r in filled.select("driver_race").collect()] == ["b", "a", "b", "a", "a", "a", "a"]
    assert filled.where(F.col("violation").isNotNull()).count() == 0
    modes = {r[0]: (r[1], r[2]) for r in cleaning.column_modes(df).collect()}
    assert modes["driver_race"] == ("a", 2)
    assert modes["violation"] == (None, 0)


def test_mode_ties_follow_each_type(spark):
    df = stops_frame(
        spark,
        [{"driver_age": 9, "search_conducted": True, "stop_date": dt.date(2024, 1, 2)},
         {"driver_age": 10, "search_conducted": False, "stop_date": dt.date(2023, 12, 31)}],
    )
    modes = {r[0]: r[1] for r in cleaning.column_modes(df).collect()}
    assert modes["driver_age"] == "9"
    assert modes["search_conducted"] == "false"
    assert modes["stop_date"] == "2023-12-31"


def test_zero_fill_by_type(spark):
    df = stops_frame(spark, [{}])
    row = cleaning.impute_zero(df).first()
    assert (row["driver_age"], row["violation"], row["is_arrested"], row["stop_date"]) == (0, "0", False, None)


def test_missing_values_and_numbers(spark):
    df = spark.createDataFrame([(float("nan"), "1"), (1.5, "1.0"), (None, "x")], "x double, s string")
    cleaned = cleaning.normalize_missing(df).collect()
    assert cleaned[0]["x"] is None and cleaned[1]["x"] == 1.5
    numbers = [r[0] for r in cleaning.coerce_numeric(df, ["s"]).select("s").collect()]
    assert numbers == [1.0, 1.0, None]


def test_null_profile_counts_nulls_not_empty_strings(spark):
    df = stops_frame(spark, [{"violation": ""}, {"violation": None}])
    profile = dict(cleaning.null_profile(df).collect())
    assert profile["violation"] == 1 and profile["stop_id"] == 0 and len(profile) == 18


def test_empty_ledger_is_an_error(spark):
    empty = stops_frame(spark, []).where("false")
    with pytest.raises(EmptyLedgerError):
        cleaning.check_ledger(empty)
    with pytest.raises(EmptyLedgerError):
        require_rows(empty)


def test_quality_report_domains(spark):
    data = [
        {"driver_gender": "male", "driver_age": 15, "stop_duration": " 0-15 Minutes", "stop_time": 0},
        {"driver_gender": "Male", "driver_age": 100, "stop_duration": "0-15 Minutes", "stop_time": 86399},
        {"driver_gender": "Male", "driver_age": 101},
    ]
    report = {r[0]: r[1:] for r in cleaning.ledger_quality_report(stops_frame(spark, data)).collect()}
    assert report["driver_gender"] == (0, 2, 1)
    assert report["driver_age"] == (0, 3, 2)
    assert report["stop_duration"] == (1, 2, 1)
    assert report["stop_time"] == (1, 2, 0)
    assert report["violation"] == (3, 0, None)


def test_dedup_is_idempotent_and_keeps_earliest(spark, sf001):
    stops = read_stops(spark, sf001)
    once = duplicates.dedup_stops(stops)
    twice = duplicates.dedup_stops(once)
    assert once.count() == stops.select("stop_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    earliest = stops.groupBy("stop_id").agg(F.min("loaded_at").alias("loaded_at"))
    assert once.select("stop_id", "loaded_at").exceptAll(earliest).count() == 0


def test_repeated_stops_count_exact_copies(spark):
    base = {"stop_id": 7, "violation": "V", "loaded_at": dt.datetime(2024, 1, 1)}
    later = {**base, "loaded_at": dt.datetime(2024, 2, 1)}
    df = stops_frame(spark, [base, base, later, {"stop_id": 8}])
    out = [tuple(r) for r in duplicates.find_repeated_stops(df).collect()]
    assert out == [(7, 3, 2, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), 1)]


def test_sheet_typing_rules(spark):
    # Made-up sheet lines covering every accepted spelling and some junk.
    lines = sheet_frame(
        spark,
        [
            {"stop_date": "2024-05-04", "stop_time": "13:57:00", "driver_age": "34.0", "is_arrested": "TRUE"},
            {"stop_date": "2024-05-04 00:00:00", "stop_time": "13:57", "driver_age": "abc", "is_arrested": "0"},
            {"stop_date": "05/04/2024", "stop_time": "0.58125", "driver_age": "-1", "is_arrested": "yes"},
            {"stop_date": "45416", "stop_time": "0.99999999", "driver_age": " 41 ", "is_arrested": " False "},
            {"stop_date": "31/02/2023", "stop_time": "25:61", "driver_age": "1.5", "is_arrested": "no"},
            {"stop_date": " 2024-05-04 ", "stop_time": "noon", "country_name": " Greywick "},
            {},
            {"stop_date": "stop_date", "stop_time": "stop_time", "violation": "violation"},
        ],
    )
    typed = sheets.type_sheet_rows(lines).orderBy("row_number").collect()
    assert len(typed) == 6
    may4 = dt.date(2024, 5, 4)
    assert [r["stop_date"] for r in typed] == [may4, may4, may4, may4, None, may4]
    assert [r["stop_time"] for r in typed] == [50220, 50220, 50220, 0, None, None]
    assert [r["driver_age"] for r in typed] == [34, None, -1, 41, None, None]
    assert [r["is_arrested"] for r in typed] == [True, False, None, False, None, None]
    assert typed[5]["country_name"] == " Greywick "
    bad = {(r["row_number"], r["column_name"]) for r in sheets.quarantine_sheet_cells(lines).collect()}
    assert (3, "driver_age") in bad and (6, "stop_date") in bad and (6, "stop_time") in bad
    assert (4, "is_arrested") in bad and (2, "stop_date") not in bad


def test_append_twice_gives_twice_the_rows(spark, tiny):
    target = tempfile.mkdtemp(prefix="stopledger-append-") + "/ledger"
    batch = read_stops(spark, tiny)
    ledger_store.append_stops(batch, target)
    ledger_store.append_stops(batch, target)
    written = spark.read.parquet(target)
    assert written.count() == 2 * batch.count()
    assert written.columns == batch.columns[1:-1]


def test_retype_swaps_only_after_complete_write(spark, tiny):
    root = tempfile.mkdtemp(prefix="stopledger-retype-")
    source = spark.read.parquet(os.path.join(tiny, "stop_log.parquet"))
    first = ledger_store.retype_ledger(spark, source, f"{root}/v1", "retype_test_ledger")
    assert first.count() == source.count()
    with pytest.raises(Exception):
        ledger_store.retype_ledger(spark, source, f"{root}/v1", "retype_test_ledger")
    assert spark.table("retype_test_ledger").count() == source.count()
    second = ledger_store.retype_ledger(spark, source, f"{root}/v2", "retype_test_ledger", {"driver_age": "bigint"})
    assert dict(second.dtypes)["driver_age"] == "bigint"


def test_incremental_load_resumes_without_doubles(spark, sf001):
    lines = read_table(spark, sf001, "sheet_rows")
    files = read_table(spark, sf001, "sheet_files")
    root = tempfile.mkdtemp(prefix="stopledger-incremental-")
    load = loads.IncrementalLoad(spark, root)
    some = files.orderBy("file_id").limit(5)
    load.run(lines, some, "run-1")
    # A run that stops after writing rows but before logging them.
    load.write_rows(lines, files, "run-2")
    assert load.run(lines, files, "run-3")
    assert not load.run(lines, files, "run-4")
    content = load.content()
    expected = sheets.type_sheet_rows(lines)
    assert content.count() == expected.count()
    assert content.select("file_id", "row_number").distinct().count() == content.count()
    assert content.drop("loaded_file_name").exceptAll(expected).count() == 0
    assert load.finished_files().count() == files.count()
    assert not os.path.exists(os.path.join(root, "rows", "load_batch=run-4"))


def test_load_creates_ledger_once_and_appends_again(spark, tiny):
    root = tempfile.mkdtemp(prefix="stopledger-load-")
    lines = read_table(spark, tiny, "sheet_rows")
    first = loads.load_sheets_to_ledger(spark, lines, "load_test_ledger", f"{root}/ledger", f"{root}/run1")
    again = loads.load_sheets_to_ledger(spark, lines, "load_test_ledger", f"{root}/ledger", f"{root}/run2")
    ledger = spark.table("load_test_ledger")
    assert ledger.columns == LEDGER_COLUMNS
    assert ledger.count() == first.count() + again.count() == 2 * sheets.type_sheet_rows(lines).count()
    for column in LEDGER_COLUMNS:
        nulls = first.where(F.col(column).isNull()).count()
        assert nulls == 0 or first.where(F.col(column).isNotNull()).count() == 0, column


def test_create_ledger_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="stopledger-create-")
    ledger_store.create_ledger(spark, "create_test_ledger", f"{root}/ledger")
    ledger_store.create_ledger(spark, "create_test_ledger", f"{root}/ledger")
    assert spark.table("create_test_ledger").columns == LEDGER_COLUMNS
    assert spark.table("create_test_ledger").count() == 0


def test_entries_stored_once_are_not_moved(spark):
    stops = stops_frame(spark, [{"stop_id": i // 2 if i < 6 else i} for i in range(40)])
    plan = duplicates.dedup_stops(stops)._jdf.queryExecution().optimizedPlan().toString()
    once, repeated = plan.split("LeftAnti")[1].split("LeftSemi")
    assert "Aggregate" not in once.split(":- ")[0] and plan.count("Aggregate") == 1 and plan.index("Aggregate") > plan.index("LeftAnti")
    assert duplicates.dedup_stops(stops).count() == 37 and repeated


@pytest.mark.parametrize("most", [0, 100])
def test_many_repeated_entries_give_the_same_rows(spark, monkeypatch, most):
    monkeypatch.setattr(duplicates, "MOST_REPEATED", most)
    loaded = dt.datetime(2024, 1, 1)
    rows = [{"stop_id": i % 7, "loaded_at": loaded + dt.timedelta(days=i), "driver_age": i} for i in range(12)]
    assert sorted((r.stop_id, r.driver_age) for r in duplicates.dedup_stops(stops_frame(spark, rows)).collect()) == [(i, i) for i in range(7)]


def test_values_are_grouped_by_the_number_of_their_column(spark):
    plan = cleaning.value_frequencies(stops_frame(spark, [{"driver_age": 3}]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [column_at" in plan
