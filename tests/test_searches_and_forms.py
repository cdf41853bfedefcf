"""Search comparisons, spelling changes and logged forms on small made-up rows."""

import datetime as dt

import pytest

from stopledger.operators.forms import form_stops
from stopledger.operators.searches import adjusted_search_gap, repeat_plate_searches
from stopledger.operators.spellings import spelling_changes, unify_spellings
from tests.builders import requests_frame, stops_frame


def test_ratios_agree_in_a_single_group_and_when_rows_double(spark):
    rows = [
        {"country_name": "Northfield", "violation": "Speeding", "driver_race": race, "search_conducted": searched}
        for race, searched in [("A", True), ("A", False), ("B", True), ("B", None), ("B", False), ("C", False)]
    ]
    once = {r.driver_race: r for r in adjusted_search_gap(stops_frame(spark, rows)).collect()}
    twice = {r.driver_race: r for r in adjusted_search_gap(stops_frame(spark, rows * 2)).collect()}
    assert once["A"].raw_ratio == pytest.approx(2.0)
    for race, row in once.items():
        assert row.adjusted_ratio == pytest.approx(row.raw_ratio)
        assert twice[race].adjusted_ratio == pytest.approx(row.adjusted_ratio)


def test_ratios_are_null_without_others(spark):
    rows = [{"country_name": "Northfield", "violation": "Speeding", "driver_race": "A", "search_conducted": True}]
    assert [tuple(r) for r in adjusted_search_gap(stops_frame(spark, rows)).collect()] == [("A", 1, 1, None, None)]
    assert adjusted_search_gap(stops_frame(spark, [])).collect() == []


def test_repeat_searches_span_thirty_days_both_ways(spark):
    def search(plate, day, post):
        return {"vehicle_number": plate, "stop_date": dt.date(2024, 1, 1) + dt.timedelta(day), "country_name": post, "search_conducted": True}

    rows = [search("P", 0, "N"), search("P", 30, "S"), search("P", 61, "S"), search("Q", 0, "N"), search("Q", 31, "S"), search("R", 0, "N"), search("R", 1, "N")]
    found = {(r.vehicle_number, r.stop_date.isoformat(), r.country_name, r.searches) for r in repeat_plate_searches(stops_frame(spark, rows)).collect()}
    assert found == {("P", "2024-01-01", "N", 1), ("P", "2024-01-31", "S", 1)}


def test_unified_spellings_stay_as_they_are(spark):
    plates = ["ab 12", "AB-12", "AB-12 ", " ", None, "AB12"]
    races = ["Noir", "noír", "NOIR", "noír\t", "M", "Male"]
    stops = stops_frame(spark, [{"vehicle_number": p, "driver_race": r} for p, r in zip(plates, races)])
    once = unify_spellings(stops, spelling_changes(stops))
    rows = once.orderBy("stop_id").collect()
    assert [r.vehicle_number for r in rows] == ["AB-12", "AB-12", "AB-12", None, None, "AB12"]
    assert [r.driver_race for r in rows] == ["noír"] * 4 + ["M", "Male"]
    assert unify_spellings(once, spelling_changes(once)).orderBy("stop_id").collect() == rows


def test_resends_are_left_out_however_often_a_form_comes(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 25)
    # Seconds after the first form: a chain of resends across slots, then a gap of 31 seconds.
    rows = [{"submitted_at": start + dt.timedelta(seconds=s)} for s in (0, 0, 10, 40, 71)]
    rows += [{"submitted_at": start, "vehicle_number": None}, {"submitted_at": start, "vehicle_number": None}, {"submitted_at": start, "driver_age": 3}]
    logged = form_stops(requests_frame(spark, rows)).orderBy("request_id").collect()
    assert [r.request_id for r in logged] == [1, 5, 6]
    assert logged[0].driver_age_raw == 30 and logged[0].search_type is None and logged[0].search_conducted is False
