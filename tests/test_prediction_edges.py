"""Edge cases of request validation, cohort matching, fallback, errors and the summary.

The past stops and requests here are made up for the tests.
"""

import datetime as dt

from stopledger.operators import prediction
from tests.builders import requests_frame, stops_frame

PAST = {
    "driver_gender": "Male",
    "driver_age": 30,
    "driver_race": "White",
    "search_conducted": False,
    "drugs_related_stop": False,
    "stop_duration": "0-15 Minutes",
    "country_name": "Elsewhere",
}


def scored(spark, past, requests):
    return {r["request_id"]: r for r in prediction.predict_stop_outcomes(stops_frame(spark, past), requests_frame(spark, requests)).collect()}


def test_validation_fields(spark):
    requests = requests_frame(
        spark,
        [
            {"country_name": ""},
            {"search_conducted": "0", "drugs_related_stop": "0"},
            {"driver_gender": None, "stop_duration": "", "search_conducted": "yes"},
            {"driver_age": 15},
            {"driver_race": " "},
        ],
    )
    out = {r["request_id"]: tuple(r)[1:] for r in prediction.validate_requests(requests).collect()}
    assert out[1] == (False, "country_name", False, False)
    assert out[2] == (True, "", False, False)
    assert out[3] == (False, "driver_gender,stop_duration", True, False)
    assert out[4] == (False, "", False, True)
    assert out[5] == (True, "", False, False)


def test_match_ignores_country_but_not_case(spark):
    past = [{**PAST, "stop_outcome": "Citation", "violation": "Speeding"}]
    out = scored(spark, past, [{"country_name": "Northfield"}, {"driver_race": "white"}, {"country_name": ""}])
    assert (out[1]["status"], out[1]["match_count"], out[1]["predicted_outcome"]) == ("matched", 1, "Citation")
    assert (out[2]["status"], out[2]["match_count"]) == ("fallback", 0)
    assert (out[2]["predicted_outcome"], out[2]["predicted_violation"]) == ("Warning or Citation", "Speeding")
    assert (out[3]["status"], out[3]["match_count"], out[3]["predicted_outcome"]) == ("invalid", None, "N/A")


def test_modes_are_independent_with_ties_to_smaller(spark):
    past = [
        {**PAST, "stop_outcome": "Warning", "violation": "DUI"},
        {**PAST, "stop_outcome": "Citation", "violation": "Signal"},
    ]
    out = scored(spark, past, [{}])
    assert (out[1]["predicted_outcome"], out[1]["predicted_violation"], out[1]["match_count"]) == ("Citation", "DUI", 2)


def test_cohort_without_any_violation_is_an_error(spark):
    past = [{**PAST, "stop_outcome": "Warning", "violation": None}] * 2
    requests = requests_frame(spark, [{}])
    scores = prediction.predict_stop_outcomes(stops_frame(spark, past), requests)
    row = scores.first()
    assert (row["status"], row["predicted_outcome"], row["predicted_violation"]) == ("error", "Error", "Error")
    assert prediction.narrate_predictions(requests, scores).first()["summary"] is None


def test_repeated_past_rows_count_each_time_and_nulls_never_match(spark):
    past = [{**PAST, "stop_outcome": "Warning", "violation": "DUI"}] * 3 + [{**PAST, "driver_race": None}]
    out = scored(spark, past, [{}])
    assert out[1]["match_count"] == 3


def test_moment_labels(spark):
    requests = requests_frame(
        spark,
        [
            {"stop_date": dt.date(2024, 3, 5), "stop_time": 420},
            {"stop_time": 46800},
            {"stop_time": 43199},
            {"stop_time": 86399},
        ],
    )
    labels = [(r[1], r[2]) for r in prediction.stop_moment_labels(requests).orderBy("request_id").collect()]
    assert labels[0] == ("12:07 AM", "March 05, 2024")
    assert [t for t, _ in labels[1:]] == ["01:00 PM", "11:59 AM", "11:59 PM"]


def test_summary_text(spark):
    past = [{**PAST, "search_conducted": True, "stop_outcome": "Arrest", "violation": "DUI"}]
    requests = requests_frame(spark, [{"search_conducted": "1", "drugs_related_stop": "0", "vehicle_number": None}])
    scores = prediction.predict_stop_outcomes(stops_frame(spark, past), requests)
    summary = prediction.narrate_predictions(requests, scores).first()["summary"]
    assert summary == (
        "Predicted violation: DUI. Predicted stop outcome: Arrest. A 30 year-old Male driver in Northfield "
        "was stopped at 12:07 AM on March 05, 2024 (A search was conducted), and the stop was not "
        "drug-related. Stop duration: 0-15 Minutes. Vehicle Number: ."
    )
