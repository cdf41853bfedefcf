"""Edge cases of the reports and dashboard numbers on small ledgers made up for the tests."""

import datetime as dt

import pytest

from stopledger.operators import metrics, reports
from tests.builders import stops_frame


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rate_rounds_half_up_exactly(spark):
    data = [{"violation": "DUI", "is_arrested": i < 23} for i in range(160)]
    out = rows(reports.top_arrest_rate_violations(stops_frame(spark, data)))
    assert out == [("DUI", 160, 23, 14.38)]


@pytest.mark.parametrize(
    "report,key,threshold",
    [
        (reports.arrest_rate_by_age, "driver_age", 50),
        (reports.top_arrest_rate_violations, "violation", 50),
        (reports.violation_search_arrest_rates, "violation", 100),
        (reports.high_search_arrest_violations, "violation", 100),
    ],
)
def test_thresholds_are_strict(spark, report, key, threshold):
    small = 30 if key == "driver_age" else "Small"
    large = 40 if key == "driver_age" else "Large"
    data = [{key: small} for _ in range(threshold)] + [{key: large} for _ in range(threshold + 1)]
    out = rows(report(stops_frame(spark, data)))
    assert [r[0] for r in out] == [large]


def test_country_violation_threshold_is_strict(spark):
    data = [{"country_name": "A", "violation": "X"}] * 50 + [{"country_name": "B", "violation": "X"}] * 51
    out = rows(reports.arrest_rate_by_country_violation(stops_frame(spark, data)))
    assert [r[0] for r in out] == ["B"]


def test_race_gender_threshold_is_strict(spark):
    data = [{"driver_race": "R", "driver_gender": "Male"}] * 100 + [{"driver_race": "R", "driver_gender": "Female"}] * 101
    out = rows(reports.search_rate_by_race_gender(stops_frame(spark, data)))
    assert [r[1] for r in out] == ["Female"]


def test_demographics_share_uses_kept_groups_only(spark):
    data = (
        [{"country_name": "C", "driver_gender": "Male", "driver_race": "A", "driver_age": 30}] * 10
        + [{"country_name": "C", "driver_gender": "Male", "driver_race": "B", "driver_age": 30}] * 11
        + [{"country_name": "C", "driver_gender": "Female", "driver_race": "B", "driver_age": None}] * 33
    )
    out = rows(reports.demographics_by_country(stops_frame(spark, data)))
    assert out == [("C", None, "Female", "B", 33, 75.0), ("C", 30.0, "Male", "B", 11, 25.0)]


def test_duration_average_uses_leading_numbers(spark):
    labels = ["0-15 Minutes", "16-30 Minutes", "31-60 Minutes", "1-2 Hours", "More than 2 Hours", None]
    data = [{"violation": "V", "stop_duration": label} for label in labels]
    assert rows(reports.avg_duration_by_violation(stops_frame(spark, data))) == [("V", 9.6)]


def test_day_night_boundaries(spark):
    times = [5 * 3600 + 3599, 6 * 3600, 17 * 3600 + 3599, 18 * 3600]
    data = [{"stop_time": t, "is_arrested": t == 6 * 3600} for t in times]
    out = dict((r[0], r[1:]) for r in rows(reports.day_night_arrest_rate(stops_frame(spark, data))))
    assert out == {"Day (6AM-5PM)": (2, 1, 50.0), "Night (6PM-5AM)": (2, 0, 0.0)}


def test_young_drivers_keep_age_zero_and_drop_null(spark):
    data = [{"driver_age": a, "violation": "V"} for a in (None, 0, 24, 25)]
    assert rows(reports.young_driver_violations(stops_frame(spark, data))) == [("V", 2)]


def test_yearly_running_totals_skip_missing_years(spark):
    dates = [dt.date(2020, 1, 1)] * 2 + [dt.date(2022, 5, 1)] * 3
    data = [{"country_name": "C", "stop_date": d, "is_arrested": i == 0} for i, d in enumerate(dates)]
    out = rows(reports.yearly_country_breakdown(stops_frame(spark, data)))
    assert out == [("C", 2020, 2, 1, 50.0, 2, 1), ("C", 2022, 3, 0, 0.0, 5, 1)]


def test_gender_shares_include_null_gender_in_county_only(spark):
    genders = ["Male", "Male", "Female", None]
    data = [{"country_name": "C", "driver_gender": g} for g in genders]
    shares = rows(reports.gender_share_by_country(stops_frame(spark, data)))
    assert sorted(shares, key=lambda r: (r[1] is not None, r[1] or "")) == [
        ("C", None, 1, 25.0),
        ("C", "Female", 1, 25.0),
        ("C", "Male", 2, 50.0),
    ]
    assert rows(metrics.gender_counts(stops_frame(spark, data))) == [("Male", 2, 66.67), ("Female", 1, 33.33)]


def test_null_flags_count_only_in_totals(spark):
    flags = [True, False, None, None]
    data = [{"violation": "V", "is_arrested": f} for f in flags] * 20
    out = rows(reports.top_arrest_rate_violations(stops_frame(spark, data)))
    assert out == [("V", 80, 20, 25.0)]


def test_dashboard_counts_follow_outcome_text(spark):
    outcomes = ["ARREST", "Warning then arrest", "Citation", None]
    data = [{"stop_outcome": o, "drugs_related_stop": o == "Citation"} for o in outcomes]
    assert rows(metrics.core_metrics(stops_frame(spark, data))) == [(4, 2, 1, 1)]


def test_top_vehicles_break_ties_by_smaller_plate(spark):
    data = [{"vehicle_number": f"P{i:02d}", "drugs_related_stop": True} for i in range(11, 0, -1)]
    out = rows(reports.top_drug_vehicles(stops_frame(spark, data)))
    assert [r[0] for r in out] == [f"P{i:02d}" for i in range(1, 11)]


def test_null_plate_is_a_group_and_sorts_first_on_ties(spark):
    data = [{"vehicle_number": None, "search_conducted": True}, {"vehicle_number": "A", "search_conducted": True}]
    assert rows(reports.most_searched_vehicles(stops_frame(spark, data))) == [(None, 1), ("A", 1)]


def test_unknown_report_name_is_an_error(spark):
    with pytest.raises(KeyError):
        reports.run_report(stops_frame(spark, [{}]), "no_such_report")


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    from stopledger.sources.tables import read_stops

    stops = read_stops(spark, sf001)
    for name, report in reports.REPORTS.items():
        one = rows(report(stops.coalesce(1)))
        many = rows(report(stops.repartition(13)))
        assert one == many, name


def test_folding_merges_spelling_variants(spark):
    data = [{"violation": v, "is_arrested": True} for v in ["Speeding", "speeding ", " SPEEDING"]] * 20
    exact = rows(reports.run_report(stops_frame(spark, data), "top_arrest_rate_violations", min_stops=1))
    folded = rows(reports.run_report(stops_frame(spark, data), "top_arrest_rate_violations", fold=True, min_stops=1))
    assert len(exact) == 3
    assert folded == [("speeding", 60, 60, 100.0)]
