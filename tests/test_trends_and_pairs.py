"""Search-rate periods, forecasts, double entries and search reasons; all stops are made up for the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stopledger.operators import linkage, reasons, trends
from stopledger.session import new_run_folder
from tests.builders import stops_frame


def plain_periods(months, least=15.0):
    """The rule written out: cut where the gain is largest, and again in both parts."""

    def fit(part):
        n, s = sum(m[1] for m in part), sum(m[2] for m in part)
        return sum(x * math.log(x / n) for x in (s, n - s) if x)

    gains = [2 * (fit(months[:i]) + fit(months[i:]) - fit(months)) for i in range(1, len(months))]
    if not gains or max(gains) <= least:
        return [(months[0][0], sum(m[1] for m in months), sum(m[2] for m in months))]
    cut = gains.index(max(gains)) + 1
    return plain_periods(months[:cut], least) + plain_periods(months[cut:], least)


def test_planted_shifts_are_found_and_steady_rates_stay_whole(spark):
    pick = random.Random(2)
    rates = {"Steady": [0.3] * 24, "Once": [0.1] * 10 + [0.5] * 14, "Twice": [0.1] * 8 + [0.7] * 8 + [0.2] * 8}
    stops, expected = [], set()
    for county, months in rates.items():
        counted = []
        for i, rate in enumerate(months):
            if i == 5:  # a month without stops belongs to the period around it
                continue
            month = dt.date(2022 + i // 12, i % 12 + 1, 1)
            searched = [pick.random() < rate for _ in range(60)]
            stops += [("logged", county, month + dt.timedelta(days=j % 28), s) for j, s in enumerate(searched)]
            counted.append((month, 60, sum(searched)))
        expected |= {(county, *period) for period in plain_periods(counted)}
    found = trends.search_rate_periods(spark.createDataFrame(stops, "series string, country_name string, stop_date date, searched boolean")).collect()
    assert {(r.country_name, r.first_month, r.stops, r.searches) for r in found} == expected
    assert sorted(r.country_name for r in found) == ["Once"] * 2 + ["Steady"] + ["Twice"] * 3
    once = sorted((r.first_month, r.last_month) for r in found if r.country_name == "Once")
    assert once == [(dt.date(2022, 1, 1), dt.date(2022, 10, 1)), (dt.date(2022, 11, 1), dt.date(2023, 12, 1))]


def test_forecast_beats_last_year(spark):
    pick, stops = random.Random(1), []
    for day in range(6 * 364 + 3):  # ends on a Wednesday: that week is not whole
        date = dt.date(2018, 1, 1) + dt.timedelta(days=day)
        for county, mean in (("A", 6), ("B", 3)):
            busy = mean * (1 + 0.4 * math.cos(2 * math.pi * day / 364))
            stops += [{"country_name": county, "stop_date": date}] * sum(pick.random() < busy / 20 for _ in range(20))
    stops = [{**stop, "stop_id": i} for i, stop in enumerate(stops)] + [{"stop_id": 10**6, "country_name": "C"}]
    forecast = trends.stops_forecast(stops_frame(spark, stops)).collect()
    assert len(forecast) == 2 * 26 and {r.country_name for r in forecast} == {"A", "B"}
    last = dt.date(2018, 1, 1) + dt.timedelta(days=6 * 364 - 7)
    assert {r.week_start for r in forecast if r.actual_stops is not None} == {last - dt.timedelta(weeks=i) for i in range(13)}
    known = [s for s in stops if s["country_name"] == "A" and last <= s.get("stop_date", last) < last + dt.timedelta(days=7)]
    assert [r.actual_stops for r in forecast if (r.country_name, r.week_start) == ("A", last)] == [len(known)]
    errors = trends.forecast_errors(spark.createDataFrame(forecast)).first()
    assert errors.expected_stops_error < errors.last_year_stops_error
    assert trends.stops_forecast(stops_frame(spark, [])).isEmpty()


def test_changed_copies_are_paired_and_other_stops_are_not(spark):
    pick, stops = random.Random(8), []
    for i in range(1500):
        plate = "TEMP-0000" if i % 10 == 0 else f"KT-{pick.randrange(100):02}-RM-{pick.randrange(10_000):04}"
        stops.append({
            "stop_id": i, "stop_date": dt.date(2024, 1, 1 + i % 5), "stop_time": 600 * pick.randrange(144), "country_name": pick.choice("AB"), "vehicle_number": plate,
            "driver_age": pick.randrange(16, 90), "driver_gender": pick.choice("MF"), "driver_race": pick.choice("WBHA"), "violation": pick.choice("abcde"),
            "stop_outcome": pick.choice("xyz"), "search_conducted": pick.random() < 0.1,
        })
    copies = [{**s, "stop_id": -s["stop_id"]} for s in stops[1::10]]
    for i, copy in enumerate(copies):
        copy |= [{"stop_time": copy["stop_time"] + 300}, {"driver_age": copy["driver_age"] + 1}, {"driver_gender": None, "violation": None}][i % 3]
    found = linkage.stops_entered_twice(stops_frame(spark, stops + copies)).collect()
    hits = sum(r.stop_id_a == -r.stop_id_b for r in found)
    assert hits >= 0.9 * len(copies) and hits >= 0.9 * len(found) and all(0 <= r.match_probability <= 1 for r in found)
    assert linkage.stops_entered_twice(stops_frame(spark, [])).isEmpty()


def test_candidates_are_all_pairs_of_a_moment_or_vehicle(spark):
    pick, stops = random.Random(4), []
    for i in range(400):
        stops.append({
            "stop_id": i - 200, "stop_date": pick.choice([dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]), "stop_time": pick.choice([0, 899, 900, 901, 1800, None]),
            "country_name": pick.choice(["A", "B", None]), "vehicle_number": pick.choice(["KT-1", "KT-2", "TEMP-0000", None]), "driver_age": pick.choice([20, 21, None]),
        })
    expected = set()
    for i, a in enumerate(stops):
        for b in stops[i + 1 :]:
            if any(a[k] is None or b[k] is None for k in ("stop_date", "stop_time", "country_name")) or (a["stop_date"], a["country_name"]) != (b["stop_date"], b["country_name"]):
                continue
            plate, apart = a["vehicle_number"], abs(a["stop_time"] - b["stop_time"])
            if apart == 0:
                expected.add((a["stop_id"], b["stop_id"], "moment"))
            if apart <= 900 and plate and plate == b["vehicle_number"] and (plate != "TEMP-0000" or a["driver_age"] == b["driver_age"]):
                expected.add((a["stop_id"], b["stop_id"], "vehicle"))
    found = linkage.candidates(stops_frame(spark, stops)).collect()
    assert len(found) == len(expected) and {(r.stop_id_a, r.stop_id_b, r.way) for r in found} == expected


def test_candidates_shuffle_entries_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = linkage.candidates(stops_frame(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The plan shows a reused exchange with the one that it reads again.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("ReusedExchange") == 1


def test_reasons_of_any_order_and_spacing(spark):
    texts = ["a,b,c"] * 5 + ["c, b ,a,,a"] * 5 + ["a"] * 10 + ["d,b"] + ["A,b"] * 179 + [",", "", None]
    found = reasons.search_reasons_together(stops_frame(spark, [{"search_type": t} for t in texts]), new_run_folder(spark, "t")).collect()
    assert {(r.reasons, r.stops) for r in found} == {("a,b", 10), ("a,c", 10), ("b,c", 10), ("a,b,c", 10), ("A,b", 179)}
    by_name = {r.reasons: r for r in found}
    assert by_name["a,b"].share_percentage == 5.0 and math.isclose(by_name["a,b"].lift, 0.05 / (20 / 200 * 190 / 200))
    empty = reasons.search_reasons_together(stops_frame(spark, []).withColumn("search_type", F.lit(None).cast("string")), new_run_folder(spark, "t"))
    assert empty.isEmpty()
