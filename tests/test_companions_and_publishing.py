"""Vehicles that travel together and the public copy of the ledger; all stops are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stopledger.operators import publishing
from stopledger.plans import ledger_jobs
from stopledger.session import new_run_folder
from tests.builders import stops_frame


def seen(plate, day, seconds, county="Northfield", **more):
    return {"vehicle_number": plate, "stop_date": dt.date(2024, 1, day), "stop_time": seconds, "country_name": county, **more}


def every_meeting(rows, within=1800):
    """The rule written out: all pairs of stops compared."""
    met = {}
    for a in rows:
        for b in rows:
            start, end = (r["stop_date"].toordinal() * 86400 + r["stop_time"] for r in (a, b))
            if a["vehicle_number"] != b["vehicle_number"] and a["country_name"] == b["country_name"] and 0 <= end - start <= within:
                met.setdefault(tuple(sorted((a["vehicle_number"], b["vehicle_number"]))), []).append((a["stop_date"], a["country_name"]))
    found = [(*pair, len({m[0] for m in own}), len({m[1] for m in own}), min(own)[0], max(own)[0]) for pair, own in met.items()]
    return sorted(row for row in found if row[2] >= 2)


def driver(n, gender, age, race="White", county="Northfield", year=2024):
    row = {"country_name": county, "stop_date": dt.date(year, 5, 1), "driver_gender": gender, "driver_age": age, "driver_race": race}
    return [row] * n


def test_small_groups_merge_or_go(spark):
    rows = driver(5, "Male", 34) + driver(3, "Female", 28) + driver(1, None, 15, None) + driver(1, "Male", 100)
    rows += driver(4, "Male", 34, year=2023)
    coarse = publishing.coarse_stops(stops_frame(spark, rows))
    small = publishing.small_groups(coarse, 5)
    shown = publishing.public_stops(coarse, small).groupBy(*publishing.GROUP).count().collect()
    assert sorted(tuple(r) for r in shown if r["driver_gender"]) == [("Northfield", 2024, "Male", 30, "White", 5)]
    assert [tuple(r) for r in shown if not r["driver_gender"]] == [("Northfield", 2024, None, None, None, 5)]
    assert tuple(publishing.publishing_report(small).first()) == (4, 4)


def test_nobody_can_be_singled_out(spark, sf001):
    for k in (5, 40):
        run = new_run_folder(spark, "t")
        public = ledger_jobs.publish_stop_data(spark, sf001, k=k, target=f"{run}/public", run_folder=f"{run}/private")
        assert public.groupBy(*publishing.GROUP).count().agg(F.min("count")).first()[0] >= k
        stops, hidden = spark.read.parquet(f"{run}/private/stops").count(), spark.read.parquet(f"{run}/private/report").first()
        assert public.count() == stops - hidden["left_out"]
