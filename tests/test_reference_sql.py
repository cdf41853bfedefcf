"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Runs on the regular tables and on the odd copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from stopledger.jobs import all_jobs
from stopledger.reference_sql import all_reference_sql

JOBS = all_jobs()
ORDERED = {"preview_stops"}


def job(name):
    return JOBS.get(name)


SQL = {name: sql for name, sql in sorted(all_reference_sql().items()) if job(name) is not None}


def test_every_reference_statement_has_a_job():
    assert set(all_reference_sql()) == set(SQL)


TIME_SENSITIVE = [
    "yearly_country_breakdown",
    "stops_by_year_month_hour",
    "vehicle_movement_trail",
    "repeat_vehicle_alerts",
    "stop_moment_labels",
    "narrate_predictions",
    "late_loads_by_county",
    "column_modes",
    "type_sheet_rows",
    "find_repeated_stops",
]
