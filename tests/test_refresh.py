"""The dashboard refresh publishes all results together, or none."""

import tempfile

import pytest

from stopledger.operators import reports
from stopledger.plans import refresh_jobs


def test_refresh_publishes_every_result(spark, sf001):
    run = tempfile.mkdtemp(prefix="stopledger-refresh-")
    counts = dict(refresh_jobs.refresh_report_tables(spark, sf001, folder=run, table_prefix="dash_ok").collect())
    assert len(counts) == 21
    for name, rows in counts.items():
        assert spark.table(f"dash_ok_{name}").count() == rows


def test_failed_result_publishes_nothing(spark, sf001, monkeypatch):
    def broken(stops, **parameters):
        return stops.selectExpr("raise_error('made-up failure for the test') AS x")

    monkeypatch.setitem(reports.REPORTS, "stops_by_hour", broken)
    run = tempfile.mkdtemp(prefix="stopledger-refresh-")
    with pytest.raises(Exception):
        refresh_jobs.refresh_report_tables(spark, sf001, folder=run, table_prefix="dash_broken")
    assert not spark.catalog.tableExists("dash_broken_core_metrics")
    assert not spark.catalog.tableExists("dash_broken_top_drug_vehicles")


def test_interrupted_switch_keeps_every_old_result(spark, tiny, sf001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="stopledger-refresh-")

    def totals():
        return spark.table("dash_cut_core_metrics").first()[0], spark.table("dash_cut_stops_by_hour").groupBy().sum("total_stops").first()[0]

    refresh_jobs.refresh_report_tables(spark, tiny, folder=folder, table_prefix="dash_cut")
    old = totals()

    def cut(*_):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as patched:
        patched.setattr(refresh_jobs, "_point_to", cut)
        with pytest.raises(OSError):
            refresh_jobs.refresh_report_tables(spark, sf001, folder=folder, table_prefix="dash_cut")
    assert totals() == old
    refresh_jobs.refresh_report_tables(spark, sf001, folder=folder, table_prefix="dash_cut")
    new = totals()
    assert new[0] > old[0] and new[1] > old[1]
