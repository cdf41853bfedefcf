"""The nightly load, and recomputing every dashboard result from one ledger snapshot."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import metrics, reports
from stopledger.session import new_run_folder, shared_folder
from stopledger.sources.ledger_store import write_snapshot
from stopledger.sources.nightly import NightlyLoad
from stopledger.sources.sheets import waiting_workbooks
from stopledger.sources.tables import read_stops, read_table, table_path

# The dashboard's three figures next to the eighteen reports.
DASHBOARD_RESULTS = {
    "core_metrics": metrics.core_metrics,
    "violation_counts": metrics.violation_counts,
    "gender_counts": metrics.gender_counts,
}


def _point_to(spark: SparkSession, pointer: str, version: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT '{version}' AS version")


def refresh_report_tables(
    spark: SparkSession,
    tables: str,
    folder: str | None = None,
    table_prefix: str = "dashboard",
    parallelism: int = 8,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Write all eighteen reports and the three dashboard results, then publish them together.

    All results come from one ledger snapshot, as a DataFrame keeps the file list it was made with.  They
    are written side by side as a new version under ``<folder>/<name>``; keep one ``folder`` for a
    prefix.  The tables ``<table_prefix>_<name>`` read the version that the view
    ``<table_prefix>_version`` names, so replacing that one view switches all of them at once, and a
    run that fails before leaves the old results in place.  Earlier versions are kept; delete them
    when nobody reads them any more.  ``ledger`` is what to report on, by default the tables folder's
    stop log.  Returns one row per result with the number of rows written.
    """
    folder = folder or f"{shared_folder(spark)}/stopledger/{table_prefix}"
    version = f"v{uuid.uuid4().hex}"
    pointer = f"{table_prefix}_version"
    stops = ledger if ledger is not None else read_stops(spark, tables)
    results = {name: compute(stops) for name, compute in {**reports.REPORTS, **DASHBOARD_RESULTS}.items()}

    def write(item):
        name, df = item
        location = f"{folder}/{name}/version={version}"
        df.write.mode("errorifexists").parquet(location)
        return name, spark.read.parquet(location).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(write, results.items()))
    if not spark.catalog.tableExists(pointer):
        _point_to(spark, pointer, "none yet")
    for name, df in results.items():
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW {table_prefix}_{name} AS "
            f"SELECT {columns} FROM parquet.`{folder}/{name}` WHERE version = (SELECT version FROM {pointer})"
        )
    _point_to(spark, pointer, version)
    return spark.createDataFrame(written, "report_name string, rows_written bigint")


def nightly_load_run(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    ledger_view: str = "nightly_ledger",
    table_prefix: str = "dashboard",
    dashboard_folder: str | None = None,
) -> DataFrame:
    """Load every waiting workbook, refresh the dashboard over old and new stops, and report on each workbook.

    ``root`` keeps what was loaded (see ``sources.nightly``); give the same one every night.  A workbook is
    logged only after its rows are written, so a run that stops before leaves it waiting and its rows
    unseen; one that stops later has loaded it, and the next run's dashboard shows it.
    """
    night = NightlyLoad(spark, root or new_run_folder(spark, "nightly_load_run"))
    batch = f"run-{uuid.uuid4().hex}"
    # Files first: a workbook that arrives between the two listings is then left for the next run.
    waiting = waiting_workbooks(read_table(spark, tables, "sheet_files"), spark.read.parquet(table_path(tables, "load_log")))
    report = write_snapshot(night.load(read_table(spark, tables, "sheet_rows"), waiting, batch), f"{night.root}/report/load_batch={batch}")
    ledger = night.publish_ledger(table_path(tables, "stop_log"), ledger_view)
    refresh_report_tables(spark, tables, dashboard_folder, table_prefix, ledger=ledger)
    return report
