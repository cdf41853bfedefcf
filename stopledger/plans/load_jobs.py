"""Jobs that type, check, load and rewrite ledger data."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators.forms import form_stops
from stopledger.schema import STOP_LOG_COLUMNS
from stopledger.session import new_run_folder, shared_folder
from stopledger.sources import ledger_store, loads, sheets, workbooks
from stopledger.sources.ledger_store import write_snapshot
from stopledger.sources.tables import read_stops, read_table, table_path


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


#: The lasting ledger table that loads append to, and create if it is absent.
LEDGER_TABLE = "stop_ledger"


def _location(spark: SparkSession, ledger_table: str) -> str:
    """Where a ledger table keeps its files: the same place in every session."""
    return f"{shared_folder(spark)}/stopledger/ledgers/{ledger_table}"


def type_sheet_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw workbook lines typed into ledger rows, with their origin."""
    return sheets.type_sheet_rows(read_table(spark, tables, "sheet_rows"))


def quarantine_sheet_cells(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write every raw cell that fails typing to its own table and return it."""
    target = target or new_run_folder(spark, "quarantine_sheet_cells")
    return write_snapshot(sheets.quarantine_sheet_cells(read_table(spark, tables, "sheet_rows")), target)


def reconcile_sheet_files(spark: SparkSession, tables: str) -> DataFrame:
    """Each workbook's declared line count against the lines received."""
    return sheets.reconcile_sheet_files(read_table(spark, tables, "sheet_files"), read_table(spark, tables, "sheet_rows"))


def load_sheets_to_ledger(
    spark: SparkSession, tables: str, run_folder: str | None = None, ledger_table: str = LEDGER_TABLE
) -> DataFrame:
    """Type all sheet lines, fill gaps with column modes and append them to a ledger table.

    ``ledger_table`` names the lasting ledger, which is created if absent.
    """
    run_folder = run_folder or new_run_folder(spark, "load_sheets_to_ledger")
    return loads.load_sheets_to_ledger(
        spark,
        read_table(spark, tables, "sheet_rows"),
        ledger_table=ledger_table,
        ledger_location=_location(spark, ledger_table),
        staging=f"{run_folder}/appended",
    )


def incremental_sheet_load(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load every workbook not loaded before into the target under ``root``; return its content."""
    root = root or new_run_folder(spark, "incremental_sheet_load")
    load = loads.IncrementalLoad(spark, root)
    # Files first: a workbook that arrives between the two listings is then left for the next run.
    files = read_table(spark, tables, "sheet_files")
    load.run(read_table(spark, tables, "sheet_rows"), files, f"run-{uuid.uuid4().hex}")
    return load.content()


def ingest_workbooks(
    spark: SparkSession, tables: str, run_folder: str | None = None, ledger_table: str = LEDGER_TABLE
) -> DataFrame:
    """Decode raw .xlsx workbooks and append their lines to a ledger table, gaps filled with column modes.

    Unreadable workbooks are skipped and listed in ``<run_folder>/unreadable``.
    """
    run_folder = run_folder or new_run_folder(spark, "ingest_workbooks")
    files = spark.read.parquet(table_path(tables, "workbooks"))
    lines = write_snapshot(workbooks.decode_lines(files, "workbook_id"), f"{run_folder}/lines")
    lines.where("row_number is null").select("workbook_id").write.parquet(f"{run_folder}/unreadable")
    typed = sheets.type_sheet_rows(lines.where("row_number is not null"), origin=["workbook_id", "row_number"])
    return loads.append_filled(spark, typed, ledger_table, _location(spark, ledger_table), f"{run_folder}/appended")


def upload_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Per check post, workbooks uploaded but not yet loaded and the lines they declare."""
    return sheets.upload_backlog(read_table(spark, tables, "sheet_files"), spark.read.parquet(table_path(tables, "load_log")))


def append_stops(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Append the ledger's rows, as a batch of sixteen columns, to an empty target; return the target."""
    target = target or new_run_folder(spark, "append_stops")
    ledger_store.append_stops(read_stops(spark, tables), target)
    return spark.read.parquet(target)


def retype_ledger(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Rewrite the ledger with stop_duration and vehicle_number as text, swapping in the new copy."""
    run_folder = run_folder or new_run_folder(spark, "retype_ledger")
    source = spark.read.parquet(table_path(tables, "stop_log"))
    out = ledger_store.retype_ledger(spark, source, f"{run_folder}/v1", _table_name("ledger"))
    return out.select(*STOP_LOG_COLUMNS)


def upload_summary_by_post(spark: SparkSession, tables: str) -> DataFrame:
    """Per check post, workbooks uploaded and how their declared lines compare with those received."""
    return sheets.upload_summary_by_post(read_table(spark, tables, "sheet_files"), read_table(spark, tables, "sheet_rows"))


def log_form_stops(
    spark: SparkSession, tables: str, run_folder: str | None = None, ledger_table: str = LEDGER_TABLE
) -> DataFrame:
    """Append valid entry forms, resends left out, to a ledger table; return the rows with their form's id."""
    run_folder = run_folder or new_run_folder(spark, "log_form_stops")
    logged = write_snapshot(form_stops(read_table(spark, tables, "predict_requests")), f"{run_folder}/logged")
    ledger_store.create_ledger(spark, ledger_table, _location(spark, ledger_table))
    ledger_store.append_to_table(spark, logged, ledger_table)
    return logged
