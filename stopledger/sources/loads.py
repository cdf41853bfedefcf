"""Loading uploaded workbooks into the ledger: the full load and the restartable one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.operators.cleaning import impute_mode
from stopledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from stopledger.session import path_exists
from stopledger.sources.ledger_store import append_to_table, create_ledger, write_snapshot
from stopledger.sources.sheets import type_sheet_rows

LOG_SCHEMA = "file_id bigint, load_batch string"

# Rows of the restartable load: origin, workbook name, then the sixteen ledger columns.
INCREMENTAL_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("loaded_file_name", T.StringType()),
    ]
    + LEDGER_SCHEMA.fields
)


def load_sheets_to_ledger(
    spark: SparkSession, lines: DataFrame, ledger_table: str, ledger_location: str, staging: str
) -> DataFrame:
    """Type all lines, fill gaps with the column modes of these lines, append to the ledger.

    The filled rows are written once to ``staging`` with their origin (``file_id``,
    ``row_number``); the ledger receives the sixteen ledger columns of that written copy, so
    what was appended and what is returned are the same rows.  Nothing is deduplicated, and
    running the load again appends the lines again.
    """
    return append_filled(spark, type_sheet_rows(lines), ledger_table, ledger_location, staging)


def append_filled(spark: SparkSession, typed: DataFrame, ledger_table: str, ledger_location: str, staging: str) -> DataFrame:
    """Fill the gaps of typed rows with their column modes and append them to the ledger; returns the rows."""
    filled = impute_mode(typed, LEDGER_COLUMNS)
    staged = write_snapshot(filled, staging)
    create_ledger(spark, ledger_table, ledger_location)
    append_to_table(spark, staged, ledger_table)
    return staged


class IncrementalLoad:
    """Restartable workbook loads into a target folder with a commit log of finished files.

    Layout under ``root``:

    * ``rows/load_batch=<id>/`` — the typed lines of one run, written in one job;
    * ``files/`` — the commit log, one row ``(file_id, load_batch)`` per finished file,
      appended only after that run's rows are committed.

    A run loads only files that the log does not list, writes them under a new batch id and
    then logs them.  Rows of a run that stopped before logging are never visible, because the
    target is read through the log, and their files are loaded again by the next run under a
    new batch.  Every file therefore appears exactly once, and a rerun is a no-op once every
    file is logged.  Modes are not filled, since they would depend on how runs were split.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/rows"
        self.log_path = f"{self.root}/files"

    def finished_files(self) -> DataFrame:
        """The commit log; empty only if it does not exist, so a storage error never looks like a first run."""
        if path_exists(self.spark, self.log_path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def pending(self, files: DataFrame) -> DataFrame:
        """Workbooks not yet logged as finished."""
        return files.join(self.finished_files().select("file_id"), "file_id", "left_anti")

    def write_rows(self, lines: DataFrame, files: DataFrame, batch: str) -> DataFrame:
        """Type the pending files' lines and write them as batch ``batch``; return the files written.

        These are the pending files that have lines, listed before their rows are written.  One with
        only blank lines is among them; one that is listed before its lines arrive stays pending.
        """
        todo = self.pending(files).select("file_id", F.col("file_name").alias("loaded_file_name"))
        arrived = write_snapshot(todo.join(lines.select("file_id"), "file_id", "left_semi"), f"{self.root}/arrived/load_batch={batch}")
        rows = type_sheet_rows(lines).join(arrived, "file_id")
        location = f"{self.rows_path}/load_batch={batch}"
        rows.select("file_id", "row_number", "loaded_file_name", *LEDGER_COLUMNS).write.mode("errorifexists").parquet(location)
        return arrived.select("file_id")

    def commit(self, written_files: DataFrame, batch: str) -> None:
        """Log the files of batch ``batch`` as finished."""
        written_files.select("file_id", F.lit(batch).alias("load_batch")).write.mode("append").parquet(self.log_path)

    def run(self, lines: DataFrame, files: DataFrame, batch: str) -> bool:
        """One complete run: write the pending files' rows, then log them.

        Returns False, writing nothing, when every workbook is already logged.
        """
        if self.pending(files).isEmpty():
            return False
        written = self.write_rows(lines, files, batch)
        self.commit(written, batch)
        return True

    def content(self) -> DataFrame:
        """The target as readers see it: of every logged workbook, the rows of one batch.

        Runs that overlap may each load and log a workbook; only the first of its batches counts.
        """
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], INCREMENTAL_SCHEMA)
        # Batch ids are text, also those that look like numbers.
        schema = T.StructType([*INCREMENTAL_SCHEMA.fields, T.StructField("load_batch", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(self.rows_path)
        shown = self.finished_files().groupBy("file_id").agg(F.min("load_batch").alias("load_batch"))
        visible = rows.join(shown, ["file_id", "load_batch"], "left_semi")
        return visible.select("file_id", "row_number", "loaded_file_name", *LEDGER_COLUMNS)
