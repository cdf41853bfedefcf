"""The night's load: every waiting workbook into the ledger, once, however often a run stops midway.

Layout under ``root``, each with one folder ``load_batch=<id>`` per run unless said otherwise:

* ``waiting/``: the workbooks that the run set out to load;
* ``lines/``: their raw lines, read once, so that every later step sees the same ones;
* ``bad_cells/``: cells that could not be typed;
* ``rows/``: the ledger rows, gaps filled;
* ``files/``: one common log of the workbooks that are in, written after their rows.

The ledger is the stop log plus the logged workbooks' rows, so a night costs as much as its own
workbooks and the stop log is never rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.operators.cleaning import impute_mode
from stopledger.operators.joins import broadcast_if_small
from stopledger.schema import LEDGER_COLUMNS
from stopledger.sources.ledger_store import write_snapshot
from stopledger.sources.loads import IncrementalLoad
from stopledger.sources.sheets import quarantine_sheet_cells, type_sheet_rows

#: Workbooks up to this number travel to every task that picks their lines.
MOST_WORKBOOKS = 1_000_000


class NightlyLoad(IncrementalLoad):
    """A restartable load that fills gaps with the modes of the night's lines and reports on each workbook."""

    def load(self, lines: DataFrame, files: DataFrame, batch: str) -> DataFrame:
        """Load the workbooks in ``files`` that are not in yet; one row for each with what became of its lines.

        A workbook without any lines is reported, but waits on: its lines may still arrive.
        """
        def part(name: str) -> str:
            return f"{self.root}/{name}/load_batch={batch}"

        waiting = write_snapshot(self.pending(files).select("file_id", "file_name", "post_code", "declared_rows"), part("waiting"))
        chosen = broadcast_if_small(waiting.select("file_id", F.col("file_name").alias("loaded_file_name")), MOST_WORKBOOKS)
        received = write_snapshot(lines.join(chosen, "file_id"), part("lines"))
        bad = write_snapshot(quarantine_sheet_cells(received), part("bad_cells"))
        typed = type_sheet_rows(received, origin=["file_id", "row_number", "loaded_file_name"])
        rows = write_snapshot(impute_mode(typed, LEDGER_COLUMNS), part("rows"))
        self.commit(received.select("file_id").distinct(), batch)

        report = waiting.select("file_id", "post_code", "declared_rows")
        for found, name in ((received, "lines_received"), (rows, "lines_loaded"), (bad, "bad_cells")):
            report = report.join(found.groupBy("file_id").agg(F.count(F.lit(1)).alias(name)), "file_id", "left")
        report = report.fillna(0, ["lines_received", "lines_loaded", "bad_cells"])
        missing = F.col("declared_rows").cast("bigint") - F.col("lines_received")
        return report.select("file_id", "post_code", "lines_received", "lines_loaded", "bad_cells", missing.alias("lines_missing"))

    def publish_ledger(self, stop_log: str, view: str) -> DataFrame:
        """Make ``view`` the ledger: the stop log at that path and the rows of every logged workbook."""
        columns = ", ".join(LEDGER_COLUMNS)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{stop_log}` UNION ALL "
            f"SELECT {columns} FROM parquet.`{self.rows_path}` LEFT SEMI JOIN "
            f"(SELECT file_id, min(load_batch) AS load_batch FROM parquet.`{self.log_path}` GROUP BY file_id) "
            "USING (file_id, load_batch)"
        )
        return self.spark.table(view)
