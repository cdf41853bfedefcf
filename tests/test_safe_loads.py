"""Loads and streams that must neither lose nor double rows; all rows are made up for the tests."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from stopledger.functions import strip_spaces
from stopledger.operators.reports import avg_duration_by_violation
from stopledger.plans import ledger_jobs, load_jobs
from stopledger.schema import LEDGER_COLUMNS
from stopledger.session import new_run_folder
from stopledger.sources import loads, sheets, workbooks
from stopledger.sources.tables import read_table
from stopledger.streaming import queries


def tables_of(spark, tiny):
    return read_table(spark, tiny, "sheet_rows"), read_table(spark, tiny, "sheet_files")


def test_a_storage_error_is_no_first_run(spark, tiny, monkeypatch):
    lines, files = tables_of(spark, tiny)
    load = loads.IncrementalLoad(spark, new_run_folder(spark, "t"))
    load.run(lines, files, "001")
    whole = load.content().count()
    assert whole == sheets.type_sheet_rows(lines).count()  # a numeric batch id stays text

    def broken(*_):
        raise OSError("storage hiccup")

    with monkeypatch.context() as m:
        m.setattr(loads, "path_exists", broken)
        with pytest.raises(OSError):
            load.run(lines, files, "002")
    load.run(lines, files, "003")
    assert load.content().count() == whole


def test_a_workbook_listed_before_its_lines_is_loaded_later(spark, tiny):
    lines, files = tables_of(spark, tiny)
    late = lines.select(F.max("file_id")).first()[0]
    load = loads.IncrementalLoad(spark, new_run_folder(spark, "t"))
    load.run(lines.where(F.col("file_id") != late), files, "1")
    load.run(lines, files, "2")
    assert load.content().count() == sheets.type_sheet_rows(lines).count()


def test_a_named_ledger_grows_with_every_load(spark, tiny):
    folder = new_run_folder(spark, "t")
    for run in ("a", "b"):
        rows = load_jobs.load_sheets_to_ledger(spark, tiny, f"{folder}/{run}", "lasting_ledger_test").count()
    assert spark.table("lasting_ledger_test").count() == 2 * rows


def test_typing_takes_long_numbers_and_exponents(spark):
    cells = spark.createDataFrame([("2000000000", "00045416", "4.1666666666666664E-2"), ("0000000034", "99999999999999", "1.5"), ("99999999999", "x", "0.5")], "n string, d string, t string")
    rows = cells.select(sheets.parse_whole_number(F.col("n")), sheets.parse_date(F.col("d")), sheets.parse_time(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(2000000000, dt.date(2024, 5, 4), 3600), (34, None, None), (None, None, 43200)]


def test_a_broken_workbook_is_reported_and_stops_nothing(spark):
    content = io.BytesIO()
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{name}</t></is></c>' for i, name in enumerate(LEDGER_COLUMNS))
    at = chr(65 + LEDGER_COLUMNS.index("stop_time"))
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="s" r:id="r1"/></sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rel.replace("officeDocument", "package")}"><Relationship Id="r1" Target="s.xml"/></Relationships>')
        archive.writestr("xl/s.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">{cells}</row><row r="3"><c r="{at}3"><v>4.1666666666666664E-2</v></c></row></sheetData></worksheet>')
    files = spark.createDataFrame([(1, content.getvalue()), (2, content.getvalue()[:300])], "workbook_id long, content binary")
    rows = {r["workbook_id"]: (r["row_number"], r["stop_time"]) for r in workbooks.decode_lines(files, "workbook_id").collect()}
    assert rows == {1: (3, "0.041666666666666664"), 2: (None, None)}


def test_large_durations_missing_columns_and_spaces(spark, tiny):
    stops = spark.createDataFrame([("a", "16"), ("a", "99999999999999999999"), ("b", "1-2"), ("b", "2")], "violation string, stop_duration string")
    assert {r[0]: r[1] for r in avg_duration_by_violation(stops).collect()} == {"a": 5e19, "b": 1.5}
    folder = new_run_folder(spark, "t")
    read_table(spark, tiny, "stop_log").drop("violation").write.parquet(f"{folder}/stop_log.parquet")
    assert tuple(ledger_jobs.check_ledger(spark, folder).first())[1:] == (False, True, False)
    texts = spark.createDataFrame([("\t\xa0Speeding　\n",), ("\t",)], "t string")
    assert [r[0] for r in texts.select(strip_spaces(F.col("t"))).collect()] == ["Speeding", ""]
