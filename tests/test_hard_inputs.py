"""Made-up inputs that once stopped a job or changed its numbers."""

import datetime as dt
import io
import zipfile
from fractions import Fraction

import pytest

from stopledger.operators.reports import avg_duration_by_violation
from stopledger.plans import ledger_jobs, load_jobs
from stopledger.schema import LEDGER_COLUMNS
from stopledger.session import new_run_folder
from stopledger.sources import loads, workbooks
from stopledger.sources.tables import read_table
from stopledger.streaming import queries
from tests.builders import sheet_frame, stops_frame
from tests.test_workbooks import NS, RNS, header, line, write_workbook

LABELS = {
    "tiny": ["0.0049999999"],
    "half": ["0.005"],
    "long": ["123456789012345678901234567890123"],
    "mixed": ["-0.0050000000000000000000000001", "0"],
    "sum": ["0.004999999999999999999999999999", "0.000000000000000000000000000001"],
    "below": ["-7.5 min", "-7.51"],
    "carried": ["999999999999999999.99", "0.01", "  +3.5 h"],
    "none": ["soon", "", ".5"],
}


def half_up(values):
    """Mean to two places, half away from zero, in exact fractions."""
    mean = sum(map(Fraction, values)) / len(values)
    cents = int(abs(mean) * 100 + Fraction(1, 2))
    return (cents if mean >= 0 else -cents) / 100


def test_every_digit_of_a_duration_label_counts(spark):
    stops = stops_frame(spark, [{"violation": v, "stop_duration": label} for v, labels in LABELS.items() for label in labels])
    found = {r[0]: r[1] for r in avg_duration_by_violation(stops).collect()}
    numbers = LABELS | {"below": ["-7.5", "-7.51"], "carried": ["999999999999999999.99", "0.01", "3.5"], "none": ["0"]}
    assert found == {v: half_up(values) for v, values in numbers.items()}


def packed(sheet, sheets='<sheet name="Stops" sheetId="1" r:id="rId1"/>'):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{sheets}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{sheet}</sheetData></worksheet>")
    return content.getvalue()


def inline(text):
    return f'<c t="inlineStr"><is>{text}</is></c>'


def test_odd_workbooks_do_not_stop_the_others(spark, tmp_path):
    write_workbook(tmp_path / "good.xlsx", [header(), line(driver_age=("n", "34"))], list(LEDGER_COLUMNS))
    write_workbook(tmp_path / "comma.xlsx", [header(), line(driver_age=("n", "1,5"), stop_time=("n", "1E999999999"), violation=("s", "age"))], [*LEDGER_COLUMNS, "age"])
    names = "".join(inline(f"<t>{c}</t>") for c in LEDGER_COLUMNS)
    hinted = inline("<r><t>Kita</t></r><r><t>mura</t></r><rPh><t>キタムラ</t></rPh>")
    contents = {
        1: (tmp_path / "good.xlsx").read_bytes(),
        2: (tmp_path / "comma.xlsx").read_bytes(),
        3: packed(f"<row>{names}</row><row><c><v>45416</v></c><c><v>0.5</v></c>{hinted}</row>"),
        4: packed("", sheets=""),
        5: packed('<row r="1"><c r="A1" t="s"><v>7</v></c></row>'),
        6: b"PK cut off",
        7: packed('<row r="1"><c r="7" t="b"><v>1</v></c></row>'),
    }
    folder = new_run_folder(spark, "t")
    spark.createDataFrame([(i, f"{i}.xlsx", bytearray(c)) for i, c in contents.items()], "workbook_id long, file_name string, content binary").write.parquet(
        f"{folder}/workbooks.parquet"
    )
    run = new_run_folder(spark, "t")
    rows = {r.workbook_id: r for r in load_jobs.ingest_workbooks(spark, folder, run, "odd_workbooks_test").collect()}
    assert set(rows) == {1, 2, 3} and rows[1].driver_age == 34 and rows[2].violation == "age"
    assert (rows[3].row_number, rows[3].stop_date, rows[3].stop_time, rows[3].country_name) == (2, dt.date(2024, 5, 4), 43200, "Kitamura")
    assert {r[0] for r in spark.read.parquet(f"{run}/unreadable").collect()} == {4, 5, 6, 7}


def test_numbers_that_are_none_stay_text():
    assert [workbooks.plain_number(t) for t in ("1,5", "NaN", "1E999999999", "16.0", "4.1E-2")] == ["1,5", "NaN", "1E999999999", "16", "0.041"]


@pytest.fixture
def uploads(spark, tiny):
    lines = sheet_frame(spark, [{"file_id": 1, "violation": "Speeding"}, {"file_id": 2}, {"file_id": 2}])
    one = read_table(spark, tiny, "sheet_files").limit(1).drop("file_id")
    return lines, spark.createDataFrame([(1,), (2,), (3,)], "file_id long").crossJoin(one)


def test_a_workbook_of_blank_lines_is_loaded_once(spark, uploads):
    lines, files = uploads
    load = loads.IncrementalLoad(spark, new_run_folder(spark, "t"))
    assert load.run(lines, files.where("file_id < 3"), "a")
    assert not load.run(lines, files.where("file_id < 3"), "b")
    assert load.content().count() == 1 and [r.file_id for r in load.pending(files).collect()] == [3]


def test_overlapping_loads_do_not_double_lines(spark, uploads):
    lines, files = uploads
    load = loads.IncrementalLoad(spark, new_run_folder(spark, "t"))
    first, second = load.write_rows(lines, files, "a"), load.write_rows(lines, files, "b")
    load.commit(second, "b")
    load.commit(first, "a")
    assert load.content().count() == 1


def test_loads_append_to_one_lasting_ledger(spark, tiny):
    before = spark.table(load_jobs.LEDGER_TABLE).count() if spark.catalog.tableExists(load_jobs.LEDGER_TABLE) else 0
    added = load_jobs.load_sheets_to_ledger(spark, tiny).count() + load_jobs.log_form_stops(spark, tiny).count()
    assert spark.table(load_jobs.LEDGER_TABLE).count() == before + added


def test_sql_names_errors_and_empty_results(spark, tiny):
    found = ledger_jobs.run_sql(spark, tiny, "SELECT COUNT(*) AS Total, MAX(Driver_Age) AS OLDEST FROM stop_log")
    assert found.columns == ["total", "oldest"] and found.first()[0] == read_table(spark, tiny, "stop_log").count()
    nothing = ledger_jobs.run_sql(spark, tiny, "SELECT stop_id AS Id FROM stop_log WHERE false")
    assert nothing.dtypes == [("id", "bigint")] and nothing.isEmpty()
    with pytest.raises(Exception, match="no_such_column"):
        ledger_jobs.run_sql(spark, tiny, "SELECT no_such_column FROM stop_log")
