"""Workbooks written here by hand are decoded and typed like uploaded sheet lines."""

import datetime as dt
import os
import tempfile
import zipfile

from stopledger.schema import LEDGER_COLUMNS
from stopledger.sources.workbooks import decode_workbook, ingest_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def letter(i):
    return chr(ord("A") + i)


def write_workbook(path, rows, shared):
    """A minimal .xlsx: shared strings, inline strings, numbers, booleans and missing cells."""
    sheet_rows = []
    for r, cells in enumerate(rows, start=1):
        xml = []
        for c, cell in enumerate(cells):
            if cell is None:
                continue
            ref = f"{letter(c)}{r}"
            kind, value = cell
            if kind == "s":
                xml.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            elif kind == "inline":
                xml.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            elif kind == "b":
                xml.append(f'<c r="{ref}" t="b"><v>{value}</v></c>')
            else:
                xml.append(f'<c r="{ref}"><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(xml)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Stops" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def header():
    return [("s", c) for c in LEDGER_COLUMNS]


def line(**cells):
    return [cells.get(c) for c in LEDGER_COLUMNS]


def test_workbooks_are_decoded_and_typed(spark):
    folder = tempfile.mkdtemp(prefix="stopledger-workbooks-")
    shared = list(LEDGER_COLUMNS) + ["Speeding", "Male", "Greywick"]
    # Made-up stops: a serial date with a fractional time, an ISO date, a boolean cell,
    # an inline string, a sparse line and a line with every cell missing.
    first = [
        header(),
        line(stop_date=("n", "45416"), stop_time=("n", "0.58125"), violation=("s", "Speeding"),
             driver_gender=("s", "Male"), is_arrested=("b", "1"), driver_age=("n", "34")),
        line(stop_date=("inline", "2024-05-04"), country_name=("s", "Greywick"), search_conducted=("b", "0")),
        line(),
    ]
    second = [header(), line(stop_time=("inline", "13:57"), driver_age=("inline", "abc"))]
    write_workbook(os.path.join(folder, "a.xlsx"), first, shared)
    os.makedirs(os.path.join(folder, "post_1"))
    write_workbook(os.path.join(folder, "post_1", "b.xlsx"), second, shared)

    decoded = decode_workbook(open(os.path.join(folder, "a.xlsx"), "rb").read())
    assert [n for n, _ in decoded] == [2, 3, 4]

    rows = {(os.path.basename(r["path"]), r["row_number"]): r for r in ingest_workbooks(spark, folder).collect()}
    assert set(rows) == {("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2)}
    a2 = rows[("a.xlsx", 2)]
    assert (a2["stop_date"], a2["stop_time"], a2["is_arrested"], a2["driver_age"]) == (dt.date(2024, 5, 4), 50220, True, 34)
    assert (a2["violation"], a2["driver_gender"]) == ("Speeding", "Male")
    a3 = rows[("a.xlsx", 3)]
    assert (a3["stop_date"], a3["country_name"], a3["search_conducted"]) == (dt.date(2024, 5, 4), "Greywick", False)
    b2 = rows[("b.xlsx", 2)]
    assert (b2["stop_time"], b2["driver_age"]) == (50220, None)
