"""Reading uploaded spreadsheet workbooks (.xlsx) as raw sheet lines.

A workbook is a zip archive of XML parts and cannot be split, so each file is decoded by one
task: Spark lists and distributes the files (``binaryFile``), and ``mapInPandas`` decodes
each one with the standard library and emits one row per sheet line below the header, every
cell as text.  The lines then go through the same typing as any uploaded sheet lines
(``sheets.type_sheet_rows``).

Cell values are kept as the sheet stores them: shared and inline strings as text, booleans
as ``TRUE``/``FALSE``, and numbers in plain digits, so a date cell arrives as a serial
day number and a time cell as a fraction of a day, both of which the typing rules accept.
"""

import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stopledger.schema import LEDGER_COLUMNS

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Sheets store numbers as doubles, which end here.
MOST_EXPONENT = 330

WORKBOOK_LINES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("row_number", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS]
)


def _column_index(reference: str | None, previous: int) -> int:
    """Column of a cell from its reference such as ``C7``, or the next one: the reference is optional."""
    if reference is None:
        return previous + 1
    letters = re.match(r"[A-Z]+", reference).group(0)
    index = 0
    for letter in letters:
        index = index * 26 + (ord(letter) - ord("A") + 1)
    return index - 1


def _text(element) -> str:
    """Text of a cell, its formatted runs joined; phonetic hints beside the runs are no part of it."""
    runs = element.findall(f"{MAIN}t") + element.findall(f"{MAIN}r/{MAIN}t")
    return "".join(t.text or "" for t in runs)


def _first_sheet_part(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    if first is None:
        raise ValueError("workbook has no sheet")
    rel_id = first.get(f"{REL}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def decode_workbook(content: bytes) -> list[tuple[int, dict[str, str | None]]]:
    """Lines of a workbook's first sheet below its header row, as (row number, cells by header)."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in archive.namelist():
        strings = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        shared = [_text(item) for item in strings.iter(f"{MAIN}si")]
    sheet = ElementTree.fromstring(archive.read(_first_sheet_part(archive)))
    rows = []
    number = 0
    for row in sheet.iter(f"{MAIN}row"):
        cells, column = {}, -1
        number = int(row.get("r", number + 1))
        for cell in row.iter(f"{MAIN}c"):
            column = _column_index(cell.get("r"), column)
            kind = cell.get("t", "n")
            value = cell.find(f"{MAIN}v")
            if kind == "inlineStr":
                text = _text(cell.find(f"{MAIN}is"))
            elif value is None or value.text is None:
                continue
            elif kind == "s":
                text = shared[int(value.text)]
            elif kind == "b":
                text = "TRUE" if value.text == "1" else "FALSE"
            elif kind == "n":
                text = plain_number(value.text)
            else:
                text = value.text
            if text == "":
                continue
            cells[column] = text
        rows.append((number, cells))
    if not rows:
        return []
    header_row, header_cells = rows[0]
    names = {i: str(name).strip().lower() for i, name in header_cells.items()}
    lines = []
    for number, cells in rows[1:]:
        by_name = {names[i]: v for i, v in cells.items() if i in names}
        lines.append((number, by_name))
    return lines


def plain_number(text: str) -> str:
    """A stored number in plain digits, so that 4.1E-2 and 0.041, or 16 and 16.0, are one text.

    What is no number, or one no sheet can hold, stays as it is; typing then finds a bad cell.
    """
    try:
        value = Decimal(text)
    except InvalidOperation:
        return text
    if not value.is_finite() or abs(value.adjusted()) > MOST_EXPONENT:
        return text
    return format(value.to_integral_value() if value == value.to_integral_value() else value.normalize(), "f")


def decode_lines(files: DataFrame, key: str) -> DataFrame:
    """Raw lines of every workbook in ``files`` (columns ``key`` and ``content``), one workbook at a time.

    A workbook that cannot be read gives one row with a null ``row_number``.
    """
    schema = T.StructType([files.schema[key], *WORKBOOK_LINES_SCHEMA.fields[1:]])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch[key], batch["content"]):
                try:
                    lines = decode_workbook(bytes(content))
                except Exception:  # whatever is wrong with one workbook, the others are loaded
                    lines = [(None, {})]
                rows = [(name, number, *[cells.get(c) for c in LEDGER_COLUMNS]) for number, cells in lines]
                yield pd.DataFrame(rows, columns=schema.fieldNames()).astype({"row_number": "Int32"})

    return files.select(key, "content").mapInPandas(decode, schema=schema)


def read_workbook_lines(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw lines of every readable workbook under ``folder`` (searched recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return decode_lines(files, "path").where("row_number is not null")


def ingest_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbook lines typed into ledger rows, with the workbook's path and sheet row number."""
    from stopledger.sources.sheets import type_sheet_rows

    return type_sheet_rows(read_workbook_lines(spark, folder, pattern), origin=["path", "row_number"])
