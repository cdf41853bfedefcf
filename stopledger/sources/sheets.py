"""Typing raw workbook lines into ledger rows.

Uploaded workbooks arrive as lines of text cells (``sheet_rows``), one per sheet row below
the header.  Typing is a single projection of built-in expressions per line, so it runs
inside whole-stage code generation and scales with the number of lines; nothing about one
workbook has to meet in one task.

Typing rules:

* blank lines (every cell missing) and repeated header lines (every present cell equal to
  its column name) are dropped; copied lines stay;
* text cells pass through unchanged;
* ``stop_date``: ``YYYY-MM-DD`` optionally followed by `` 00:00:00``, ``MM/DD/YYYY``, or a
  whole number of days after 1899-12-30 (a spreadsheet serial day);
* ``stop_time``: ``HH:MM`` or ``HH:MM:SS`` on a 24-hour clock, or a fraction of a day
  ``0 <= f < 1``, also written like ``4.1E-2``, rounded half up to whole seconds, 86400 wrapping to 0;
* ages: a whole number that fits the column, optionally written with ``.0``;
* flags: ``true``/``1`` and ``false``/``0`` in any case; anything else is missing;
* surrounding spaces are ignored in typed cells; anything that does not parse, or names an
  impossible date or time, becomes null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

TYPED_COLUMNS = [
    "stop_date",
    "stop_time",
    "driver_age_raw",
    "driver_age",
    "search_conducted",
    "is_arrested",
    "drugs_related_stop",
]

# Last day a spreadsheet serial number may name (9999-12-31).
MAX_SERIAL_DAY = 2958465


def parse_date(cell: Column) -> Column:
    """A date cell in one of the accepted spellings, or null."""
    text = F.trim(cell)
    iso = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( 00:00:00)?$", 1)
    us = F.regexp_extract(text, r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$", 1)
    serial = F.regexp_extract(text, r"^([0-9]+)$", 1)
    serial_day = F.when(serial != "", serial).try_cast("decimal(38,0)")
    return (
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .when(us != "", F.try_to_date(us, "M/d/yyyy"))
        .when(serial_day <= MAX_SERIAL_DAY, F.date_add(F.lit("1899-12-30").cast("date"), serial_day.cast("int")))
    )


def parse_time(cell: Column) -> Column:
    """Seconds since midnight from ``HH:MM[:SS]`` or a fraction of a day, or null."""
    text = F.trim(cell)
    clock = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
    hours = F.regexp_extract(text, clock, 1)
    minutes = F.regexp_extract(text, clock, 2)
    seconds = F.regexp_extract(text, clock, 3)
    h = hours.cast("int")
    m = minutes.cast("int")
    s = F.when(seconds == "", F.lit(0)).otherwise(seconds.cast("int"))
    from_clock = F.when(
        (hours != "") & (h <= 23) & (m <= 59) & (s <= 59), h * 3600 + m * 60 + s
    )
    number = F.regexp_extract(text, r"^((?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)$", 1)
    fraction = F.when(number != "", number).try_cast("decimal(38,18)")
    from_fraction = F.when(fraction < 1, F.pmod(F.round(fraction * F.lit(86400), 0).cast("int"), F.lit(86400)))
    return F.coalesce(from_clock, from_fraction).cast("int")


def parse_whole_number(cell: Column) -> Column:
    """A whole number, optionally written with a trailing ``.0``, or null."""
    digits = F.regexp_extract(F.trim(cell), r"^([+-]?[0-9]+)(?:[.]0)?$", 1)
    return F.when(digits != "", digits).try_cast("int")


def parse_flag(cell: Column) -> Column:
    """true for ``true``/``1``, false for ``false``/``0`` (any case), else null."""
    text = F.lower(F.trim(cell))
    return F.when(text.isin("true", "1"), F.lit(True)).when(text.isin("false", "0"), F.lit(False))


def _typed_cell(name: str) -> Column:
    cell = F.col(name)
    if name == "stop_date":
        return parse_date(cell)
    if name == "stop_time":
        return parse_time(cell)
    if name in ("driver_age_raw", "driver_age"):
        return parse_whole_number(cell)
    if name in ("search_conducted", "is_arrested", "drugs_related_stop"):
        return parse_flag(cell)
    return cell


def line_kind(lines: DataFrame) -> Column:
    """'blank' when every cell is missing, 'header' when every present cell names its column."""
    all_missing = F.lit(True)
    all_header = F.lit(True)
    for name in LEDGER_COLUMNS:
        all_missing = all_missing & F.col(name).isNull()
        all_header = all_header & (F.col(name).isNull() | (F.col(name) == F.lit(name)))
    return F.when(all_missing, F.lit("blank")).when(all_header, F.lit("header")).otherwise(F.lit("data"))


ORIGIN = ["file_id", "row_number"]


def type_sheet_rows(lines: DataFrame, origin: list[str] | None = None) -> DataFrame:
    """Typed ledger rows with their origin (by default ``file_id``, ``row_number``); one per data line."""
    kept = lines.where(line_kind(lines) == "data")
    typed = [_typed_cell(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    return kept.select(*(origin or ORIGIN), *typed)


def quarantine_sheet_cells(lines: DataFrame) -> DataFrame:
    """Every present, non-space raw cell of a typed column that fails typing, with its origin.

    Blank and header lines are skipped; a copied line is listed under each of its rows.
    """
    kept = lines.where(line_kind(lines) == "data")
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            (F.col(name).isNotNull() & (F.trim(F.col(name)) != "") & _typed_cell(name).isNull()).alias("bad"),
        )
        for name in TYPED_COLUMNS
    ]
    return (
        kept.select("file_id", "row_number", F.explode(F.array(*cells)).alias("cell"))
        .where(F.col("cell.bad"))
        .select("file_id", "row_number", "cell.column_name", "cell.raw_value")
    )


def reconcile_sheet_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each workbook's declared line count against the lines received, by kind of line."""
    kind = line_kind(lines)
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_found"),
        F.count_if(kind == "data").alias("data_lines"),
        F.count_if(kind == "blank").alias("blank_lines"),
        F.count_if(kind == "header").alias("header_lines"),
    )
    zero = F.lit(0).cast("bigint")
    joined = files.select("file_id", "file_name", "declared_rows").join(per_file, "file_id", "left")
    found = F.coalesce("lines_found", zero)
    return joined.select(
        "file_id",
        "file_name",
        "declared_rows",
        found.alias("lines_found"),
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
        F.coalesce("header_lines", zero).alias("header_lines"),
        F.when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") == found, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
        .alias("status"),
    )


def upload_summary_by_post(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per check post: workbooks uploaded, lines declared and received, and workbooks that disagree.

    Built on ``reconcile_sheet_files``, so a post's numbers are sums over its workbooks.
    """
    per_file = reconcile_sheet_files(files, lines).join(files.select("file_id", "post_code"), "file_id")
    return (
        per_file.groupBy("post_code")
        .agg(
            F.count(F.lit(1)).alias("workbooks"),
            F.sum("declared_rows").alias("declared_lines"),
            F.sum("lines_found").alias("lines_found"),
            F.sum("data_lines").alias("data_lines"),
            F.count_if(F.col("status") == "mismatch").alias("mismatched_workbooks"),
            F.count_if(F.col("status") == "unknown").alias("undeclared_workbooks"),
        )
        .orderBy("post_code")
    )


def waiting_workbooks(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Workbooks without a finished load attempt; attempts that stopped midway do not count."""
    return files.join(attempts.where(F.col("finished_at").isNotNull()).select("file_id"), "file_id", "left_anti")


def upload_backlog(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per check post: workbooks without a finished load attempt, and the lines they declare."""
    return (
        waiting_workbooks(files, attempts)
        .groupBy("post_code")
        .agg(
            F.count(F.lit(1)).alias("waiting_workbooks"),
            F.coalesce(F.sum("declared_rows"), F.lit(0)).cast("bigint").alias("declared_lines"),
        )
        .orderBy("post_code")
    )
