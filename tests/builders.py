"""Small made-up ledgers and requests for edge-case tests."""

import datetime as dt

from stopledger.schema import REQUEST_SCHEMA, SHEET_ROWS_SCHEMA, STOP_LOG_SCHEMA

BASE_LOAD = dt.datetime(2024, 1, 1, 0, 0, 0)


def stops_frame(spark, rows):
    """A stop_log frame from partial dicts; absent columns are null, ids and load times filled."""
    out = []
    for i, row in enumerate(rows):
        full = {f.name: None for f in STOP_LOG_SCHEMA.fields}
        full["stop_id"] = i + 1
        full["loaded_at"] = BASE_LOAD + dt.timedelta(seconds=i)
        full.update(row)
        out.append(tuple(full[f.name] for f in STOP_LOG_SCHEMA.fields))
    return spark.createDataFrame(out, STOP_LOG_SCHEMA)


def requests_frame(spark, rows):
    """A prediction-request frame from partial dicts with a complete, valid default form."""
    defaults = {
        "submitted_at": BASE_LOAD,
        "stop_date": dt.date(2024, 3, 5),
        "stop_time": 420,
        "country_name": "Northfield",
        "driver_gender": "Male",
        "driver_age": 30,
        "driver_race": "White",
        "search_conducted": "0",
        "search_type": "",
        "drugs_related_stop": "0",
        "stop_duration": "0-15 Minutes",
        "vehicle_number": "AB-12-CD-3456",
    }
    out = []
    for i, row in enumerate(rows):
        full = {"request_id": i + 1, **defaults, **row}
        out.append(tuple(full[f.name] for f in REQUEST_SCHEMA.fields))
    return spark.createDataFrame(out, REQUEST_SCHEMA)


def sheet_frame(spark, rows):
    """Raw sheet lines from partial dicts of text cells."""
    out = []
    for i, row in enumerate(rows):
        full = {f.name: None for f in SHEET_ROWS_SCHEMA.fields}
        full["file_id"] = 1
        full["row_number"] = i + 2
        full.update(row)
        out.append(tuple(full[f.name] for f in SHEET_ROWS_SCHEMA.fields))
    return spark.createDataFrame(out, SHEET_ROWS_SCHEMA)
