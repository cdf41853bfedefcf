"""Declared schemas of the ledger and its neighbouring tables.

Column order matters: the ledger is appended by position, so ``LEDGER_COLUMNS`` is the one
source of truth for it.
"""

from pyspark.sql import types as T

# The sixteen ledger columns, in storage order.
LEDGER_FIELDS = [
    T.StructField("stop_date", T.DateType()),
    T.StructField("stop_time", T.IntegerType()),  # seconds since midnight, 0-86399
    T.StructField("country_name", T.StringType()),
    T.StructField("driver_gender", T.StringType()),
    T.StructField("driver_age_raw", T.IntegerType()),
    T.StructField("driver_age", T.IntegerType()),
    T.StructField("driver_race", T.StringType()),
    T.StructField("violation_raw", T.StringType()),
    T.StructField("violation", T.StringType()),
    T.StructField("search_conducted", T.BooleanType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("stop_outcome", T.StringType()),
    T.StructField("is_arrested", T.BooleanType()),
    T.StructField("stop_duration", T.StringType()),
    T.StructField("drugs_related_stop", T.BooleanType()),
    T.StructField("vehicle_number", T.StringType()),
]
LEDGER_SCHEMA = T.StructType(LEDGER_FIELDS)
LEDGER_COLUMNS = [f.name for f in LEDGER_FIELDS]

# The stored ledger: entry number first, load time last.
STOP_LOG_SCHEMA = T.StructType(
    [T.StructField("stop_id", T.LongType())]
    + LEDGER_FIELDS
    + [T.StructField("loaded_at", T.TimestampType())]
)
STOP_LOG_COLUMNS = [f.name for f in STOP_LOG_SCHEMA.fields]

# Raw workbook lines: every cell is text.
SHEET_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_number", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS]
)

SHEET_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("post_code", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
        T.StructField("file_bytes", T.LongType()),
    ]
)

# A prediction request as typed into the entry form; flags arrive as "0", "1" or "".
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("stop_date", T.DateType()),
        T.StructField("stop_time", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("driver_gender", T.StringType()),
        T.StructField("driver_age", T.IntegerType()),
        T.StructField("driver_race", T.StringType()),
        T.StructField("search_conducted", T.StringType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("drugs_related_stop", T.StringType()),
        T.StructField("stop_duration", T.StringType()),
        T.StructField("vehicle_number", T.StringType()),
    ]
)

DURATION_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("low_minutes", T.IntegerType()),
        T.StructField("high_minutes", T.IntegerType()),
        T.StructField("display_order", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "stop_log": STOP_LOG_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "sheet_files": SHEET_FILES_SCHEMA,
    "predict_requests": REQUEST_SCHEMA,
    "duration_labels": DURATION_LABELS_SCHEMA,
}

# The five duration labels the entry form offers, shortest first.
DURATION_LABELS = ["0-15 Minutes", "16-30 Minutes", "31-60 Minutes", "1-2 Hours", "More than 2 Hours"]

# Genders the entry form offers.
FORM_GENDERS = ["Male", "Female"]

# Youngest and oldest driver age the entry form accepts.
FORM_MIN_AGE = 16
FORM_MAX_AGE = 100

# Placeholder plate written when the real plate was not recorded; it is no real vehicle.
PLACEHOLDER_PLATE = "TEMP-0000"
