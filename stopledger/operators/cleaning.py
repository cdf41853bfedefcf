"""Profiling and cleaning of the ledger: null counts, column modes, gap filling and checks.

Column-wide statistics are computed from one long "frequency table": every row is unpivoted
into ``(column_name, value)`` pairs, which feed a partial aggregation in the same stage, so the
shuffle carries one row per distinct value and task rather than one per cell.  Per-column
winners are then picked with ordinary aggregates, so no column's distinct values ever have to
sit in a single task or on the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.schema import (
    DURATION_LABELS,
    FORM_GENDERS,
    FORM_MAX_AGE,
    FORM_MIN_AGE,
    LEDGER_COLUMNS,
)


def _sort_keys(column: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """A numeric and a text key that order values of ``data_type`` as that type orders them."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return column.cast("bigint"), F.lit("")
    if isinstance(data_type, T.BooleanType):
        return column.cast("bigint"), F.lit("")
    if isinstance(data_type, T.DateType):
        return F.unix_date(column).cast("bigint"), F.lit("")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(column), F.lit("")
    return F.lit(0).cast("bigint"), column.cast("string")


def _as_text(data_type: T.DataType) -> Column:
    """The value as text, from its two keys."""
    number = F.col("num_key")
    if isinstance(data_type, T.DateType):
        return F.date_format(F.date_from_unix_date(number.cast("int")), "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_micros(number).cast("string")
    if isinstance(data_type, T.BooleanType):
        return number.cast("boolean").cast("string")
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return number.cast("string")
    return F.col("text_key")


def value_frequencies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How often each value (null included) occurs in each column.

    Returns ``column_name, is_null, num_key, text_key, value, occurrences`` where ``value`` is the
    value as text and the two keys order values as their own type does.  Only the keys are shuffled.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    text = F.lit(None).cast("string")
    for at, name in enumerate(columns):
        num_key, text_key = _sort_keys(F.col(name), types[name])
        cells.append(F.struct(F.lit(at).alias("column_at"), num_key.alias("num_key"), text_key.alias("text_key")))
        text = F.when(F.col("column_name") == name, _as_text(types[name])).otherwise(text)
    # Most values of some columns are unique, so tasks hold many groups: their names are added afterwards.
    counts = df.select(F.inline(F.array(*cells))).groupBy("column_at", "num_key", "text_key").agg(F.count(F.lit(1)).alias("occurrences"))
    named = counts.select(
        F.get(F.array(*[F.lit(name) for name in columns]), "column_at").alias("column_name"),
        (F.col("num_key").isNull() | F.col("text_key").isNull()).alias("is_null"), "num_key", "text_key", "occurrences",
    )
    return named.withColumn("value", F.when(~F.col("is_null"), text)).select("column_name", "is_null", "num_key", "text_key", "occurrences", "value")


def _column_list(spark, columns: list[str]) -> DataFrame:
    """One row per column name, in order; metadata built from the schema, not from data."""
    return spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "position int, column_name string")


def column_modes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Most frequent non-null value of each column, as text, with its count.

    Ties go to the smallest value in the column's own type (code-point order for text, false
    before true).  An all-null column has a null ``mode_value`` and a ``mode_count`` of 0.
    """
    columns = columns or [c for c in LEDGER_COLUMNS if c in df.columns]
    freq = value_frequencies(df, columns).where(~F.col("is_null"))
    best = freq.groupBy("column_name").agg(
        F.min(F.struct((-F.col("occurrences")).alias("neg"), "num_key", "text_key", "value")).alias("best")
    )
    return (
        _column_list(df.sparkSession, columns)
        .join(best, "column_name", "left")
        .select(
            "column_name",
            F.col("best.value").alias("mode_value"),
            F.coalesce(-F.col("best.neg"), F.lit(0).cast("bigint")).alias("mode_count"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def _typed(text: str | None, data_type: T.DataType) -> Column:
    return F.lit(text).cast(data_type)


def impute_mode(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill every null of the chosen columns (default: the ledger's) with that column's mode.

    The modes are one aggregate job whose result is one short row per column; they come back
    as literals, so the fill itself is a narrow projection with no join and no shuffle.
    """
    columns = columns or [c for c in LEDGER_COLUMNS if c in df.columns]
    modes = {r["column_name"]: r["mode_value"] for r in column_modes(df, columns).collect()}
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.coalesce(F.col(c), _typed(modes[c], types[c])).alias(c) if modes.get(c) is not None else F.col(c)
            for c in df.columns
        ]
    )


def zero_of(data_type: T.DataType) -> Column | None:
    """The zero that fills a null of this type: 0, ``"0"`` or false; dates have none."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit("0")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    return None


def impute_zero(df: DataFrame) -> DataFrame:
    """Fill every null with a zero of its column's type; date and time columns stay null."""
    out = []
    for field in df.schema.fields:
        zero = zero_of(field.dataType)
        out.append(F.coalesce(F.col(field.name), zero).alias(field.name) if zero is not None else F.col(field.name))
    return df.select(*out)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, one row per column in lower case; NaN and '' are not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c.lower()) for c in df.columns])
    names = [c.lower() for c in df.columns]
    return counts.unpivot([], names, "column_name", "null_count")


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN in floating-point columns into null, as a spreadsheet reader's missing cells."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(~F.isnan(field.name), F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert columns to double; input that is no number becomes null (true gives 1)."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns})


CHART_COLUMNS = ["violation", "driver_gender"]


def check_ledger(stops: DataFrame) -> DataFrame:
    """Guard before the dashboard: raise on an empty ledger, else report which chart columns exist."""
    from stopledger.sources.tables import require_rows

    require_rows(stops)
    present = {c.lower() for c in stops.columns}
    has_violation = "violation" in present
    has_gender = "driver_gender" in present
    return stops.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows",
        F.lit(has_violation).alias("has_violation"),
        F.lit(has_gender).alias("has_driver_gender"),
        F.lit(has_violation and has_gender).alias("chart_ready"),
    )


def _out_of_domain(name: str, value: Column) -> Column | None:
    if name == "driver_gender":
        return ~value.isin(*FORM_GENDERS)
    if name == "driver_age":
        return ~value.cast("int").between(FORM_MIN_AGE, FORM_MAX_AGE)
    if name == "stop_duration":
        return ~F.coalesce(F.col("is_label"), F.lit(False))
    if name == "stop_time":
        return ~value.cast("int").between(0, 86399)
    return None


def ledger_quality_report(stops: DataFrame, duration_labels: DataFrame | None = None) -> DataFrame:
    """Per column: nulls, exact distinct values, and values outside the entry form's domains.

    Domains exist for driver_gender (Male, Female), driver_age (16-100), stop_duration (the
    labels of the duration label table, or the form's five labels when none is given) and
    stop_time (0-86399); other columns report a null ``out_of_domain``.  Everything comes
    from one frequency table, and the label check is a join against the label table, which
    is broadcast only after its size has been checked.
    """
    from stopledger.operators.joins import broadcast_if_small

    spark = stops.sparkSession
    if duration_labels is None:
        duration_labels = spark.createDataFrame([(label,) for label in DURATION_LABELS], "label string")
    labels = duration_labels.select(
        F.lit("stop_duration").alias("column_name"), F.col("label").alias("value"), F.lit(True).alias("is_label")
    ).distinct()
    freq = value_frequencies(stops).join(broadcast_if_small(labels, max_rows=100_000), ["column_name", "value"], "left")
    checks = F.lit(None).cast("boolean")
    checked = []
    for name in stops.columns:
        rule = _out_of_domain(name, F.col("value"))
        if rule is not None:
            checks = F.when(F.col("column_name") == name, rule).otherwise(checks)
            checked.append(name)
    summary = (
        freq.withColumn("bad", F.when(~F.col("is_null"), checks))
        .groupBy("column_name")
        .agg(
            F.sum(F.when(F.col("is_null"), F.col("occurrences")).otherwise(0)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.when(F.col("bad"), F.col("occurrences")).otherwise(0)).alias("bad_rows"),
        )
    )
    return (
        _column_list(spark, stops.columns)
        .join(summary, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            F.when(F.col("column_name").isin(*checked), F.coalesce("bad_rows", F.lit(0)).cast("bigint")).alias(
                "out_of_domain"
            ),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by a stable order: the given columns, then every other column.

    Sorting on every column, ascending with nulls first, makes the choice the same on every run
    whatever the partitioning; Spark plans it as a per-task top-n and one small merge.
    """
    order = order or []
    keys = order + [c for c in df.columns if c not in order]
    return df.orderBy(*[F.asc_nulls_first(c) for c in keys]).limit(n)


# Text columns that reports group by; folding them merges spelling variants.
FOLDABLE_COLUMNS = ["country_name", "driver_gender", "driver_race", "violation", "stop_outcome", "stop_duration", "vehicle_number"]


def fold_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The same rows with text columns trimmed and lower-cased, so 'Male', 'male ' and 'MALE' agree.

    Reports compare text exactly by default; running them on folded columns makes spelling
    variants count together.  Null stays null.
    """
    columns = [c for c in (columns or FOLDABLE_COLUMNS) if c in df.columns]
    return df.withColumns({c: F.lower(F.trim(F.col(c))) for c in columns})
