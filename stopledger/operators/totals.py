"""Totals over time and over every level of detail, from one scan of the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import count_true
from stopledger.operators.metrics import core_metrics

LEVELS = ["country_name", "year", "violation"]


def figures_as_known(stops: DataFrame) -> DataFrame:
    """The headline numbers as they stood at the end of each month: over the rows loaded by then.

    The ledger is summed up per month of loading; the running totals then see one row per month.
    Months are those of UTC, and months without loads repeat the numbers before.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    loaded = core_metrics(stops.groupBy(F.trunc(day, "month").alias("month")))
    numbers = [c for c in loaded.columns if c != "month"]
    span = loaded.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.coalesce(F.sum(c).over(until), F.lit(0).cast("long")).alias(c) for c in numbers]
    return months.join(loaded, "month", "left").select(F.last_day("month").alias("month_end"), *known)


def stop_totals_by_level(stops: DataFrame) -> DataFrame:
    """Stops, searches and arrests for every combination of county, year and violation, subtotals included.

    ``level`` names the grouped columns, ``all`` is the grand total; the others are null.  The rows
    are summed up once at the finest level, and the subtotals are computed from those sums.
    """
    finest = stops.groupBy("country_name", F.year("stop_date").alias("year"), "violation").agg(
        F.count(F.lit(1)).alias("total_stops"), count_true("search_conducted").alias("total_searches"), count_true("is_arrested").alias("total_arrests")
    )
    totals = ["total_stops", "total_searches", "total_arrests"]
    grouped = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS])
    cube = finest.cube(*LEVELS).agg(grouped.alias("grouped"), *[F.sum(c).alias(c) for c in totals])
    level = F.when(F.col("grouped") == "", F.lit("all")).otherwise(F.col("grouped"))
    return cube.select(level.alias("level"), *LEVELS, *totals)
