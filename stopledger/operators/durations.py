"""Stop length in real minutes, from the duration label table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.functions import round_half_up_ratio
from stopledger.operators.joins import broadcast_if_small


def avg_minutes_by_violation(stops: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean stop length per violation in minutes, using each label's range midpoint.

    A label covers ``low_minutes``-``high_minutes``; its minutes are the midpoint, or
    ``low_minutes`` for the open-ended label.  Rows with a null or unknown duration are counted
    in ``unmatched_stops`` and left out of the mean.  The label table is joined by broadcast
    only after its row count has been checked to be small.
    """
    half_minutes = labels.select(
        F.col("label").alias("stop_duration"),
        (F.col("low_minutes") + F.coalesce(F.col("high_minutes"), F.col("low_minutes"))).cast("bigint").alias("half"),
    )
    joined = stops.select("violation", "stop_duration").join(
        broadcast_if_small(half_minutes, max_rows=10_000), "stop_duration", "left"
    )
    grouped = joined.groupBy("violation").agg(
        F.count("half").alias("matched_stops"),
        F.count_if(F.col("half").isNull()).alias("unmatched_stops"),
        F.sum("half").alias("half_total"),
    )
    return grouped.select(
        "violation",
        "matched_stops",
        "unmatched_stops",
        round_half_up_ratio(F.col("half_total"), F.col("matched_stops") * F.lit(2), 2).alias("avg_minutes"),
    ).orderBy(F.asc_nulls_first("violation"))


def late_loads_by_county(stops: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per county, how many ledger rows were loaded more than ``late_hours`` after the stop.

    A dashboard that claims to be current is only as current as its loads; this shows which
    counties' posts upload late.  Rows without a date or time cannot be placed and are counted
    apart.  The lateness of a row is its load time minus the stop's moment, in whole hours.
    """
    from stopledger.functions import percent, stop_moment_seconds

    moment = stop_moment_seconds(F.col("stop_date"), F.col("stop_time"))
    lag_seconds = F.unix_seconds("loaded_at") - moment
    grouped = (
        stops.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(
            F.count(F.lit(1)).alias("total_stops"),
            F.count_if(moment.isNull()).alias("undated_stops"),
            F.count_if(lag_seconds > late_hours * 3600).alias("late_stops"),
            F.max(F.call_function("div", lag_seconds, F.lit(3600))).alias("max_lag_hours"),
        )
    )
    return grouped.select(
        "country_name",
        "total_stops",
        "undated_stops",
        "late_stops",
        percent(F.col("late_stops"), F.col("total_stops") - F.col("undated_stops")).alias("late_percentage"),
        "max_lag_hours",
    ).orderBy(F.desc("late_percentage"), F.asc("country_name"))
