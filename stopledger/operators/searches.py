"""Search patterns: how races compare under equal circumstances, and plates searched at several posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import count_true
from stopledger.operators.vehicles import earliest_loads
from stopledger.schema import PLACEHOLDER_PLATE


def adjusted_search_gap(stops: DataFrame) -> DataFrame:
    """Each race's search rate against everyone else's, overall and among like stops.

    ``raw_ratio`` compares the overall rates.  ``adjusted_ratio`` is the Mantel-Haenszel ratio over
    groups of one county and violation, so a race that is stopped more where everybody is searched
    more does not look singled out.  A ratio is null when nobody else was searched or stopped.

    The ledger is read and shuffled once, as counts per race, county and violation.
    """
    counts = (
        stops.where(F.col("driver_race").isNotNull() & F.col("country_name").isNotNull() & F.col("violation").isNotNull())
        .groupBy("country_name", "violation", "driver_race")
        .agg(F.count(F.lit(1)).alias("stops"), count_true("search_conducted").alias("searches"))
    )
    alike = Window.partitionBy("country_name", "violation")
    everyone = F.sum("stops").over(alike)
    others = everyone - F.col("stops")
    other_searches = F.sum("searches").over(alike) - F.col("searches")
    races = (
        counts.select(
            "driver_race",
            "stops",
            "searches",
            (F.col("searches") * others / everyone).alias("searched"),
            (other_searches * F.col("stops") / everyone).alias("expected"),
        )
        .groupBy("driver_race")
        .agg(
            F.sum("stops").alias("total_stops"),
            F.sum("searches").alias("total_searches"),
            F.sum("searched").alias("searched"),
            F.sum("expected").alias("expected"),
        )
    )
    total = counts.agg(F.sum("stops").alias("stops"), F.sum("searches").alias("searches"))
    rest = total.select("stops").scalar() - F.col("total_stops")
    rest_searches = total.select("searches").scalar() - F.col("total_searches")
    return races.select(
        "driver_race",
        "total_stops",
        "total_searches",
        F.try_divide(F.col("total_searches") / F.col("total_stops"), F.try_divide(rest_searches, rest)).alias("raw_ratio"),
        F.try_divide("searched", "expected").alias("adjusted_ratio"),
    ).orderBy("driver_race")


def repeat_plate_searches(stops: DataFrame, days: int = 30) -> DataFrame:
    """Searches of a plate that another check post also searched at most ``days`` days earlier or later.

    One row per plate, date and post with its number of searches.  Searches are counted per plate,
    date and post first; the window over a plate then holds one row per day it was searched,
    however many searches a fleet plate has.
    """
    searches = (
        earliest_loads(stops, ["vehicle_number", "country_name", "stop_date", "search_conducted"])
        .where("search_conducted and country_name is not null and stop_date is not null")
        .where(F.col("vehicle_number") != PLACEHOLDER_PLATE)
        .groupBy("vehicle_number", "stop_date", "country_name")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    by_day = searches.groupBy("vehicle_number", "stop_date").agg(
        F.min("country_name").alias("low"), F.max("country_name").alias("high"), F.collect_list(F.struct("country_name", "searches")).alias("posts")
    )
    near = Window.partitionBy("vehicle_number").orderBy(F.unix_date("stop_date")).rangeBetween(-days, days)
    return (
        by_day.withColumns({"low": F.min("low").over(near), "high": F.max("high").over(near)})
        .where("low != high")
        .select("vehicle_number", "stop_date", F.inline("posts"))
    )
