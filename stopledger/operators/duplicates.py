"""Repeated ledger entries: find them, and keep the earliest load of each stop.

A stop entry (``stop_id``) can be stored more than once: exact double inserts, and whole
workbooks loaded again later with a newer ``loaded_at``.  Rows with the same ``stop_id`` and
``loaded_at`` are identical.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.functions import count_true
from stopledger.session import new_run_folder
from stopledger.sources.ledger_store import write_snapshot

#: Numbers of repeated entries that are sent to every task.
MOST_REPEATED = 4_000_000


def find_repeated_stops(stops: DataFrame) -> DataFrame:
    """One row per ``stop_id`` stored more than once, with its copies, loads and exact copies.

    Rows with one ``stop_id`` and ``loaded_at`` are identical, so only these two columns are read.
    Loads are counted first: that aggregation runs partially in every task, so even a group of
    exact copies holding a third of the ledger is collapsed before it is shuffled.
    """
    loads = stops.groupBy("stop_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    return (
        loads.groupBy("stop_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
        .select(
            "stop_id",
            F.col("copies").cast("bigint").alias("copies"),
            "loads",
            "first_loaded_at",
            "last_loaded_at",
            (F.col("copies") - F.col("loads")).cast("bigint").alias("exact_copies"),
        )
    )


def dedup_stops(stops: DataFrame) -> DataFrame:
    """One row per ``stop_id``: the row with the smallest ``loaded_at``, all columns unchanged.

    Most entries are stored once.  The numbers of the others are counted first, which needs one column,
    and sent to every task; then entries stored once pass through without being sorted or moved.
    With more than ``MOST_REPEATED`` repeated entries all rows are aggregated.  Rows that tie on
    ``loaded_at`` are identical, so the result does not depend on order or partitioning, and
    deduplicating the output again changes nothing.
    """
    counted = stops.groupBy("stop_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.col("stop_id").alias("repeated_id"))
    repeated = write_snapshot(counted, f"{new_run_folder(stops.sparkSession, 'repeated_stops')}/ids")
    if repeated.count() > MOST_REPEATED:
        return _earliest_rows(stops)
    same = F.col("stop_id").eqNullSafe(F.col("repeated_id"))
    once = stops.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(_earliest_rows(stops.join(F.broadcast(repeated), same, "left_semi")))


def _earliest_rows(stops: DataFrame) -> DataFrame:
    """The row with the smallest ``loaded_at`` of every ``stop_id``.

    ``min`` over a struct led by ``loaded_at`` is an ordinary aggregate, so every task keeps
    only its earliest row per entry before the shuffle, however many copies an entry has.
    (A struct buffer makes Spark plan it as a sort-based aggregate.)
    """
    others = [c for c in stops.columns if c not in ("stop_id", "loaded_at")]
    earliest = stops.groupBy("stop_id").agg(F.min(F.struct("loaded_at", *others)).alias("row"))
    return earliest.select("stop_id", *[F.col(f"row.{c}").alias(c) for c in ["loaded_at", *others]]).select(
        *stops.columns
    )


def arrest_flag_mismatch(stops: DataFrame) -> DataFrame:
    """Stops whose arrest flag disagrees with their outcome text (which mentions 'arrest' or not)."""
    says_arrest = F.lower(F.col("stop_outcome")).contains("arrest")
    return stops.where(
        F.col("is_arrested").isNotNull() & F.col("stop_outcome").isNotNull() & (F.col("is_arrested") != says_arrest)
    ).select("stop_id", "loaded_at", "stop_outcome", "is_arrested", says_arrest.alias("text_says_arrest"))


def county_scorecard(stops: DataFrame) -> DataFrame:
    """One row per county: stops, searches, arrests by flag and by text, warnings, drug stops,
    the exact arrest rate and the most common violation (ties to the smaller).

    The violation's mode comes from Spark's ``mode`` aggregate, whose buffer holds one counter
    per distinct violation class, so a county with a third of all stops still aggregates in
    every task before the shuffle.
    """
    from stopledger.functions import percent

    outcome = F.lower(F.col("stop_outcome"))
    grouped = (
        stops.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(
            F.count(F.lit(1)).alias("total_stops"),
            count_true("search_conducted").alias("total_searches"),
            count_true("is_arrested").alias("total_arrests"),
            F.count_if(F.coalesce(outcome.contains("arrest"), F.lit(False))).alias("outcome_arrests"),
            F.count_if(F.coalesce(outcome.contains("warning"), F.lit(False))).alias("outcome_warnings"),
            count_true("drugs_related_stop").alias("drug_related_stops"),
            F.mode("violation", deterministic=True).alias("top_violation"),
        )
    )
    return grouped.select(
        "country_name",
        "total_stops",
        "total_searches",
        "total_arrests",
        "outcome_arrests",
        "outcome_warnings",
        "drug_related_stops",
        percent(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percentage"),
        "top_violation",
    ).orderBy("country_name")


def county_hour_profile(stops: DataFrame) -> DataFrame:
    """Stops, searches and arrests per county and hour of day (0-23)."""
    return (
        stops.where(F.col("country_name").isNotNull() & F.col("stop_time").isNotNull())
        .groupBy("country_name", F.floor(F.col("stop_time") / 3600).cast("int").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("total_stops"),
            count_true("search_conducted").alias("total_searches"),
            count_true("is_arrested").alias("total_arrests"),
        )
        .orderBy("country_name", "hour_of_day")
    )
