"""The dashboard's headline numbers and its two distributions.

``core_metrics`` fuses the four tiles into one aggregate, so the ledger is scanned once and each
task sends a single partial row to the final aggregation.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stopledger.functions import count_true, fold_text, percent, strip_spaces


def core_metrics(stops: DataFrame | GroupedData) -> DataFrame:
    """Total stops, arrests and warnings by outcome text, and drug-related stops, as one row (or one per group).

    Arrests and warnings follow the outcome text (case-insensitive substring), not the arrest
    flag, so one row can count as both.  A null outcome or flag counts in ``total_stops`` only.
    """
    outcome = F.lower(F.col("stop_outcome"))
    return stops.agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.count_if(F.coalesce(outcome.contains("arrest"), F.lit(False))).alias("total_arrests"),
        F.count_if(F.coalesce(outcome.contains("warning"), F.lit(False))).alias("total_warnings"),
        count_true("drugs_related_stop").alias("drug_related_stops"),
    )


def total_stops(stops: DataFrame) -> DataFrame:
    """Row count of the ledger, repeats included."""
    return core_metrics(stops).select("total_stops")


def total_arrests(stops: DataFrame) -> DataFrame:
    """Rows whose outcome text mentions an arrest."""
    return core_metrics(stops).select("total_arrests")


def total_warnings(stops: DataFrame) -> DataFrame:
    """Rows whose outcome text mentions a warning."""
    return core_metrics(stops).select("total_warnings")


def drug_related_stops(stops: DataFrame) -> DataFrame:
    """Rows flagged as drug-related."""
    return core_metrics(stops).select("drug_related_stops")


def violation_counts(stops: DataFrame) -> DataFrame:
    """Stops per exact violation class, most frequent first; null violations are dropped."""
    return (
        stops.where(F.col("violation").isNotNull())
        .groupBy("violation")
        .agg(F.count(F.lit(1)).alias("total_stops"))
        .orderBy(F.desc("total_stops"), F.asc("violation"))
    )


def gender_counts(stops: DataFrame) -> DataFrame:
    """Stops per exact driver gender with its share of all stops that have a gender.

    The share's denominator is the sum of the grouped counts, so the ledger is read once.
    """
    gendered = stops.where(F.col("driver_gender").isNotNull())
    grouped = gendered.groupBy("driver_gender").agg(F.count(F.lit(1)).alias("total_stops"))
    everyone = grouped.select(F.sum("total_stops")).scalar()
    return grouped.select(
        "driver_gender", "total_stops", percent(F.col("total_stops"), everyone).alias("share_percentage")
    ).orderBy(F.desc("total_stops"), F.asc("driver_gender"))


def violation_counts_folded(stops: DataFrame) -> DataFrame:
    """Stops per violation with surrounding spaces, case and accents ignored.

    Spelling variants such as ``'speeding'`` and ``'Speeding '`` fall into one group whose key
    is the trimmed lower-case text; ``variants`` counts the distinct exact spellings.  The
    exact spellings are counted first, so the second aggregation sees one row per spelling.
    """
    spellings = (
        stops.where(F.col("violation").isNotNull() & (strip_spaces(F.col("violation")) != ""))
        .groupBy("violation")
        .agg(F.count(F.lit(1)).alias("stops"))
    )
    return (
        spellings.groupBy(fold_text(F.col("violation")).alias("folded"))
        .agg(
            F.min(F.lower(strip_spaces(F.col("violation")))).alias("violation_key"),
            F.sum("stops").alias("total_stops"),
            F.count(F.lit(1)).alias("variants"),
        )
        .select("violation_key", "total_stops", "variants")
        .orderBy(F.desc("total_stops"), F.asc("violation_key"))
    )
