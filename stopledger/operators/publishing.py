"""A copy of the ledger for the public, in which no driver can be singled out.

Every combination of county, year and driver details in the copy is shared by at least ``k`` stops
(k-anonymity).  Plates, exact dates, notes, ages and entry numbers are not published at all.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.operators.duplicates import dedup_stops
from stopledger.operators.joins import broadcast_if_small
from stopledger.schema import FORM_MAX_AGE, FORM_MIN_AGE

DRIVER = ["driver_gender", "age_from", "driver_race"]
GROUP = ["country_name", "year", *DRIVER]
DETAILS = ["violation", "search_conducted", "stop_outcome", "is_arrested", "drugs_related_stop"]

#: Groups up to this number travel to every task; more are joined by a shuffle.
MOST_SMALL_GROUPS = 500_000


def coarse_stops(stops: DataFrame) -> DataFrame:
    """The earliest load of every stop with its date cut to the year and its driver's age to tens."""
    age = F.when(F.col("driver_age").between(FORM_MIN_AGE, FORM_MAX_AGE), (F.floor(F.col("driver_age") / 10) * 10).cast("int"))
    used = stops.select("stop_id", "loaded_at", "stop_date", "country_name", "driver_gender", "driver_age", "driver_race", *DETAILS)
    coarse = dedup_stops(used).withColumns({"year": F.year("stop_date"), "age_from": age})
    return coarse.select("country_name", "year", "driver_gender", "age_from", "driver_race", *DETAILS)


def small_groups(coarse: DataFrame, k: int) -> DataFrame:
    """Groups of fewer than ``k`` stops, their number of ``stops`` and whether they are ``left_out``.

    Without driver details a small group joins the others of its county and year, and stops that never
    had details; it is left out if even these are fewer than ``k`` together.  Both counts come from one
    aggregation of the stops.
    """
    sizes = coarse.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("stops"))
    nameless = reduce(lambda x, y: x & y, [F.col(c).isNull() for c in DRIVER])
    merged = sizes.where((F.col("stops") < k) | nameless)
    totals = merged.groupBy("country_name", "year").agg(F.sum("stops").alias("together"))
    small, total = merged.where(F.col("stops") < k).alias("s"), totals.alias("t")
    same_place = F.col("s.country_name").eqNullSafe(F.col("t.country_name")) & F.col("s.year").eqNullSafe(F.col("t.year"))
    return small.join(total, same_place).select("s.*", (F.col("together") < k).alias("left_out"))


def public_stops(coarse: DataFrame, small: DataFrame) -> DataFrame:
    """The stops to publish: without driver details in small groups, and without those left out."""
    found = broadcast_if_small(small.select(*GROUP, "left_out"), MOST_SMALL_GROUPS).alias("g")
    same = reduce(lambda x, y: x & y, [F.col(f"c.{name}").eqNullSafe(F.col(f"g.{name}")) for name in GROUP])
    judged = coarse.alias("c").join(found, same, "left").where(~F.coalesce("g.left_out", F.lit(False)))
    shown = [F.when(F.col("g.left_out").isNull(), F.col(f"c.{name}")).alias(name) for name in DRIVER]
    return judged.select("c.country_name", "c.year", *shown, *[f"c.{name}" for name in DETAILS])


def publishing_report(small: DataFrame) -> DataFrame:
    """One row: published stops that lost driver details, and stops that were left out."""
    had_details = F.coalesce(*[F.col(c).cast("string") for c in DRIVER]).isNotNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("stops"))), F.lit(0)).cast("bigint")

    return small.agg(total(~F.col("left_out") & had_details).alias("lost_driver_details"), total(F.col("left_out")).alias("left_out"))
