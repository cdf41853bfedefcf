"""Laws the results obey whatever the input's spelling, order or partitioning."""

from pyspark.sql import functions as F

from stopledger.operators import duplicates, metrics
from stopledger.sources.tables import read_stops
from tests.conftest import normal_rows, sort_key


def rows(df):
    return sorted(normal_rows(df.collect()), key=sort_key)


def test_folded_violation_counts_ignore_case_changes(spark, sf001):
    stops = read_stops(spark, sf001)
    flipped = stops.withColumn(
        "violation",
        F.when(F.col("stop_id") % 2 == 0, F.upper("violation")).otherwise(F.lower("violation")),
    )
    # Changing case can create or merge exact spellings, so only keys and totals are invariant.
    def keyed(df):
        return rows(df.select("violation_key", "total_stops"))

    assert keyed(metrics.violation_counts_folded(stops)) == keyed(metrics.violation_counts_folded(flipped))


def test_dedup_ignores_order_and_partitioning(spark, sf001):
    stops = read_stops(spark, sf001)
    shuffled = stops.orderBy(F.rand(7)).repartition(11)
    assert rows(duplicates.dedup_stops(stops.coalesce(1))) == rows(duplicates.dedup_stops(shuffled))
