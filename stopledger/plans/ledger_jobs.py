"""Jobs over the ledger: profiling, cleaning, duplicates, vehicles, sketches and ad-hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators import cleaning, companions, duplicates, durations, linkage, notes, plates, publishing, reasons, searches, sketches, spellings, totals, trends, vehicles
from stopledger.operators.cleaning import lowercase_columns
from stopledger.session import new_run_folder
from stopledger.sources.ledger_store import write_snapshot
from stopledger.sources.tables import read_stops, read_table, table_path, scan_stops as scan_ledger


def scan_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Every ledger row and column with the declared schema; an empty ledger is an error."""
    return scan_ledger(spark, tables)


def preview_stops(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` ledger rows by load time, entry number and then every other column."""
    return cleaning.preview(read_stops(spark, tables), n, order=["loaded_at", "stop_id"])


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null count of every ledger column."""
    return cleaning.null_profile(read_stops(spark, tables))


def column_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent non-null value of each of the sixteen ledger columns."""
    return cleaning.column_modes(read_table(spark, tables, "stop_log"))


def impute_mode(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger with every null of the sixteen ledger columns filled with the column's mode."""
    return cleaning.impute_mode(read_table(spark, tables, "stop_log"))


def impute_zero(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger with every null filled with a zero of its type (dates stay null)."""
    return cleaning.impute_zero(read_stops(spark, tables))


def check_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Fail on an empty ledger; report whether the chart columns exist."""
    # The file's own columns: the declared schema would add the missing ones.
    return cleaning.check_ledger(spark.read.parquet(table_path(tables, "stop_log")))


def ledger_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, distinct values and out-of-domain values per ledger column."""
    return cleaning.ledger_quality_report(read_table(spark, tables, "stop_log"), read_table(spark, tables, "duration_labels"))


def find_repeated_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Stop entries stored more than once."""
    return duplicates.find_repeated_stops(read_stops(spark, tables))


def dedup_ledger(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write a ledger copy with the earliest load of each stop entry to a new location."""
    target = target or new_run_folder(spark, "dedup_ledger")
    return write_snapshot(duplicates.dedup_stops(read_table(spark, tables, "stop_log")), target)


def arrest_flag_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Stops whose arrest flag disagrees with the outcome text."""
    return duplicates.arrest_flag_mismatch(read_stops(spark, tables))


def county_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """One summary row per county."""
    return duplicates.county_scorecard(read_stops(spark, tables))


def county_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Stops, searches and arrests per county and hour of day."""
    return duplicates.county_hour_profile(read_stops(spark, tables))


def vehicle_history(spark: SparkSession, tables: str) -> DataFrame:
    """One history row per exact plate."""
    return vehicles.vehicle_history(read_stops(spark, tables))


def vehicle_movement_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Every kept stop with the same vehicle's previous stop."""
    return vehicles.vehicle_movement_trail(read_table(spark, tables, "stop_log"))


def repeat_vehicle_alerts(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Stops of vehicles stopped at least ``k`` times within 24 hours."""
    return vehicles.repeat_vehicle_alerts(read_table(spark, tables, "stop_log"), k=k)


def avg_minutes_by_violation(spark: SparkSession, tables: str) -> DataFrame:
    """Mean stop length in minutes per violation, from the duration label table."""
    return durations.avg_minutes_by_violation(read_stops(spark, tables), read_table(spark, tables, "duration_labels"))


def approx_distinct_vehicles_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct plates per county."""
    return sketches.approx_distinct_vehicles_by_country(read_stops(spark, tables))


def approx_age_quantiles_by_violation(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of driver age per violation."""
    return sketches.approx_age_quantiles_by_violation(read_stops(spark, tables))


def approx_top_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Plates with at least 0.1% of all stops."""
    return sketches.approx_top_vehicles(read_stops(spark, tables))


DEFAULT_SQL = "SELECT violation AS Violation, COUNT(*) AS Total_Stops FROM stop_log GROUP BY violation"


def run_sql(spark: SparkSession, tables: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run SQL text over the ledger view ``stop_log``; column names come back in lower case.

    Errors are raised, not turned into an empty result, and an empty result keeps its schema.
    """
    read_stops(spark, tables).createOrReplaceTempView("stop_log")
    return lowercase_columns(spark.sql(sql))


def late_loads_by_county(spark: SparkSession, tables: str) -> DataFrame:
    """Per county, the stops loaded more than 48 hours after they happened."""
    return durations.late_loads_by_county(read_stops(spark, tables))


def plate_format_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per county, plates in the regular format, plates a cleanup would fix, and malformed plates."""
    return vehicles.plate_format_check(read_stops(spark, tables))


def adjusted_search_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Each race's search rate against everyone else's, overall and among stops of one county and violation."""
    return searches.adjusted_search_gap(read_stops(spark, tables))


def repeat_plate_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Plates searched at two or more check posts within 30 days."""
    return searches.repeat_plate_searches(read_stops(spark, tables))


def unify_ledger_spellings(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Write a ledger copy in which spelling variants of one value agree; the changes are written beside it."""
    run = run_folder or new_run_folder(spark, "unify_ledger_spellings")
    stops = read_stops(spark, tables)
    changes = write_snapshot(spellings.spelling_changes(stops), f"{run}/changes")
    return write_snapshot(spellings.unify_spellings(stops, changes), f"{run}/ledger")


#: What officers look up most often.
SEARCHES = ("license suspended tow", "plate mismatch", "broken tail light")


def search_officer_notes(spark: SparkSession, tables: str, searches: tuple[str, ...] = SEARCHES, run_folder: str | None = None) -> DataFrame:
    """Index the officers' notes and return the ten best matches for each search text."""
    index = run_folder or new_run_folder(spark, "search_officer_notes")
    notes.index_notes(read_stops(spark, tables), index)
    return notes.search_notes(spark, index, list(searches))


def mistyped_plates(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the pairs of plates in the ledger that are one typing error apart, and return them."""
    target = target or new_run_folder(spark, "mistyped_plates")
    return write_snapshot(plates.mistyped_plates(plates.stop_plates(read_stops(spark, tables))), target)


def figures_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """The headline numbers as they stood at each month's end."""
    return totals.figures_as_known(read_stops(spark, tables))


def stop_totals_by_level(spark: SparkSession, tables: str) -> DataFrame:
    """Stops, searches and arrests by county, year and violation, with every subtotal."""
    return totals.stop_totals_by_level(read_stops(spark, tables))


def stops_entered_twice(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Write the pairs of ledger entries that are judged to be one stop, and return them."""
    run = run_folder or new_run_folder(spark, "stops_entered_twice")
    entries = write_snapshot(duplicates.dedup_stops(read_stops(spark, tables)).drop("loaded_at", "driver_age_raw"), f"{run}/entries")
    return write_snapshot(linkage.stops_entered_twice(entries), f"{run}/pairs")


def search_reasons_together(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Reasons for a search that are given together, and how much more often than by chance."""
    return reasons.search_reasons_together(read_stops(spark, tables), run_folder or new_run_folder(spark, "search_reasons_together"))


def search_rate_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each county's history cut into periods of steady search rate."""
    stops = trends.dated_stops(read_stops(spark, tables))
    return trends.search_rate_periods(stops.select("country_name", "stop_date", F.col("search_conducted").alias("searched"), F.lit("logged").alias("series")))


def stops_forecast(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Expected stops per county and week; ``<run_folder>/errors`` compares the held-out weeks with last year's figures."""
    run = run_folder or new_run_folder(spark, "stops_forecast")
    forecast = write_snapshot(trends.stops_forecast(read_stops(spark, tables)), f"{run}/forecast")
    trends.forecast_errors(forecast).write.parquet(f"{run}/errors")
    return forecast


def vehicles_travelling_together(spark: SparkSession, tables: str, run_folder: str | None = None) -> DataFrame:
    """Pairs of vehicles seen in one county within half an hour of each other on two days or more."""
    run = run_folder or new_run_folder(spark, "vehicles_travelling_together")
    return companions.vehicles_travelling_together(write_snapshot(companions.sightings(read_stops(spark, tables)), f"{run}/sightings"))


def publish_stop_data(
    spark: SparkSession, tables: str, k: int = 5, target: str | None = None, run_folder: str | None = None
) -> DataFrame:
    """Write a public copy of the ledger, in which at least ``k`` stops share every driver's details, to ``target``.

    ``<run_folder>/report`` tells how many stops lost driver details and how many were left out.  That
    folder also holds the stops before anything was hidden, so it is not for the public.
    """
    run = run_folder or new_run_folder(spark, "publish_stop_data")
    coarse = write_snapshot(publishing.coarse_stops(read_stops(spark, tables)), f"{run}/stops")
    small = write_snapshot(publishing.small_groups(coarse, k), f"{run}/small_groups")
    publishing.publishing_report(small).write.parquet(f"{run}/report")
    return write_snapshot(publishing.public_stops(coarse, small), target or new_run_folder(spark, "public_stops"))
