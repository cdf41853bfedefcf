"""The dashboard's numbers and its eighteen reports as jobs over a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import metrics, reports
from stopledger.sources.tables import read_stops


def core_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Stops, outcome-text arrests and warnings, and drug-related stops, in one scan."""
    return metrics.core_metrics(read_stops(spark, tables))


def violation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stops per violation class (the bar chart)."""
    return metrics.violation_counts(read_stops(spark, tables))


def gender_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stops per driver gender with shares (the pie chart)."""
    return metrics.gender_counts(read_stops(spark, tables))


def violation_counts_folded(spark: SparkSession, tables: str) -> DataFrame:
    """Stops per violation with case, accents and surrounding spaces ignored."""
    return metrics.violation_counts_folded(read_stops(spark, tables))


def top_drug_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vehicles with the most drug-related stops."""
    return reports.top_drug_vehicles(read_stops(spark, tables))


def most_searched_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vehicles searched most often."""
    return reports.most_searched_vehicles(read_stops(spark, tables))


def arrest_rate_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """The ten ages with the highest arrest rate among ages with more than 50 stops."""
    return reports.arrest_rate_by_age(read_stops(spark, tables))


def gender_share_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Each county's stops split by driver gender."""
    return reports.gender_share_by_country(read_stops(spark, tables))


def search_rate_by_race_gender(spark: SparkSession, tables: str) -> DataFrame:
    """The ten race and gender pairs with the highest search rate."""
    return reports.search_rate_by_race_gender(read_stops(spark, tables))


def stops_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Stops per hour of the day."""
    return reports.stops_by_hour(read_stops(spark, tables))


def avg_duration_by_violation(spark: SparkSession, tables: str) -> DataFrame:
    """Mean leading number of the duration label per violation."""
    return reports.avg_duration_by_violation(read_stops(spark, tables))


def day_night_arrest_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Arrest rate by day against night."""
    return reports.day_night_arrest_rate(read_stops(spark, tables))


def violation_search_arrest_rates(spark: SparkSession, tables: str) -> DataFrame:
    """The ten violations most tied to searches, then arrests."""
    return reports.violation_search_arrest_rates(read_stops(spark, tables))


def young_driver_violations(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most common violations among drivers under 25."""
    return reports.young_driver_violations(read_stops(spark, tables))


def arrest_rate_by_country_violation(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty county and violation pairs with the highest arrest rate."""
    return reports.arrest_rate_by_country_violation(read_stops(spark, tables))


def top_search_country(spark: SparkSession, tables: str) -> DataFrame:
    """The county with the most searched stops."""
    return reports.top_search_country(read_stops(spark, tables))


def yearly_country_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Stops and arrests per county and year with running totals."""
    return reports.yearly_country_breakdown(read_stops(spark, tables))


def violation_trends_by_race(spark: SparkSession, tables: str) -> DataFrame:
    """Per race, each violation's count, mean age and share."""
    return reports.violation_trends_by_race(read_stops(spark, tables))


def stops_by_year_month_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Stops per year, month and hour of day."""
    return reports.stops_by_year_month_hour(read_stops(spark, tables))


def high_search_arrest_violations(spark: SparkSession, tables: str) -> DataFrame:
    """The ten violations with the highest search rate, with arrest rates."""
    return reports.high_search_arrest_violations(read_stops(spark, tables))


def demographics_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Gender and race groups per county with more than 10 stops."""
    return reports.demographics_by_country(read_stops(spark, tables))


def top_arrest_rate_violations(spark: SparkSession, tables: str) -> DataFrame:
    """The five violations with the highest arrest rate."""
    return reports.top_arrest_rate_violations(read_stops(spark, tables))


def run_report(spark: SparkSession, tables: str, name: str = "top_arrest_rate_violations", **parameters) -> DataFrame:
    """Run the report called ``name``, chosen at run time; an unknown name raises ``KeyError``."""
    return reports.run_report(read_stops(spark, tables), name, **parameters)
