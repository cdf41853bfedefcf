"""The eighteen fixed reports of the dashboard.

Each report is ``name(stops, **parameters) -> DataFrame`` over the ledger.  Thresholds and
limits are keyword arguments whose defaults are the dashboard's values.  Common rules:

* every row counts, repeats included, and text is compared exactly;
* a flag counts when it is true, so a null flag counts in ``total_stops`` only;
* rates are ``100 * part / whole`` rounded half up to two places in exact arithmetic;
* ``HAVING`` thresholds are strict (``> min_stops``);
* every top-k sorts on the rounded rate and then on the group keys, ascending with nulls
  first, so the rows kept at a tie are always the same.

Each report aggregates first (partial aggregation in every task, then one shuffle of one row
per group and task), and only then applies windows or top-k to the small grouped result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import count_true, leading_number_parts, mean_of_parts, percent, round_half_up_ratio


def _n() -> Column:
    return F.count(F.lit(1))


def _hour_of_day(stop_time: Column) -> Column:
    return F.call_function("div", stop_time, F.lit(3600)).cast("int")


def _counted(stops: DataFrame, condition: Column | None, keys: list[Column | str]) -> DataFrame:
    """Stops, arrests and searches per group; Catalyst drops the counts a report never reads."""
    rows = stops if condition is None else stops.where(condition)
    return rows.groupBy(*keys).agg(
        _n().alias("total_stops"),
        count_true("is_arrested").alias("total_arrests"),
        count_true("search_conducted").alias("total_searches"),
    )


def _not_null(*columns: str) -> Column:
    condition = F.col(columns[0]).isNotNull()
    for name in columns[1:]:
        condition = condition & F.col(name).isNotNull()
    return condition


def top_drug_vehicles(stops: DataFrame, limit: int = 10) -> DataFrame:
    """Vehicles with the most drug-related stops; a null plate is a group of its own."""
    return (
        stops.where(F.col("drugs_related_stop"))
        .groupBy("vehicle_number")
        .agg(_n().alias("total_drug_related_stops"))
        .orderBy(F.desc("total_drug_related_stops"), F.asc_nulls_first("vehicle_number"))
        .limit(limit)
    )


def most_searched_vehicles(stops: DataFrame, limit: int = 10) -> DataFrame:
    """Vehicles searched most often; a null plate is a group of its own."""
    return (
        stops.where(F.col("search_conducted"))
        .groupBy("vehicle_number")
        .agg(_n().alias("total_searches"))
        .orderBy(F.desc("total_searches"), F.asc_nulls_first("vehicle_number"))
        .limit(limit)
    )


def arrest_rate_by_age(stops: DataFrame, min_stops: int = 50, limit: int = 10) -> DataFrame:
    """Exact driver ages with the highest arrest rate among ages with more than ``min_stops``."""
    grouped = _counted(stops, F.col("driver_age") > 0, ["driver_age"])
    return (
        grouped.where(F.col("total_stops") > min_stops)
        .select(
            "driver_age",
            "total_stops",
            "total_arrests",
            percent(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percentage"),
        )
        .orderBy(F.desc("arrest_rate_percentage"), F.asc("driver_age"))
        .limit(limit)
    )


def gender_share_by_country(stops: DataFrame) -> DataFrame:
    """Each county's stops per driver gender (null gender included) and their share of the county."""
    grouped = stops.where(_not_null("country_name")).groupBy("country_name", "driver_gender").agg(
        _n().alias("total_stops")
    )
    county_total = F.sum("total_stops").over(Window.partitionBy("country_name"))
    return grouped.select(
        "country_name",
        "driver_gender",
        "total_stops",
        percent(F.col("total_stops"), county_total).alias("percentage_of_stops"),
    ).orderBy(F.asc("country_name"), F.desc("total_stops"), F.asc_nulls_first("driver_gender"))


def search_rate_by_race_gender(stops: DataFrame, min_stops: int = 100, limit: int = 10) -> DataFrame:
    """Race and gender pairs with the highest search rate among pairs with more than ``min_stops``."""
    grouped = _counted(stops, _not_null("driver_race", "driver_gender"), ["driver_race", "driver_gender"])
    return (
        grouped.where(F.col("total_stops") > min_stops)
        .select(
            "driver_race",
            "driver_gender",
            "total_stops",
            "total_searches",
            percent(F.col("total_searches"), F.col("total_stops")).alias("search_rate_percentage"),
        )
        .orderBy(F.desc("search_rate_percentage"), F.asc("driver_race"), F.asc("driver_gender"))
        .limit(limit)
    )


def stops_by_hour(stops: DataFrame) -> DataFrame:
    """Stops per hour of the day (0-23); hours without stops are absent."""
    return (
        stops.where(_not_null("stop_time"))
        .groupBy(_hour_of_day(F.col("stop_time")).alias("hour_of_day"))
        .agg(_n().alias("total_stops"))
        .orderBy(F.desc("total_stops"), F.asc("hour_of_day"))
    )


def avg_duration_by_violation(stops: DataFrame) -> DataFrame:
    """Mean of each duration label's leading number per violation (null violation is a group).

    This reproduces how a database averages text: ``'16-30 Minutes'`` counts as 16 and
    ``'1-2 Hours'`` as 1, so it is not a duration in minutes; ``avg_minutes_by_violation`` is.
    """
    parts = leading_number_parts(F.col("stop_duration"))
    sums = [F.sum(part.cast("decimal(19,0)")).alias(f"part_{i}") for i, part in enumerate(parts)]
    grouped = stops.where(_not_null("stop_duration")).groupBy("violation").agg(*sums, _n().alias("n"))
    mean = mean_of_parts([F.col(f"part_{i}") for i in range(len(parts))], F.col("n"))
    return grouped.select("violation", mean.alias("avg_stop_duration")).orderBy(
        F.desc("avg_stop_duration"), F.asc_nulls_first("violation")
    )


DAY_LABEL = "Day (6AM-5PM)"
NIGHT_LABEL = "Night (6PM-5AM)"


def day_night_arrest_rate(stops: DataFrame, day_from_hour: int = 6, day_to_hour: int = 17) -> DataFrame:
    """Arrest rate of day stops (hours 6-17 inclusive, so up to 17:59:59) against night stops."""
    hour = _hour_of_day(F.col("stop_time"))
    period = F.when(hour.between(day_from_hour, day_to_hour), F.lit(DAY_LABEL)).otherwise(F.lit(NIGHT_LABEL))
    grouped = _counted(stops, _not_null("stop_time"), [period.alias("time_of_day")])
    return grouped.select(
        "time_of_day",
        "total_stops",
        "total_arrests",
        percent(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percentage"),
    ).orderBy(F.desc("arrest_rate_percentage"), F.asc("time_of_day"))


def _violation_rates(stops: DataFrame, min_stops: int) -> DataFrame:
    grouped = _counted(stops, _not_null("violation"), ["violation"])
    return grouped.where(F.col("total_stops") > min_stops).select(
        "violation",
        "total_stops",
        "total_searches",
        "total_arrests",
        percent(F.col("total_searches"), F.col("total_stops")).alias("search_rate_percentage"),
        percent(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percentage"),
    )


def violation_search_arrest_rates(stops: DataFrame, min_stops: int = 100, limit: int = 10) -> DataFrame:
    """Violations ranked by search rate, then arrest rate, among those with more than ``min_stops``."""
    return (
        _violation_rates(stops, min_stops)
        .select(
            "violation",
            "total_stops",
            "total_searches",
            "search_rate_percentage",
            "total_arrests",
            "arrest_rate_percentage",
        )
        .orderBy(F.desc("search_rate_percentage"), F.desc("arrest_rate_percentage"), F.asc("violation"))
        .limit(limit)
    )


def young_driver_violations(stops: DataFrame, under_age: int = 25, limit: int = 10) -> DataFrame:
    """Most common violations among drivers younger than ``under_age``; age 0 is kept."""
    return (
        stops.where(F.col("driver_age") < under_age)
        .groupBy("violation")
        .agg(_n().alias("total_stops"))
        .orderBy(F.desc("total_stops"), F.asc_nulls_first("violation"))
        .limit(limit)
    )


def arrest_rate_by_country_violation(stops: DataFrame, min_stops: int = 50, limit: int = 20) -> DataFrame:
    """County and violation pairs with the highest arrest rate among pairs with more than ``min_stops``."""
    grouped = _counted(stops, _not_null("country_name", "violation"), ["country_name", "violation"])
    return (
        grouped.where(F.col("total_stops") > min_stops)
        .select(
            "country_name",
            "violation",
            "total_stops",
            "total_arrests",
            percent(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percentage"),
        )
        .orderBy(
            F.desc("arrest_rate_percentage"), F.desc("total_arrests"), F.asc("country_name"), F.asc("violation")
        )
        .limit(limit)
    )


def top_search_country(stops: DataFrame, limit: int = 1) -> DataFrame:
    """The county with the most stops that involved a search."""
    grouped = _counted(stops, _not_null("country_name"), ["country_name"])
    return (
        grouped.select("country_name", "total_stops", "total_searches")
        .orderBy(F.desc("total_searches"), F.asc("country_name"))
        .limit(limit)
    )


def yearly_country_breakdown(stops: DataFrame) -> DataFrame:
    """Stops and arrests per county and year, with the county's running totals over its years.

    Only years with stops get a row; the running sums run over the grouped rows, so each
    county's window holds one row per year, not one per stop.
    """
    grouped = _counted(
        stops, _not_null("stop_date", "country_name"), ["country_name", F.year("stop_date").alias("year")]
    )
    so_far = Window.partitionBy("country_name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return grouped.select(
        "country_name",
        "year",
        "total_stops",
        "total_arrests",
        percent(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percentage"),
        F.sum("total_stops").over(so_far).alias("cumulative_stops"),
        F.sum("total_arrests").over(so_far).alias("cumulative_arrests"),
    ).orderBy("country_name", "year")


def violation_trends_by_race(stops: DataFrame) -> DataFrame:
    """Per race and violation: stops, drivers' mean age and share of that race's stops."""
    grouped = (
        stops.where(_not_null("driver_age", "violation", "driver_race"))
        .groupBy("driver_race", "violation")
        .agg(F.sum("driver_age").alias("age_total"), _n().alias("total_stops"))
    )
    race_total = F.sum("total_stops").over(Window.partitionBy("driver_race"))
    return grouped.select(
        "driver_race",
        "violation",
        round_half_up_ratio(F.col("age_total"), F.col("total_stops"), 1).alias("avg_driver_age"),
        "total_stops",
        percent(F.col("total_stops"), race_total).alias("percent_of_race"),
    ).orderBy(F.asc("driver_race"), F.desc("total_stops"), F.asc("violation"))


def stops_by_year_month_hour(stops: DataFrame) -> DataFrame:
    """Stops per year, month and hour of day; empty periods are absent."""
    return (
        stops.where(_not_null("stop_date", "stop_time"))
        .groupBy(
            F.year("stop_date").alias("year"),
            F.month("stop_date").alias("month"),
            _hour_of_day(F.col("stop_time")).alias("hour_of_day"),
        )
        .agg(_n().alias("total_stops"))
        .orderBy("year", "month", "hour_of_day")
    )


def high_search_arrest_violations(stops: DataFrame, min_stops: int = 100, limit: int = 10) -> DataFrame:
    """Violations with the highest search rate, with arrest rates, among those with more than ``min_stops``."""
    return (
        _violation_rates(stops, min_stops)
        .orderBy(F.desc("search_rate_percentage"), F.asc("violation"))
        .limit(limit)
    )


def demographics_by_country(stops: DataFrame, min_stops: int = 10) -> DataFrame:
    """Gender and race groups per county with more than ``min_stops`` stops.

    The share's denominator sums only the groups that pass the threshold, because the
    threshold is applied before the window.
    """
    grouped = (
        stops.where(_not_null("country_name", "driver_gender", "driver_race"))
        .groupBy("country_name", "driver_gender", "driver_race")
        .agg(F.sum("driver_age").alias("age_total"), F.count("driver_age").alias("ages"), _n().alias("total_stops"))
        .where(F.col("total_stops") > min_stops)
    )
    county_total = F.sum("total_stops").over(Window.partitionBy("country_name"))
    return grouped.select(
        "country_name",
        round_half_up_ratio(F.col("age_total"), F.col("ages"), 1).alias("avg_driver_age"),
        "driver_gender",
        "driver_race",
        "total_stops",
        percent(F.col("total_stops"), county_total).alias("percent_of_country"),
    ).orderBy(F.asc("country_name"), F.desc("total_stops"), F.asc("driver_gender"), F.asc("driver_race"))


def top_arrest_rate_violations(stops: DataFrame, min_stops: int = 50, limit: int = 5) -> DataFrame:
    """Violations with the highest arrest rate among those with more than ``min_stops`` stops."""
    return (
        _violation_rates(stops, min_stops)
        .select("violation", "total_stops", "total_arrests", "arrest_rate_percentage")
        .orderBy(F.desc("arrest_rate_percentage"), F.asc("violation"))
        .limit(limit)
    )


# The eighteen reports, in the dashboard's order.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "top_drug_vehicles": top_drug_vehicles,
    "most_searched_vehicles": most_searched_vehicles,
    "arrest_rate_by_age": arrest_rate_by_age,
    "gender_share_by_country": gender_share_by_country,
    "search_rate_by_race_gender": search_rate_by_race_gender,
    "stops_by_hour": stops_by_hour,
    "avg_duration_by_violation": avg_duration_by_violation,
    "day_night_arrest_rate": day_night_arrest_rate,
    "violation_search_arrest_rates": violation_search_arrest_rates,
    "young_driver_violations": young_driver_violations,
    "arrest_rate_by_country_violation": arrest_rate_by_country_violation,
    "top_search_country": top_search_country,
    "yearly_country_breakdown": yearly_country_breakdown,
    "violation_trends_by_race": violation_trends_by_race,
    "stops_by_year_month_hour": stops_by_year_month_hour,
    "high_search_arrest_violations": high_search_arrest_violations,
    "demographics_by_country": demographics_by_country,
    "top_arrest_rate_violations": top_arrest_rate_violations,
}


def run_report(stops: DataFrame, name: str, fold: bool = False, **parameters) -> DataFrame:
    """Run the report called ``name``; an unknown name raises ``KeyError`` listing the known ones.

    With ``fold=True`` text columns are trimmed and lower-cased first, so spelling variants
    of a county, gender, race, violation or plate count as one group.
    """
    try:
        report = REPORTS[name]
    except KeyError:
        raise KeyError(f"unknown report {name!r}; known reports: {', '.join(REPORTS)}") from None
    if fold:
        from stopledger.operators.cleaning import fold_text_columns

        stops = fold_text_columns(stops)
    return report(stops, **parameters)
