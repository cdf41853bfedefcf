"""How counties change over time: shifts of the search rate, and expected stops per week."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.functions import count_true
from stopledger.operators.vehicles import earliest_loads

PERIODS = "series string, country_name string, first_month date, last_month date, stops long, searches long"
#: Evidence that a cut needs: twice the gain in log-likelihood.
LEAST_GAIN = 15.0
WEEKS_AHEAD = 13


def _log_likelihood(searches: np.ndarray, stops: np.ndarray) -> np.ndarray:
    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log(np.where(x > 0, x, 1) / np.maximum(stops, 1)), 0.0)

    return part(searches) + part(stops - searches)


def steady_periods(stops: np.ndarray, searches: np.ndarray, least_gain: float = LEAST_GAIN) -> list[int]:
    """Where to cut a row of months, first month included, so that no part has a clear shift of its rate."""
    cuts, open_parts = [0], [(0, len(stops))]
    while open_parts:
        start, end = open_parts.pop()
        n, s = np.cumsum(stops[start:end]), np.cumsum(searches[start:end])
        gain = 2 * (_log_likelihood(s[:-1], n[:-1]) + _log_likelihood(s[-1] - s[:-1], n[-1] - n[:-1]) - _log_likelihood(s[-1:], n[-1:]))
        if len(gain) and gain.max() > least_gain:
            cut = start + 1 + int(gain.argmax())
            cuts.append(cut)
            open_parts += [(start, cut), (cut, end)]
    return sorted(cuts)


def search_rate_periods(stops: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Cut each county's history into periods of steady search rate.

    ``stops`` has ``series``, ``country_name``, ``stop_date`` and ``searched``.  Spark counts per month;
    a county's months, few however many stops it has, are then cut in two where that explains them
    best, as long as it explains them clearly better.
    """
    month = F.trunc("stop_date", "month").alias("month")
    months = stops.where("stop_date is not null and country_name is not null").groupBy("series", "country_name", month)
    counted = months.agg(F.count(F.lit(1)).alias("stops"), count_true("searched").alias("searches"))

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("month", ignore_index=True)
        starts = steady_periods(own["stops"].to_numpy(), own["searches"].to_numpy(), least_gain)
        ends = [*starts[1:], len(own)]
        first = [own["month"][i] for i in starts]
        last = [(after - dt.timedelta(days=1)).replace(day=1) for after in first[1:]] + [own["month"].iloc[-1]]
        sums = [[int(own[name][a:b].sum()) for a, b in zip(starts, ends)] for name in ("stops", "searches")]
        return pd.DataFrame({"series": own["series"][0], "country_name": own["country_name"][0], "first_month": first, "last_month": last, "stops": sums[0], "searches": sums[1]})

    return counted.groupBy("series", "country_name").applyInPandas(cut, PERIODS)


def dated_stops(stops: DataFrame) -> DataFrame:
    """The earliest load of every stop with a day and a county."""
    return earliest_loads(stops, ["stop_date", "country_name", "search_conducted"]).where("stop_date is not null and country_name is not null")


def _season(weekly: dict[dt.date, int], week: dt.date, origin: dt.date) -> float:
    """How busy a week of the year is against the year around it, from all counties' whole years before ``origin``."""
    year, near, whole = dt.timedelta(weeks=52), 0, 0.0
    back = 1
    while weekly and origin - back * year >= min(weekly):
        start = origin - back * year
        near += sum(weekly.get(week - back * year + dt.timedelta(weeks=shift), 0) for shift in (-1, 0, 1))
        whole += sum(weekly.get(start + dt.timedelta(weeks=i), 0) for i in range(52)) * 3 / 52
        back += 1
    return near / whole if whole else 1.0


def stops_forecast(stops: DataFrame, weeks_ahead: int = WEEKS_AHEAD) -> DataFrame:
    """Expected stops per county and week, for the last whole weeks (held out) and those that follow.

    A county's level is its weekly mean over the year before the forecast starts; the season comes
    from all counties together, since one county's weeks are too few to tell it from chance.  Held-out
    weeks are forecast from what was dated before them.  ``last_year_stops`` is the count of 52 weeks before.
    """
    week = F.trunc("stop_date", "week").alias("week")
    counts = dated_stops(stops).groupBy("country_name", week).agg(F.count(F.lit(1)).alias("stops"), F.max("stop_date").alias("latest")).persist()
    # One row per week of the ledger's history.
    weekly = {row["week"]: row["stops"] for row in counts.groupBy("week").agg(F.sum("stops").alias("stops")).collect()}
    latest = counts.agg(F.max("latest")).first()[0] or dt.date(1970, 1, 4)
    after = latest - dt.timedelta(days=latest.weekday()) + dt.timedelta(weeks=latest.weekday() == 6)
    step = dt.timedelta(weeks=1)
    targets = []
    for origin, held_out in ((after - weeks_ahead * step, True), (after, False)):
        known = {w: n for w, n in weekly.items() if w < origin}
        targets += [(origin + i * step, origin, held_out, _season(known, origin + i * step, origin)) for i in range(weeks_ahead)]

    wanted = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("week_start", "origin", "held_out", "season"), t)]) for t in targets]))
    rows = counts.select("country_name").distinct().select("country_name", wanted.alias("target")).select("country_name", "target.*")
    origins = F.array(*[F.lit(origin) for origin in sorted({t[1] for t in targets})])
    year = counts.select("country_name", "stops", "week", F.explode(origins).alias("origin")).where((F.col("week") < F.col("origin")) & (F.col("week") >= F.date_sub("origin", 364)))
    level = year.groupBy("country_name", "origin").agg((F.sum("stops") / 52).alias("level"))
    actual = counts.select("country_name", F.col("week").alias("week_start"), F.col("stops").alias("actual"))
    before = counts.select("country_name", F.date_add("week", 364).alias("week_start"), F.col("stops").alias("before"))
    joined = rows.join(level, ["country_name", "origin"], "left").join(actual, ["country_name", "week_start"], "left").join(before, ["country_name", "week_start"], "left")
    none = F.lit(0).cast("long")
    return joined.select(
        "country_name",
        "week_start",
        F.coalesce(F.col("level") * F.col("season"), F.lit(0.0)).alias("expected_stops"),
        F.when(F.col("held_out"), F.coalesce("actual", none)).alias("actual_stops"),
        F.coalesce("before", none).alias("last_year_stops"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Squared error over the held-out weeks, of the forecast and of repeating last year."""
    held_out = forecast.where("actual_stops is not null")
    names = ("expected_stops", "last_year_stops")
    return held_out.agg(*[F.sum(F.pow(F.col(name) - F.col("actual_stops"), F.lit(2))).alias(f"{name}_error") for name in names])
