"""How often the stop predictor would have been right in past years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.operators.prediction import COHORT_KEYS, FALLBACK_OUTCOME, FALLBACK_VIOLATION
from stopledger.operators.vehicles import earliest_loads


def _most_frequent(value: str, condition: Column) -> Column:
    """The non-null value with the most rows, ties going to the smaller, over rows of value and count."""
    return F.min(F.when(condition & F.col(value).isNotNull(), F.struct(-F.col("rows"), value)))[value]


def _usual_outcomes(history: DataFrame) -> DataFrame:
    """Per year, the most frequent outcome of all earlier years; years without one are absent."""
    counts = history.where("stop_outcome is not null").groupBy("year", "stop_outcome").agg(F.sum("rows").alias("rows"))
    last = history.select(F.max("year")).scalar()
    # Each count, one row per year and outcome, goes to every later year.
    later = counts.where(F.col("year") < last).withColumn("year", F.explode(F.sequence(F.col("year") + 1, last)))
    sums = later.groupBy("year", "stop_outcome").agg(F.sum("rows").alias("rows"))
    return sums.groupBy("year").agg(_most_frequent("stop_outcome", F.lit(True)).alias("usual_outcome"))


def backtest_predictor(stops: DataFrame) -> DataFrame:
    """Per year and status, how many stops the predictor gets right from earlier years alone.

    The rules are those of ``predict_stop_outcomes``: the most frequent outcome and violation among
    stops with the same six attributes, a fixed answer without such stops, and an error when
    they have no outcome or no violation.  ``baseline_hits`` counts the stops that "always the most
    frequent outcome so far" gets right.

    The ledger is reduced to counts per year, attributes, outcome and violation first; those counts
    are both the stops to score and the history that scores them.
    """
    answers = ["stop_outcome", "violation"]
    history = (
        earliest_loads(stops, ["stop_date", *COHORT_KEYS, *answers])
        .where("stop_date is not null")
        .groupBy(F.year("stop_date").alias("year"), *COHORT_KEYS, *answers)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    comparable = history.dropna(subset=COHORT_KEYS)
    scored = comparable.dropna(subset=answers)

    asked = scored.select(*COHORT_KEYS, F.col("year").alias("asked_year")).distinct()
    earlier = comparable.join(asked, COHORT_KEYS).where("year < asked_year")
    facts = F.array(*[F.struct(F.lit(a).alias("answer"), F.col(a).alias("value"), "rows") for a in answers])
    totals = (
        earlier.select(*COHORT_KEYS, F.col("asked_year").alias("year"), F.inline(facts))
        .groupBy(*COHORT_KEYS, "year", "answer", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    predicted = totals.groupBy(*COHORT_KEYS, "year").agg(
        F.lit(True).alias("matches"), *[_most_frequent("value", F.col("answer") == a).alias(f"usual_{a}") for a in answers]
    ).withColumnsRenamed({"usual_stop_outcome": "likely_outcome", "usual_violation": "likely_violation"})

    status = (
        F.when(F.col("matches").isNull(), "fallback")
        .when(F.col("likely_outcome").isNull() | F.col("likely_violation").isNull(), "error")
        .otherwise("matched")
    )

    def hits(value: str, likely: str, fallback: str) -> Column:
        answer = F.when(F.col("status") == "matched", F.col(likely)).when(F.col("status") == "fallback", fallback).otherwise("Error")
        return F.sum(F.when(F.col(value) == answer, F.col("rows")).otherwise(0))

    return (
        scored.join(predicted, [*COHORT_KEYS, "year"], "left")
        .join(_usual_outcomes(history), "year", "left")
        .withColumn("status", status)
        .groupBy("year", "status")
        .agg(
            F.sum("rows").alias("stops"),
            hits("stop_outcome", "likely_outcome", FALLBACK_OUTCOME).alias("outcome_hits"),
            hits("violation", "likely_violation", FALLBACK_VIOLATION).alias("violation_hits"),
            F.sum(F.when(F.col("stop_outcome") == F.col("usual_outcome"), F.col("rows")).otherwise(0)).alias("baseline_hits"),
        )
        .orderBy("year", "status")
    )
