"""Most-frequent-value prediction for new stops, scored for whole tables of requests.

No model is fitted: a request is compared with past stops that are identical on six
attributes (gender, age, race, duration, search flag and drug flag), and the prediction is
the most frequent outcome and, separately, the most frequent violation among them.  The
output describes what happened at similar past stops; it is not a judgement of the person.

The history is aggregated to one row per cohort before any request is looked at, so scoring
is a join of requests with a cohort table, never with raw stops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import date_label, time_label
from stopledger.schema import FORM_MAX_AGE, FORM_MIN_AGE

# Attributes a request must match exactly, in the cohort table's column order.
COHORT_KEYS = [
    "driver_gender",
    "driver_age",
    "search_conducted",
    "stop_duration",
    "drugs_related_stop",
    "driver_race",
]

# Fields the predictor needs, in the order they are reported as missing.
REQUIRED_FIELDS = [
    "driver_gender",
    "country_name",
    "driver_race",
    "search_conducted",
    "drugs_related_stop",
    "stop_duration",
]

FLAG_FIELDS = ["search_conducted", "drugs_related_stop"]

# Predictions given when no past stop matches.
FALLBACK_OUTCOME = "Warning or Citation"
FALLBACK_VIOLATION = "Speeding"

# Prediction placeholders for requests that cannot be scored.
NOT_AVAILABLE = "N/A"
ERROR = "Error"


def _empty(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")


def _validity(requests: DataFrame) -> DataFrame:
    """Requests with ``missing_fields``, ``bad_flag``, ``age_out_of_range`` and ``is_valid`` added."""
    missing = F.concat_ws(",", *[F.when(_empty(c), F.lit(c)) for c in REQUIRED_FIELDS])
    bad_flag = F.lit(False)
    for flag in FLAG_FIELDS:
        bad_flag = bad_flag | (~_empty(flag) & ~F.col(flag).isin("0", "1"))
    age_out = F.coalesce(~F.col("driver_age").between(FORM_MIN_AGE, FORM_MAX_AGE), F.lit(True))
    checked = requests.withColumns(
        {"missing_fields": missing, "bad_flag": bad_flag, "age_out_of_range": age_out}
    )
    valid = (F.col("missing_fields") == "") & ~F.col("bad_flag") & ~F.col("age_out_of_range")
    return checked.withColumn("is_valid", valid)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Flag requests missing a required field, with a flag other than '0'/'1', or an age outside 16-100.

    Only ``''`` counts as empty (``' '`` is filled), and ``'0'`` is a valid value.
    ``missing_fields`` lists the missing required fields, comma-joined, in a fixed order.
    """
    return _validity(requests).select("request_id", "is_valid", "missing_fields", "bad_flag", "age_out_of_range")


def cohort_table(stops: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per distinct cohort of past stops (all keys non-null): size and modal outcome and violation.

    The two modes are taken independently, ties going to the smaller value, so the pair may
    never have occurred together.  Spark's ``mode`` keeps one counter per distinct outcome or
    violation class in each task's partial aggregate, so even a cohort holding a third of all
    stops is combined before the shuffle.
    """
    keys = keys or COHORT_KEYS
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    return (
        stops.where(complete)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.mode("stop_outcome", deterministic=True).alias("mode_outcome"),
            F.mode("violation", deterministic=True).alias("mode_violation"),
        )
    )


def _request_keys(requests: DataFrame) -> DataFrame:
    """Requests with their flags turned into booleans so they compare with the ledger's."""
    return requests.withColumns({flag: F.col(flag) == "1" for flag in FLAG_FIELDS})


def match_cohort(requests: DataFrame, cohorts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Requests with their validity and their cohort's size and modes (null when no stop matches).

    Matching is an exact equi-join on the cohort keys, so a null never matches; the flags
    ``'1'``/``'0'`` of a request compare with the ledger's true/false.  The cohort table has
    one row per key, so the join never multiplies requests.
    """
    keys = keys or COHORT_KEYS
    checked = _validity(requests).drop("missing_fields", "bad_flag", "age_out_of_range")
    return _request_keys(checked).join(cohorts, keys, "left")


def apply_fallback(matched: DataFrame) -> DataFrame:
    """Give every matched request a status: invalid, fallback (no matching stop), or matched."""
    matches = F.coalesce(F.col("match_count"), F.lit(0).cast("bigint"))
    status = (
        F.when(~F.col("is_valid"), F.lit("invalid"))
        .when(matches == 0, F.lit("fallback"))
        .otherwise(F.lit("matched"))
    )
    return matched.withColumn("status", status).withColumn("match_count", F.when(F.col("is_valid"), matches))


def flag_errors(with_status: DataFrame) -> DataFrame:
    """Mark a matched cohort without any outcome or any violation as an error."""
    broken = (F.col("status") == "matched") & (F.col("mode_outcome").isNull() | F.col("mode_violation").isNull())
    return with_status.withColumn("status", F.when(broken, F.lit("error")).otherwise(F.col("status")))


def _prediction(mode: str, fallback: str) -> Column:
    return (
        F.when(F.col("status") == "invalid", F.lit(NOT_AVAILABLE))
        .when(F.col("status") == "fallback", F.lit(fallback))
        .when(F.col("status") == "error", F.lit(ERROR))
        .otherwise(F.col(mode))
    )


def score_requests(requests: DataFrame, cohorts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Score requests against a cohort table: status, match count and the two predictions.

    Invalid requests get ``invalid`` and ``N/A``; requests without matching stops get the
    fallback; a matched cohort with no outcome or no violation at all gets ``error``.
    """
    scored = flag_errors(apply_fallback(match_cohort(requests, cohorts, keys)))
    return scored.select(
        "request_id",
        "status",
        "match_count",
        _prediction("mode_outcome", FALLBACK_OUTCOME).alias("predicted_outcome"),
        _prediction("mode_violation", FALLBACK_VIOLATION).alias("predicted_violation"),
    )


def predict_stop_outcomes(stops: DataFrame, requests: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One scored row per request, from the most frequent outcome and violation of identical past stops."""
    return score_requests(requests, cohort_table(stops, keys), keys)


def stop_moment_labels(requests: DataFrame) -> DataFrame:
    """Each request's stop time as ``hh:mm AM`` and date as ``March 05, 2024``."""
    return requests.select(
        "request_id",
        time_label(F.col("stop_time")).alias("time_label"),
        date_label(F.col("stop_date")).alias("date_label"),
    )


SUMMARY_TEMPLATE = (
    "Predicted violation: %s. Predicted stop outcome: %s. "
    "A %s year-old %s driver in %s was stopped at %s on %s (%s), and the stop %s. "
    "Stop duration: %s. Vehicle Number: %s."
)


def narrate_predictions(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """The plain-language summary of each matched or fallback request; null otherwise."""

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    search = F.when(F.col("search_conducted") == "1", F.lit("A search was conducted")).otherwise(
        F.lit("No search was conducted")
    )
    drugs = F.when(F.col("drugs_related_stop") == "1", F.lit("was drug-related")).otherwise(
        F.lit("was not drug-related")
    )
    summary = F.format_string(
        SUMMARY_TEMPLATE,
        text("predicted_violation"),
        text("predicted_outcome"),
        text("driver_age"),
        text("driver_gender"),
        text("country_name"),
        F.coalesce(time_label(F.col("stop_time")), F.lit("")),
        F.coalesce(date_label(F.col("stop_date")), F.lit("")),
        search,
        drugs,
        text("stop_duration"),
        text("vehicle_number"),
    )
    joined = requests.join(scored, "request_id")
    return joined.select(
        "request_id",
        "status",
        F.when(F.col("status").isin("matched", "fallback"), summary).alias("summary"),
    )
