"""Turn submitted entry forms into ledger rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.operators.prediction import FLAG_FIELDS, validate_requests
from stopledger.schema import LEDGER_SCHEMA


def first_submissions(requests: DataFrame, seconds: int = 30) -> DataFrame:
    """Forms that are no resend: no earlier-numbered equal form came at most ``seconds`` before.

    Equal forms meet in slots of ``seconds``: each form joins its own slot and, as a possible
    original, the next one.  A form that is sent all day long is therefore spread over the day's slots.
    """
    micros = seconds * 1_000_000
    sent = F.unix_micros("submitted_at")
    answers = [c for c in requests.columns if c not in ("request_id", "submitted_at")]
    slots = requests.withColumn("_sent", sent).withColumn("_own", F.floor(F.col("_sent") / micros))
    slots = slots.withColumn("_slot", F.explode(F.array(F.col("_own"), F.col("_own") + 1)))
    before = Window.partitionBy(*answers, "_slot").orderBy("_sent").rangeBetween(-micros, 0)
    return (
        slots.withColumn("_first", F.min("request_id").over(before))
        # In its own slot a form sees the originals of the slot before, too.
        .where("_slot = _own and _first = request_id")
        .select(*requests.columns)
    )


def form_stops(requests: DataFrame, resend_seconds: int = 30) -> DataFrame:
    """The ledger rows of valid forms, resends left out, with their ``request_id``.

    Text stays as typed.  Violation, outcome and arrest stay null: the form does not ask for them.
    """
    valid = validate_requests(requests).where("is_valid").select("request_id")
    forms = first_submissions(requests, resend_seconds).join(valid, "request_id", "left_semi")
    known = {
        **{flag: F.col(flag) == "1" for flag in FLAG_FIELDS},
        **{name: F.nullif(F.col(name), F.lit("")) for name in ("search_type", "vehicle_number")},
        "driver_age_raw": F.col("driver_age"),
    }
    columns = [
        known.get(f.name, F.col(f.name) if f.name in requests.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LEDGER_SCHEMA.fields
    ]
    return forms.select("request_id", *columns)
