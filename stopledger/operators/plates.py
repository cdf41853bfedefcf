"""Plates that are one typing error apart, found through equal keys instead of comparing all pairs.

Two plates that differ by one error become equal when one character is left out of either, or of the
longer one only.  So each plate has one key per character left out, and one for the whole plate.  Keys
are hashes and small to shuffle; plates that share one are then compared as text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.functions import strip_spaces
from stopledger.operators.vehicles import earliest_loads
from stopledger.schema import PLACEHOLDER_PLATE
from stopledger.session import new_run_folder
from stopledger.sources.ledger_store import write_snapshot

_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ-"


def stop_plates(stops: DataFrame) -> DataFrame:
    """``stop_id`` and ``plate`` of the earliest load of every stop with a real plate.

    Plates lose surrounding white space; a-z become upper case and inner spaces hyphens.
    """
    plate = F.translate(strip_spaces(F.col("vehicle_number")), _SMALL, _LARGE)
    plates = earliest_loads(stops, ["vehicle_number"]).select("stop_id", plate.alias("plate"))
    return plates.where((F.col("plate") != "") & (F.col("plate") != PLACEHOLDER_PLATE))


def mistyped_plates(plates: DataFrame) -> DataFrame:
    """Pairs of different plates one error apart, with the number of stops of each, from ``stop_plates``."""
    counts = plates.groupBy("plate").agg(F.count(F.lit(1)).alias("stops"))
    counts = write_snapshot(counts, f"{new_run_folder(plates.sparkSession, 'plate_counts')}/plates")
    plate, at, size = F.col("plate"), F.col("at"), F.char_length(F.col("plate"))
    every = counts.select("plate", "stops", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    # Leaving out any of several equal neighbours gives the same text: only the last one counts.
    last = F.substring(plate, at, F.lit(1)) != F.substring(plate, at + 1, F.lit(1))
    left = F.when(at == 0, plate).otherwise(F.concat(F.substring(plate, F.lit(1), at - 1), F.substring(plate, at + 1, size)))
    keys = every.where((at == 0) | last).select(F.xxhash64(left).alias("key"), "plate", "stops", "at")

    a, b = keys.toDF("key", "plate_a", "stops_a", "a_at"), keys.toDF("key", "plate_b", "stops_b", "b_at")
    one, other, at = F.col("plate_a"), F.col("plate_b"), F.col("a_at")
    swapped = F.concat(
        F.substring(one, F.lit(1), at - 1), F.substring(one, at + 1, F.lit(1)), F.substring(one, at, F.lit(1)), F.substring(one, at + 2, F.char_length(one))
    )
    # A pair shares one key, or two if neighbours are swapped; then only one of them gives the place.
    # Both sides keep the same columns, so the keys are shuffled once for both.
    one_error = (F.levenshtein(one, other, 1) == 1) | ((at > 0) & (F.col("b_at") > 0) & (swapped == other))
    return a.join(b, "key").where((one < other) & one_error).select("plate_a", "plate_b", "stops_a", "stops_b")
