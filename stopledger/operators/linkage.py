"""Find single stops that were entered twice with slightly different details.

Candidates agree in what two entries of one stop rarely both get wrong: either day, time and county, or
day, county and plate at nearly the same time.  How much the other details count is learned from the
candidates themselves (Fellegi and Sunter's model, fitted by expectation maximisation): a detail weighs
more the rarer it agrees by chance and the more reliably it is copied.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopledger.schema import PLACEHOLDER_PLATE

#: Entries of one vehicle on one day belong together only within so many seconds.
NEAR_SECONDS = 900
#: Pairs from this probability on are listed.
SURE_FROM = 0.9
#: Candidates that the chance agreement of all entries counts for in learning.
PRIOR_PAIRS = 20.0
#: Pairs of unrelated entries that show how often details agree by chance.
CHANCE_PAIRS = 50_000
DETAILS = [
    "vehicle_number", "driver_age", "driver_gender", "driver_race", "violation_raw", "violation", "search_conducted",
    "search_type", "stop_outcome", "is_arrested", "stop_duration", "drugs_related_stop",
]


def _agreement(name: str) -> Column:
    """0 if either value is missing, 1 if they differ, 2 if they are alike, 3 if they are equal."""
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    alike = {"vehicle_number": F.levenshtein(a.cast("string"), b.cast("string"), 2) >= 0, "driver_age": F.abs(a.try_cast("int") - b.try_cast("int")) <= 1}
    level = F.when(a.isNull() | b.isNull(), F.lit("0")).when(a == b, F.lit("3"))
    return (level.when(alike[name], F.lit("2")) if name in alike else level).otherwise(F.lit("1"))


def _entry() -> Column:
    """What is compared of an entry; details that are only equal or not travel as hashes, which are small."""
    hashed = [F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name) for name in DETAILS if name not in ("vehicle_number", "driver_age")]
    return F.struct(*hashed, "driver_age", "stop_time", "stop_id", "vehicle_number")


def _pattern() -> Column:
    """How every detail of the entries ``a`` and ``b`` agrees."""
    return F.concat(*[_agreement(name) for name in DETAILS])


def _with_earlier(placed: DataFrame, way: str, keys: dict[str, Column], window: Callable[[WindowSpec], WindowSpec]) -> DataFrame:
    """Pairs of entries with equal ``keys``: each entry with those that the window shows it."""
    frame = window(Window.partitionBy("stop_date", "country_name", *keys))
    seen = placed.withColumns({**keys, "stop_time": F.col("b.stop_time"), "stop_id": F.col("b.stop_id")}).select("b", F.collect_list("b").over(frame).alias("seen"))
    pairs = seen.select("b", F.explode("seen").alias("a"))
    # Entries of one second see each other.
    once = (F.col("a.stop_time") < F.col("b.stop_time")) | (F.col("a.stop_id") < F.col("b.stop_id"))
    ids = [F.col("a.stop_id"), F.col("b.stop_id")]
    return pairs.where(once & (ids[0] != ids[1])).select(
        F.least(*ids).alias("stop_id_a"), F.greatest(*ids).alias("stop_id_b"), _pattern().alias("pattern"), F.lit(way).alias("way")
    )


def candidates(entries: DataFrame) -> DataFrame:
    """Pairs by ``way``: of the same moment and county, or of one vehicle within ``NEAR_SECONDS``.

    The placeholder plate is no vehicle; there the driver and the outcome have to agree as well.
    Both ways compare entries of one day and county, so entries are shuffled once, by these, and
    sorted where they are.
    """
    known = entries.where(F.col("stop_date").isNotNull() & F.col("country_name").isNotNull() & F.col("stop_time").isNotNull())
    placed = known.select("stop_date", "country_name", _entry().alias("b")).repartition("stop_date", "country_name")
    same_moment = _with_earlier(
        placed, "moment", {"moment": F.col("b.stop_time")}, lambda w: w.orderBy("stop_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    plate = F.col("b.vehicle_number")
    details = [f"b.{name}" for name in ("driver_age", "driver_gender", "driver_race", "stop_outcome", "violation_raw")]
    # An entry without a plate stays alone.
    driver = F.when(plate == PLACEHOLDER_PLATE, F.xxhash64(*details)).when(plate.isNull(), F.col("b.stop_id")).otherwise(0)
    same_vehicle = _with_earlier(
        placed, "vehicle", {"plate": plate, "driver": driver}, lambda w: w.orderBy("stop_time").rangeBetween(-NEAR_SECONDS, Window.currentRow)
    )
    return same_moment.unionByName(same_vehicle)


def learn_match_probabilities(patterns: list[tuple[str, int]], chance: list[tuple[str, int]], rounds: int = 200) -> dict[str, float]:
    """Probability that candidates with a pattern of agreements are one stop.

    ``patterns`` counts the candidates and ``chance`` pairs that have nothing to do with each other;
    the latter only steady what is learned about candidates that are two stops.
    """
    if not patterns:
        return {}

    def levels(rows: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        found = np.array([[int(level) for level in pattern] for pattern, _ in rows] or np.zeros((0, len(DETAILS))), np.int64)
        return np.eye(4)[found][:, :, 1:], np.array([count for _, count in rows], float)

    shown, count = levels(patterns)
    by_chance, chance_count = levels(chance)
    prior = np.einsum("i,ijk->jk", chance_count, by_chance) + 0.5
    prior = PRIOR_PAIRS * prior / prior.sum(axis=1, keepdims=True)
    other, same, share = prior / PRIOR_PAIRS, np.tile([0.04, 0.06, 0.9], (len(DETAILS), 1)), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + np.einsum("ijk,jk->i", shown, np.log(same) - np.log(other))
        match = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = ((match @ count) + 1) / (count.sum() + 2)
        same = np.einsum("i,ijk->jk", match * count, shown) + np.array([0.4, 0.6, 9.0])
        other = np.einsum("i,ijk->jk", (1 - match) * count, shown) + prior
        same, other = same / same.sum(axis=1, keepdims=True), other / other.sum(axis=1, keepdims=True)
    return {pattern: float(p) for (pattern, _), p in zip(patterns, match)}


def stops_entered_twice(entries: DataFrame, sure_from: float = SURE_FROM) -> DataFrame:
    """Pairs of entries (one row per ``stop_id``) judged to be one stop, with their ``match_probability``.

    What is learned travels as one row per pattern of agreements, whatever the size of the ledger.
    Candidates are found twice, to learn from and to judge, because in a busy ledger most meet by
    chance and are too many to store.
    """
    spark = entries.sparkSession
    found = candidates(entries)
    total = entries.count()
    drawn = F.pmod(F.xxhash64("stop_id", F.lit("strangers")), F.lit(max(1, total // 2)))
    strangers = entries.select(drawn.alias("draw"), _entry().alias("a")).where(F.col("draw") < CHANCE_PAIRS)
    met = strangers.join(strangers.withColumnRenamed("a", "b"), "draw").where("a.stop_id < b.stop_id")
    chance = [tuple(r) for r in met.groupBy(_pattern().alias("pattern")).count().collect()]
    counted = found.groupBy("way", "pattern").count().collect()
    learned = []
    for way in ("moment", "vehicle"):
        own = sorted((r["pattern"], r["count"]) for r in counted if r["way"] == way)
        learned += [(way, pattern, p) for pattern, p in learn_match_probabilities(own, chance).items() if p >= sure_from]
    sure = spark.createDataFrame(learned, "way string, pattern string, match_probability double")
    judged = found.join(F.broadcast(sure), ["way", "pattern"])
    return judged.groupBy("stop_id_a", "stop_id_b").agg(F.max("match_probability").alias("match_probability"))
