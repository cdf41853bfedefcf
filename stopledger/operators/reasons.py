"""Search reasons that are given together, by frequent-itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.functions import percent, strip_spaces
from stopledger.sources.ledger_store import write_snapshot


def search_reasons_together(stops: DataFrame, folder: str, least_percent: int = 1) -> DataFrame:
    """Sets of two or more reasons that at least ``least_percent`` of the searches with a reason have together.

    Searches with the same reasons are counted first.  Sets then grow by one reason at a time, and only
    sets that are frequent themselves grow further, since no larger set occurs more often.  ``lift``
    compares a set with how often its reasons would meet if they had nothing to do with each other.
    """
    parts = F.transform(F.split("search_type", ","), strip_spaces)
    reasons = F.array_sort(F.array_distinct(F.filter(parts, lambda part: part != "")))
    searches = stops.where("search_type is not null").select(reasons.alias("reasons")).where(F.size("reasons") > 0)
    counted = write_snapshot(searches.groupBy("reasons").agg(F.count(F.lit(1)).alias("stops")), f"{folder}/searches")
    total = counted.agg(F.coalesce(F.sum("stops"), F.lit(0))).first()[0]

    grown = counted.select("reasons", "stops", F.explode("reasons").alias("last")).withColumn("chosen", F.array("last"))
    size, levels = 1, []
    while True:
        grown = write_snapshot(grown, f"{folder}/grown_{size}")
        frequent = grown.groupBy("chosen").agg(F.sum("stops").alias("stops")).where(F.col("stops") * 100 >= F.lit(total * least_percent))
        levels.append(write_snapshot(frequent, f"{folder}/frequent_{size}"))
        if levels[-1].isEmpty():
            break
        kept = grown.join(levels[-1].select("chosen"), "chosen", "left_semi")
        further = F.explode(F.filter("reasons", lambda reason: reason > F.col("last"))).alias("next")
        grown = kept.select("reasons", "stops", "chosen", further).select(
            "reasons", "stops", F.col("next").alias("last"), F.array_append("chosen", F.col("next")).alias("chosen")
        )
        size += 1

    together = levels[1] if len(levels) > 1 else levels[0]
    for level in levels[2:]:
        together = together.unionByName(level)
    single = levels[0].select(F.col("chosen")[0].alias("reason"), (F.col("stops") / F.lit(total)).alias("share"))
    by_chance = together.select("chosen", "stops", F.explode("chosen").alias("reason")).join(single, "reason").groupBy("chosen", "stops").agg(F.product("share").alias("chance"))
    return by_chance.select(
        F.array_join("chosen", ",").alias("reasons"),
        "stops",
        percent(F.col("stops"), F.lit(total)).alias("share_percentage"),
        (F.col("stops") / F.lit(total) / F.col("chance")).alias("lift"),
    )
