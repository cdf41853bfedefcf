"""Find stops by the words in the officers' notes.

An inverted index has one row per word and note, sorted by word and stop and cut into ranges of equal
size.  A search reads only the row groups that can hold its words, and a word that is in most notes is
spread over many ranges.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopledger.operators.duplicates import dedup_stops
from stopledger.sources.ledger_store import write_snapshot

#: A word: an unbroken run of letters and digits.
WORD = r"[\p{L}\p{Nd}]+"
#: Words of the notes for each range of the index, which one task sorts.
RANGE_WORDS = 1 << 20
#: Stops of one search that are ranked in one task before the best of all are.
RANKED_STOPS = 1 << 20


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), F.lit(1))


def index_notes(stops: DataFrame, folder: str) -> None:
    """Write the index of the notes of every stop's earliest load to ``folder``.

    ``notes`` has each note with its number of words, and ``words`` how often each word occurs in each note.
    """
    notes = dedup_stops(stops.select("stop_id", "loaded_at", "violation_raw")).where("violation_raw is not null").drop("loaded_at")
    stored = write_snapshot(notes.withColumn("length", F.size(words_of(F.col("violation_raw")))), f"{folder}/notes")
    # A note's words are counted inside its row, which needs no shuffle.
    split = stored.select("stop_id", "length", words_of(F.col("violation_raw")).alias("all"))
    found = split.select("stop_id", "length", "all", F.explode(F.array_distinct("all")).alias("word"))
    times = F.size(F.filter("all", lambda other: other == F.col("word"))).cast("long")
    total = stored.agg(F.sum("length")).first()[0] or 0
    ranges = found.select("word", "stop_id", "length", times.alias("times")).repartitionByRange(total // RANGE_WORDS + 1, "word", "stop_id")
    ranges.sortWithinPartitions("word", "stop_id").write.parquet(f"{folder}/words")


def search_notes(spark: SparkSession, folder: str, searches: list[str], top: int = 10) -> DataFrame:
    """The ``top`` notes per search text by BM25 score, from an index written by ``index_notes``.

    A rare word counts more than a frequent one, further occurrences count less than the first, and
    long notes count less than short ones.  Case and word order don't matter.  Ties go to the smaller
    ``stop_id``; a search text without a word in any note has no rows.
    """
    notes = spark.read.parquet(f"{folder}/notes")
    texts = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search_text string")
    wanted = texts.select("search_text", F.explode(F.array_distinct(words_of(F.col("search_text")))).alias("word"))
    words = sorted({row.word for row in wanted.collect()})
    hits = spark.read.schema("word string, stop_id long, length int, times long").parquet(f"{folder}/words").where(F.col("word").isin(words))

    total, mean = notes.agg(F.count(F.lit(1)), F.avg("length")).first()
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("notes"))
    rarity = F.log(1 + (F.lit(total) - F.col("notes") + 0.5) / (F.col("notes") + 0.5))
    weights = wanted.join(spread, "word").select("search_text", "word", rarity.alias("rarity"))
    frequency = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(mean or 1.0))
    # As many rows as the search texts have words.
    scored = hits.join(F.broadcast(weights), "word").groupBy("search_text", "stop_id").agg(F.round(F.sum(F.col("rarity") * frequency), 6).alias("score"))

    order = [F.desc("score"), F.asc("stop_id")]
    part = F.pmod(F.xxhash64("stop_id"), F.lit(total // RANKED_STOPS + 1))
    ahead = scored.withColumn("place", F.row_number().over(Window.partitionBy("search_text", part).orderBy(*order))).where(F.col("place") <= top)
    best = ahead.withColumn("place", F.row_number().over(Window.partitionBy("search_text").orderBy(*order))).where(F.col("place") <= top)
    # At most ``top`` rows per search text.
    return notes.join(F.broadcast(best), "stop_id").select("search_text", "place", "stop_id", "score", "violation_raw")
