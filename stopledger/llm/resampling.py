"""Draw documents that resemble a target text collection, by importance resampling.

Words and word runs of both collections are counted in a fixed number of hash buckets.  A bucket's gain
says how much more common it is in the target; a document's weight is the sum of its features' gains.
Adding Gumbel noise to the weights and taking the highest scores draws documents without replacement
with chances in proportion to their importance.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns
from stopledger.llm.word_hashes import ALPHANUMERIC, LOWER
from stopledger.session import new_run_folder

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Text that is split at once; a longer one is cut between words.
PIECE_BYTES = 1 << 20

#: Lower-cases A-Z and turns every byte that is not part of a word into a space; UTF-8 stays whole.
_TABLE = np.where(ALPHANUMERIC[LOWER], LOWER, ord(" ")).astype(np.uint8).tobytes()
_PART_BITS = 33

FEATURES = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])


def split_pieces(text: bytes, most: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece."""
    data, start = text.translate(_TABLE), 0
    while start < len(data):
        end = data.find(b" ", start + most)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def run_hashes(words: list[bytes], most_words: int) -> Counter:
    """CRC-32 of every run of up to ``most_words`` words; each run extends the checksum of a shorter one."""
    hashes = list(map(zlib.crc32, words))
    counts = Counter(hashes)
    for size in range(1, most_words):
        hashes = [zlib.crc32(word, zlib.crc32(b" ", seed)) for seed, word in zip(hashes, words[size:])]
        counts.update(hashes)
    return counts


def text_features(text: bytes, most_words: int = 1) -> tuple[int, Counter]:
    """Number of words of a text, and its features by hash, repeats counted."""
    n_words, counts, tail = 0, Counter(), []
    for words in split_pieces(text):
        n_words += len(words)
        counts.update(run_hashes(tail + words, most_words))
        if tail:
            counts.subtract(run_hashes(tail, most_words))
        tail = (tail + words)[len(tail) + len(words) - most_words + 1 :] if most_words > 1 else []
    return n_words, counts


def bucket_counts(docs: DataFrame, text: str = "text", most_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket; every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                _, counts = text_features((value.as_py() or "").encode(), most_words)
                np.add.at(total, np.fromiter(counts, np.int64, len(counts)) % buckets, np.fromiter(counts.values(), np.int64, len(counts)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    found = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "bucket long, features long")
    sums = found.groupBy("bucket").agg(F.sum("features").alias("features")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy()] = sums["features"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of a bucket's share in the target to that in the source, one added to each bucket."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    keep: list[str],
    percent: int,
    seed: int,
    key: str = "doc_id",
    text: str = "text",
    most_words: int = 1,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``doc``, ``n_features``, ``weight``, ``score`` and ``rank`` per row; rows that are not drawn have no rank.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn: those
    with the highest scores, ties going to the smaller ``key`` (none first).  Null and empty texts
    have no features and weight 0.  Repeated rows count and rank one by one.  An empty target leaves
    every document's weight to how rare its words are.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "resampling")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, text, most_words, buckets), bucket_counts(target, text, most_words, buckets)))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for value in texts:
            n_words, counts = text_features((value.as_py() or "").encode(), most_words)
            times = np.fromiter(counts.values(), np.int64, len(counts))
            rows.append((n_words, times.sum(), times @ gains.value[np.fromiter(counts, np.int64, len(counts)) % buckets]))
        return [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))]

    number = F.col(f"doc.`{key}`")
    weighed = add_columns(docs, weigh, FEATURES, list(dict.fromkeys([*keep, key])), text).withColumn("score", F.col("weight") + gumbel_noise(number, seed))
    weighed.write.parquet(f"{folder}/weighed")
    stored = spark.read.schema(weighed.schema).parquet(f"{folder}/weighed")

    able = F.col("n_words") >= least_words
    drawn = percent * stored.where(able).count() // 100
    ranked = _in_order(stored.where(able), number, percent, drawn, folder)
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    rest = stored.where(~able).withColumn("place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.struct(*[F.col(f"doc.`{c}`") for c in keep]).alias("doc"), "n_features", "weight", "score", rank.alias("rank"))


def _in_order(rows: DataFrame, key: Column, percent: int, drawn: int, folder: str) -> DataFrame:
    """The rows with their ``place`` by descending score, numbered at least down to ``drawn``.

    Only rows near or above the last drawn score are sorted.  Spark deals them out by ranges of the
    order and numbers each range; the ranges' sizes, one number per range, then give the places.
    """
    spark = rows.sparkSession
    share = max(0.0, 1 - percent / 100 - 0.001)
    bound = rows.agg(F.percentile_approx("score", F.lit(share), F.lit(10_000))).first()[0]
    top = F.col("score") >= F.lit(bound)
    if bound is None or rows.where(top).count() < drawn:
        top = F.lit(True)
    order = [F.desc("score"), key.asc_nulls_first()]
    ordered = rows.where(top).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered.write.parquet(f"{folder}/ordered")
    stored = spark.read.schema(ordered.schema).parquet(f"{folder}/ordered")
    part = F.shiftright("at", _PART_BITS).alias("part")
    sizes = sorted(stored.groupBy(part).count().collect())
    before = np.cumsum([0, *[size for _, size in sizes]]).tolist()
    starts = spark.createDataFrame([(p, start) for (p, _), start in zip(sizes, before)], "part long, start long")
    place = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << _PART_BITS) - 1)) + 1
    placed = stored.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("place", place).drop("at", "part", "start")
    return placed.unionByName(rows.where(~top).withColumn("place", F.lit(None).cast("long")))
