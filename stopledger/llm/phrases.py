"""Mine word phrases that occur more often than chance, per language, by Toivonen's method.

A sample of the documents proposes phrases.  One pass over all documents then counts every proposed
phrase and the border around them: each phrase that is not proposed itself but whose two parts (without
its last and without its first word) are.  A frequent phrase has only frequent parts, so a phrase beyond
the border can matter only if one on the border turns out frequent.

That pass counts hashes, which are small to shuffle and can only make a phrase look more frequent.  The
expansion pass counts the phrases that look frequent by their text, and with them everything that can
follow from a failure on the border, at every length.  After it nothing is missed and every count is
exact, whatever the sample was.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.llm.word_hashes import LOWER, gram_hashes
from stopledger.operators.joins import broadcast_if_small
from stopledger.session import new_run_folder

#: Words of a phrase at most, and how often it has to occur.
MOST_WORDS = 5
LEAST_COUNT = 100
#: Share of documents that propose phrases, and the share of the expected count that they ask for there.
SAMPLE_SHARE = 0.1
SAMPLE_SLACK = 0.3
#: Bits that a filter has per phrase, and its size at most (a power of two): 16 MB, whatever the corpus.
BITS_PER_PHRASE = 32
MOST_FILTER_BITS = 27
#: Bits of a phrase's hash that are counted.
MARK = np.uint64((1 << 40) - 1)
#: Text that is counted at once; it is cut between sentences only.
PIECE_BYTES = 1 << 21
#: Counts that a task holds before it sums them up.
TASK_ROWS = 1 << 21
#: Scored phrases of one language that are ranked in one task.
RANKED_ROWS = 1 << 17

BORDER = b"."
_FOLD = LOWER.copy()
_FOLD[list(b".,;:!?\n\x0b\x0c\r")] = BORDER[0]
_FOLD = _FOLD.tobytes()

COUNTS = "lang string, phrase string, words int, count long"


class Filter(NamedTuple):
    """A set of phrases as bits: has every phrase that was put in, and few others."""

    bits: np.ndarray

    def has(self, marks: np.ndarray) -> np.ndarray:
        slots = marks & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def make_filter(phrases: DataFrame) -> Filter:
    """The filter of the phrases' ``mark`` column; its bits are put together on Spark."""
    size = min(MOST_FILTER_BITS, max(16, (BITS_PER_PHRASE * phrases.count()).bit_length()))
    slot = F.col("mark").bitwiseAND(F.lit((1 << size) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    used = phrases.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros((1 << size) // 64, np.uint64)
    bits[used["at"].to_numpy()] = used["bits"].to_numpy().view(np.uint64)
    return Filter(bits)


def pieces(texts: list[bytes], most: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """Words of the texts in lower case, with a border token wherever no phrase may cross."""
    data = BORDER.join(texts).translate(_FOLD)
    start = 0
    while start < len(data):
        end = data.find(BORDER, start + most)
        end = len(data) if end < 0 else end
        yield data[start:end].replace(BORDER, b" . ").split()
        start = end


class Piece(NamedTuple):
    """Some text as words: each word's number in ``names`` and its hash, and the places that are no border."""

    names: pa.Array
    words: np.ndarray
    hashes: np.ndarray
    places: np.ndarray


def number_words(tokens: list[bytes], seed: int) -> Piece:
    column = pa.array([*tokens, BORDER], pa.binary()).dictionary_encode()
    words = column.indices.to_numpy()
    hashes = np.array([xxhash.xxh64_intdigest(name, seed) for name in column.dictionary.to_pylist()], np.uint64)
    return Piece(column.dictionary, words, hashes[words], np.flatnonzero(words != words[-1]))


def _at_places(size: int, at: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """``marked``, which belongs to the places ``at``, for every place."""
    every = np.zeros(size, bool)
    every[at] = marked
    return every


def phrase_marks(piece: Piece, sizes: range, allowed: Filter) -> np.ndarray:
    """Hashes of all phrases with these numbers of words whose two parts are ``allowed``, repeats included."""
    at, found = piece.places, []
    for size in range(1, sizes.stop):
        marks = gram_hashes(piece.hashes, size)[at] & MARK
        if size in sizes:
            found.append(marks)
        may = _at_places(len(piece.words), at, allowed.has(marks))
        at = np.flatnonzero(may[:-1] & may[1:])
    return np.concatenate(found)


def phrase_texts(piece: Piece, most_words: int, allowed: Filter, frequent: Filter) -> Iterator[tuple[int, pa.Array]]:
    """Number of words and texts of the phrases that can be frequent, repeats included.

    These are the phrases that ``phrase_marks`` found with ``allowed`` and whose hash is ``frequent``,
    and those that it did not look at although all their parts can be frequent.
    """
    at = piece.places
    seen = np.ones(len(at), bool)
    for size in range(1, most_words + 1):
        marks = gram_hashes(piece.hashes, size)[at] & MARK
        can = ~seen | frequent.has(marks)
        begin = at[can]
        yield size, pc.binary_join_element_wise(*[piece.names.take(pa.array(piece.words[begin + i])) for i in range(size)], b" ")
        may = _at_places(len(piece.words), at, can)
        proposed = _at_places(len(piece.words), at, seen & allowed.has(marks))
        at = np.flatnonzero(may[:-1] & may[1:])
        seen = proposed[at] & proposed[at + 1]


def _pieces_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Piece]]:
    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            seed = xxhash.xxh64_intdigest(lang.encode())
            for tokens in pieces(batch.column(1).filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()):
                yield lang, number_words(tokens, seed)


def count_marks(docs: DataFrame, sizes: range, allowed: Filter, least: int) -> DataFrame:
    """The ``mark`` of every phrase that occurs ``least`` times, and of few others."""
    shared = docs.sparkSession.sparkContext.broadcast(allowed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, piece in _pieces_by_language(batches):
            marks, counts = np.unique(phrase_marks(piece, sizes, shared.value), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(counts)], ["mark", "count"])

    found = docs.mapInArrow(run, "mark long, count long")
    return found.groupBy("mark").agg(F.sum("count").alias("count")).where(F.col("count") >= least).select("mark")


def _sum_counts(counted: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(counted).group_by(["lang", "phrase", "words"]).aggregate([("count", "sum")])
    return summed.rename_columns({"count_sum": "count"}).select(["lang", "phrase", "words", "count"])


def count_texts(docs: DataFrame, most_words: int, allowed: Filter, frequent: Filter) -> DataFrame:
    """Exact counts per language of the phrases that can be frequent; a row with no words has the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast((allowed, frequent))
    names = ["lang", "phrase", "words", "count"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, rows = [], 0
        for lang, piece in _pieces_by_language(batches):
            found = [(0, pa.array([""]), pa.array([len(piece.places)]))]
            for size, texts in phrase_texts(piece, most_words, *shared.value):
                values = pc.value_counts(texts)
                found.append((size, values.field(0).cast(pa.string()), values.field(1)))
            for size, texts, counts in found:
                same = [pa.repeat(pa.scalar(lang), len(texts)), texts, pa.repeat(pa.scalar(size, pa.int32()), len(texts)), counts]
                counted.append(pa.table(same, names))
                rows += len(texts)
            if rows > TASK_ROWS:
                counted = [_sum_counts(counted)]
                rows = len(counted[0])
                if rows > TASK_ROWS // 2:
                    yield from counted.pop().to_batches()
                    rows = 0
        if counted:
            yield from _sum_counts(counted).to_batches()

    return docs.mapInArrow(run, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def propose(sample: DataFrame, most_words: int, least: int) -> Filter:
    """Phrases with at least ``least`` occurrences in the sample, one length after the other.

    The longest phrases need no proposal, since none goes beyond them.
    """
    spark = sample.sparkSession
    folder = new_run_folder(spark, "proposed_phrases")
    proposed = Filter(np.zeros(1, np.uint64))
    for size in range(1, most_words):
        count_marks(sample, range(size, size + 1), proposed, least).write.parquet(f"{folder}/words={size}")
        proposed = make_filter(spark.read.parquet(folder))
    return proposed


def frequent_phrases(
    docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, share: float = SAMPLE_SHARE, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """Every phrase of up to ``most_words`` words that occurs ``least`` times in a language: ``lang``, ``phrase``, ``words``, ``count``.

    The row with no words has the number of all words of the language.  Languages without a name
    count together as ``und``; null and empty texts have no words, and repeated rows count each time.
    The result is exact for any sample; ``share`` only decides how much is counted.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "frequent_phrases")
    language, content = F.col(f"`{lang}`").cast("string"), F.col(f"`{text}`").cast("string")
    docs = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), content.alias("text")).where("text is not null")
    docs.sample(share, seed=7).write.parquet(f"{folder}/sample")
    sample = spark.read.schema("lang string, text string").parquet(f"{folder}/sample")
    proposed = propose(sample, most_words, max(2, round(least * share * SAMPLE_SLACK)))

    count_marks(docs, range(1, most_words + 1), proposed, least).write.parquet(f"{folder}/marks")
    frequent = make_filter(spark.read.parquet(f"{folder}/marks"))
    counts = count_texts(docs, most_words, proposed, frequent)
    counts.where((F.col("words") == 0) | (F.col("count") >= least)).write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent")


def _part(start: int | Column, length: Column) -> Column:
    return F.array_join(F.slice("split", start, length), " ")


def collocations(frequent: DataFrame, least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language by how much more often they occur than their parts would by chance.

    A phrase of several words is cut in two at every place; ``l`` and ``r`` count its parts, ``a``
    itself and ``n`` all words, and its ``score`` is the lowest ``floor(1000 * a * n / (l * r))``,
    ties going to the earliest cut.  A phrase that never occurs outside a longer one is left out.
    ``rank`` starts at 1 per language; ties in score go to the more frequent and then the smaller phrase.
    """
    spark = frequent.sparkSession
    folder = new_run_folder(spark, "collocations")
    total = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    counts = frequent.where((F.col("words") > 0) & (F.col("count") >= least))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ", -1).alias("split"))

    inside = phrases.where("words > 2").select("lang", "split", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inside = inside.select("lang", "split", "a", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = inside.groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = own.select("lang", "phrase", "a", "words", "split", cut).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")
    )
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(broadcast_if_small(total, 10_000), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    lowest.select("lang", "phrase", "best.*").write.parquet(folder)

    stored = spark.read.parquet(folder)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = stored.count() // RANKED_ROWS + 1
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    ahead = stored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
