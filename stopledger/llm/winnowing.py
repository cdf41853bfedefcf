"""Find benchmark passages in documents by winnowed fingerprints.

Of every run of ``WINDOW`` word k-grams only the one with the smallest hash is a fingerprint.  A
passage of ``SPAN_WORDS`` words that a document shares with a benchmark item fills one such run in
both, so both have the same fingerprint; no shared passage is missed.  Fingerprints are stored with the
words around them.  Those of documents are joined with the benchmark's, and every hit is extended to
both sides word by word; it counts when it reaches ``SPAN_WORDS`` words.

Some passages are looked up whole, by a hash of all their words: items shorter than a span, and the
spans around a fingerprint that the benchmark has in very many surroundings, each of which a hit would
otherwise have to be compared with.  Both sides are computed in the tasks that read them, so neither
has to fit on one machine.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns, binary_lists, slices, text_bytes
from stopledger.llm.word_hashes import ALPHANUMERIC, LOWER, SpanHasher, covered, gram_hashes, split_words
from stopledger.session import new_run_folder

#: Words that a document must share with an item in a row; a shorter item must occur whole.
SPAN_WORDS = 10
GRAM_WORDS = 4
WINDOW = SPAN_WORDS - GRAM_WORDS + 1
#: Words stored on either side of a fingerprint: as many as a span can have there.
SIDE = SPAN_WORDS - GRAM_WORDS
NEAR = SIDE + GRAM_WORDS + SIDE
#: Surroundings that a hit is compared with; a fingerprint with more is replaced by its whole spans.
MOST_SURROUNDINGS = 64
#: The filter of benchmark fingerprints has at most two to this power bits.
MOST_FILTER_BITS = 27
#: Stand for words beyond the end of a text, and differ so that a hit never extends over it.
DOCUMENT_EDGE, ITEM_EDGE = 0, 1

#: ``size`` is the number of words of a passage that is looked up whole, and 0 for a fingerprint.
SEED = T.StructType(
    [T.StructField("mark", T.LongType()), T.StructField("start", T.LongType()), T.StructField("size", T.LongType()), T.StructField("near", T.BinaryType())]
)
DOCUMENT_SEEDS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("seeds", T.ArrayType(SEED))])
ITEM_SEEDS = T.StructType([T.StructField("seeds", T.ArrayType(SEED))])
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

Wanted = Callable[[np.ndarray], np.ndarray]


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of each row (one more at the end)."""
    words = split_words(LOWER[data], starts, ALPHANUMERIC)
    return SpanHasher(data, fold=LOWER)(words.start, words.end), words.first


def fingerprints(words: np.ndarray, row: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the smallest k-gram (the first of equal ones) of every span within one row."""
    spans = len(words) - SPAN_WORDS + 1
    if spans <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = gram_hashes(words, GRAM_WORDS)
    smallest = grams[:spans].copy()
    for shift in range(1, WINDOW):
        np.minimum(smallest, grams[shift : shift + spans], out=smallest)
    span = np.flatnonzero((row[:spans] == row[SPAN_WORDS - 1 :]) & wanted(smallest))
    at = np.unique(span + np.argmin(grams[span[:, None] + np.arange(WINDOW)], axis=1))
    return at, grams[at]


def _surroundings(words: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray, edge: int) -> np.ndarray:
    """The words around each fingerprint, one line of ``NEAR`` hashes each."""
    place = at[:, None] + np.arange(-SIDE, GRAM_WORDS + SIDE)
    inside = (place >= first[row[at]][:, None]) & (place < first[row[at] + 1][:, None])
    return np.where(inside, words[np.clip(place, 0, max(0, len(words) - 1))], np.uint64(edge))


def _seeds(words: np.ndarray, first: np.ndarray, sizes: list[int], wanted: Wanted, edge: int, only_whole_rows: bool) -> pa.Array:
    """Per row its wanted fingerprints and its passages of the given sizes; those of items are whole rows."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    at, mark = fingerprints(words, row, wanted)
    near = _surroundings(words, first, row, at, edge)
    found = [(row[at], mark, at - first[row[at]], np.zeros(len(at), np.int64))]
    for size in sizes:
        hashes = gram_hashes(words, size)
        own = row[: len(hashes)] == row[size - 1 :] if len(hashes) else np.zeros(0, bool)
        if only_whole_rows:
            own = own & (counts[row[: len(hashes)]] == size)
        at = np.flatnonzero(own & wanted(hashes))
        found.append((row[at], hashes[at], at - first[row[at]], np.full(len(at), size)))
    row, mark, start, size = [np.concatenate(c) for c in zip(*found)]
    # Fingerprints stand in the order of their rows already, so a stable sort keeps ``near`` in step.
    order = np.argsort(row, kind="stable")
    fields = [pa.array(c[order].view(np.int64)) for c in (mark, start, size)]
    values = pa.StructArray.from_arrays([*fields, binary_lists(near.ravel(), np.where(size[order] == 0, NEAR, 0))], SEED.names)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(len(counts) + 1)), pa.int32()), values)


def _all(marks: np.ndarray) -> np.ndarray:
    return np.ones(len(marks), bool)


def item_seeds(texts: pa.Array) -> list[pa.Array]:
    """Every fingerprint of benchmark items; an item shorter than a span is one passage."""
    data, starts = text_bytes(texts)
    parts = [_seeds(np.zeros(0, np.uint64), np.zeros(1, np.int64), [], _all, ITEM_EDGE, True)]
    for a, b in slices(starts):
        words, first = _word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        parts.append(_seeds(words, first, list(range(1, SPAN_WORDS)), _all, ITEM_EDGE, True))
    return [pa.concat_arrays(parts)]


def _slots(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of each mark in a filter of ``2**bits`` bits, by its low bits: the high ones are mostly zero."""
    low = marks & np.uint64((1 << bits) - 1)
    return (low >> np.uint64(3)).astype(np.int64), (low & np.uint64(7)).astype(np.uint8)


def document_seeds(texts: pa.Array, sizes: list[int], known: np.ndarray) -> list[pa.Array]:
    """Words per document, and its fingerprints and passages that are in the filter ``known``."""
    bits = (8 * len(known)).bit_length() - 1

    def wanted(marks: np.ndarray) -> np.ndarray:
        byte, bit = _slots(marks, bits)
        return (known[byte] >> bit) & 1 > 0

    data, starts = text_bytes(texts)
    n_words = [np.zeros(0, np.int64)]
    parts = [_seeds(np.zeros(0, np.uint64), np.zeros(1, np.int64), [], wanted, DOCUMENT_EDGE, False)]
    for a, b in slices(starts):
        words, first = _word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        n_words.append(np.diff(first))
        parts.append(_seeds(words, first, sizes, wanted, DOCUMENT_EDGE, False))
    return [pa.array(np.concatenate(n_words), pa.int64()), pa.concat_arrays(parts)]


def _near_words(column: pa.Array) -> np.ndarray:
    return text_bytes(column)[0].view(np.uint64).reshape(-1, NEAR)


def _reach(same: np.ndarray) -> np.ndarray:
    """How many words agree before the first that does not."""
    return np.logical_and.accumulate(same, axis=1).sum(axis=1)


def extend_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend every hit while the words on both sides agree; hits that stay shorter than a span go."""
    for batch in batches:
        start, size = batch["start"].to_numpy().copy(), batch["size"].to_numpy()
        end = start + size
        seed = np.flatnonzero(size == 0)
        same = _near_words(batch["near"]) == _near_words(batch["item_near"])
        start[seed] -= _reach(same[:, SIDE - 1 :: -1])
        end[seed] += GRAM_WORDS + _reach(same[:, SIDE + GRAM_WORDS :])
        long_enough = np.ones(len(start), bool)
        long_enough[seed] = same[:, SIDE : SIDE + GRAM_WORDS].all(axis=1) & (end[seed] - start[seed] >= SPAN_WORDS)
        hits = pa.RecordBatch.from_arrays([batch["row"], pa.array(start), pa.array(end), batch["list"]], ["row", "start", "end", "list"])
        yield hits.filter(pa.array(long_enough))


def whole_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every span around the given fingerprints as a passage to be looked up whole."""
    for batch in batches:
        near = _near_words(batch["near"])
        for first in range(WINDOW):
            span = np.ascontiguousarray(near[:, first : first + SPAN_WORDS])
            inside = np.flatnonzero((span != ITEM_EDGE).all(axis=1))
            mark = gram_hashes(span.ravel(), SPAN_WORDS)[::SPAN_WORDS][inside]
            size = np.full(len(inside), SPAN_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch["item"].take(pa.array(inside)), pa.array(mark.view(np.int64)), pa.array(size), pa.array([b""] * len(inside), pa.binary())],
                ["item", "mark", "size", "near"],
            )


def merge_spans(start: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """The runs of words that the spans cover."""
    if not len(start):
        return []
    hit = covered(int(end.max()), start, end)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": s, "end": e} for s, e in edge.reshape(-1, 2).tolist()]


def _filter(marks: DataFrame) -> np.ndarray:
    """A bit for every mark; its size is bounded, however large the benchmark is."""
    bits = min(MOST_FILTER_BITS, max(10, marks.count().bit_length() + 4))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(1 << bits - 3, np.uint8)
        for batch in batches:
            byte, bit = _slots(batch.column(0).to_numpy().view(np.uint64), bits)
            np.bitwise_or.at(own, byte, np.uint8(1) << bit)
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used].astype(np.int64))], ["byte", "bits"])

    known = np.zeros(1 << bits - 3, np.uint8)
    found = marks.select("mark").mapInArrow(collect, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    known[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return known


def _write_benchmark(benchmark: DataFrame, item_id: str, text: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The benchmark's distinct seeds with the key of a list of items, and every list once."""
    spark = benchmark.sparkSession
    name = F.col(f"doc.`{item_id}`").cast("string").alias("item")
    listed = add_columns(benchmark, item_seeds, ITEM_SEEDS, [item_id], text).select(name, F.inline("seeds")).drop("start")
    listed.write.parquet(f"{folder}/items")
    listed = spark.read.parquet(f"{folder}/items")

    surroundings = listed.where("size = 0").select("mark", "size", "near").distinct().groupBy("mark", "size").count()
    frequent = surroundings.where(F.col("count") > MOST_SURROUNDINGS).drop("count")
    spans = listed.join(frequent, ["mark", "size"], "left_semi").select("item", "near").mapInArrow(whole_spans, listed.schema)
    seeds = listed.join(frequent, ["mark", "size"], "left_anti").select(listed.columns).union(spans)
    named = seeds.groupBy("mark", "size", "near").agg(F.array_sort(F.collect_set("item")).alias("items"))
    named.withColumn("list", F.sha2(F.to_json("items"), 256)).write.parquet(f"{folder}/benchmark")
    stored = spark.read.parquet(f"{folder}/benchmark")
    return stored.select("mark", "size", F.col("near").alias("item_near"), "list"), stored.groupBy("list").agg(F.first("items").alias("items"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``doc``, ``n_words``, ``spans`` (shared runs, in words), ``items`` (sorted) and ``n_hit`` per row.

    Rows are told apart by a number of their own, so repeated ids and rows without one all stay.
    Null and empty texts have no words; items without words never occur.  Items without an id count
    as hits, but have no name to list.  What is found is written before it is joined with the
    documents, so Spark knows its size and leaves the documents in place when it is small.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "passages")
    seeds, lists = _write_benchmark(benchmark, item_id, text, folder)
    sizes = sorted(r["size"] for r in seeds.where("size > 0").select("size").distinct().collect())
    known = spark.sparkContext.broadcast(_filter(seeds))

    possible = add_columns(docs, lambda texts: document_seeds(texts, sizes, known.value), DOCUMENT_SEEDS, keep, text)
    possible.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")

    met = stored.select("row", F.inline("seeds")).join(seeds, ["mark", "size"])
    met.mapInArrow(extend_hits, "row long, start long, end long, list string").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merge_spans(*(own.values.field(i).to_numpy() for i in (0, 1))) for own in batch.column(1)]
            n_hit = [sum(span["end"] - span["start"] for span in own) for own in spans]
            spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans, pa.array(n_hit, pa.int64())], ["row", "spans", "n_hit"])

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("spans", SPANS), T.StructField("n_hit", T.LongType())])
    by_row = hits.groupBy("row").agg(F.collect_set(F.struct("start", "end"))).mapInArrow(merge, schema)
    names = hits.select("row", "list").distinct().join(lists, "list").select("row", F.explode("items").alias("item"))
    items = names.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    by_row.join(items, "row", "left").write.parquet(f"{folder}/found")
    return stored.join(spark.read.parquet(f"{folder}/found"), "row", "left").select(
        "doc",
        "n_words",
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
    )
