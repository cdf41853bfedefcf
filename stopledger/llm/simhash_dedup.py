"""Near-duplicates by SimHash, compared exactly in tiles.

Equal fingerprints are merged first.  Two fingerprints that differ in at most ``RADIUS`` bits agree
in all but ``RADIUS`` of ``PARTS`` equal parts, so every such pair meets under some choice of the
remaining parts.  Fingerprints that meet are sorted by their number of set bits and compared tile by
tile with exclusive-or and bit counts; tiles whose bit counts lie further apart than the radius are
skipped.  No pair is missed and none is guessed.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns
from stopledger.llm.components import smallest_reachable
from stopledger.session import new_run_folder
from stopledger.sources.ledger_store import write_snapshot

SHINGLE_WORDS = 3
RADIUS = 2
PARTS = 4
HASH_SEED = 42
#: Fingerprints compared with each other at once.
TILE = 256
#: Fingerprints that may meet in one task before they are told apart further.
MOST_TOGETHER = 16_384
#: Shingles summed at once: one byte per bit must hold their count.
_RUN = 255

#: For each byte value, its eight bits in the eight bytes of a number, lowest bit first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()

FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z in lower case; repeated shingles count each
    time.  A text with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    runs = np.arange(0, last, _RUN)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate(
        [np.add.reduceat(_SPREAD[octets[:, i]], runs).astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64) for i in range(8)]
    )
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, keep: list[str], shingle: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``doc`` and its ``fingerprint`` as a signed 64-bit integer; null texts count as empty."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, compute, FINGERPRINT, keep, text)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    return found


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair under the smaller root."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)


def link_tiles(key: np.ndarray, prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """Root (an index) of every fingerprint among those of its key, within ``radius`` bits step by step.

    Rows are sorted by key and then by number of set bits.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    parent = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        own = slice(i, i + tile)
        last_key, most_ones = key[own][-1], ones[own][-1] + radius
        for j in range(i, len(prints), tile):
            other = slice(j, j + tile)
            if j > i and (key[j] != last_key or (ones[j] > most_ones)):
                break
            near = np.bitwise_count(prints[own, None] ^ prints[None, other]) <= radius
            a, b = np.nonzero(near & (key[own, None] == key[None, other]))
            a, b = a + i, b + j
            _unite(parent, a[a < b], b[a < b])
    return _roots(parent, np.arange(len(prints)))


def _links(rows: pa.Table, radius: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint's node with the first one of its group, where they differ."""
    if rows.num_rows:
        node = rows["node"].to_numpy()
        root = node[link_tiles(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)]
        apart = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[apart]), pa.array(root[apart])], ["a", "b"])


def _appended(key: Column, values: Iterable[Column], width: int) -> Column:
    """``key`` with each value's ``width`` bits appended."""
    for value in values:
        key = F.shiftleft(key, width).bitwiseOR(value)
    return key


def _cut(value: str, width: int, count: int) -> list[Column]:
    """The lowest ``count`` pieces of ``width`` bits."""
    return [F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(count)]


def _meeting_keys(prints: DataFrame, radius: int, most_together: int) -> DataFrame:
    """``prints`` once for every ``key`` under which it is compared; all pairs within ``radius`` bits share one.

    Such a pair agrees in all but ``radius`` of the ``PARTS`` parts.  Where more than ``most_together``
    fingerprints agree so, the bits left over are cut into twice as many pieces as may differ, half
    of which agree again.  With two bits, 48 of the 64 are then equal, so no key has more than
    65,536 fingerprints, however many slightly different copies a text has.
    """
    parts = _cut("fingerprint", 64 // PARTS, PARTS)
    zero = F.lit(0).cast("long")
    keys = []
    for number, chosen in enumerate(combinations(range(PARTS), PARTS - radius)):
        key = _appended(F.lit(number).cast("long"), [parts[i] for i in chosen], 64 // PARTS)
        rest = _appended(zero, [parts[i] for i in range(PARTS) if i not in chosen], 64 // PARTS)
        keys.append(F.struct(key.alias("key"), rest.alias("rest")))
    keyed = prints.select(F.inline(F.array(*keys)), "fingerprint", "node")
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") > most_together)
    crowded = write_snapshot(crowded, new_run_folder(prints.sparkSession, "crowded_fingerprints"))
    if crowded.isEmpty():
        return keyed

    # Keys that happen to be equal only bring more fingerprints together: every pair is still compared.
    pieces = _cut("rest", 32 // PARTS, 2 * radius)
    finer = [
        _appended(F.shiftleft("key", 5).bitwiseOR(F.lit(number)), chosen, 32 // PARTS) for number, chosen in enumerate(combinations(pieces, radius))
    ]
    split = F.when(F.col("together").isNotNull(), F.array(*finer)).otherwise(F.array("key"))
    return keyed.join(crowded, "key", "left").select(F.explode(split).alias("key"), "fingerprint", "node")


def link_near(prints: DataFrame, radius: int = RADIUS, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes of all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values with a ``node`` each.  Within a task links are
    reduced to one per fingerprint, so large groups of copies never become pairs.
    """
    meeting = (
        _meeting_keys(prints, radius, most_together)
        .select("key", F.bit_count("fingerprint").alias("ones"), "fingerprint", "node")
        .repartition("key")
        .sortWithinPartitions("key", "ones")
        .select("key", "fingerprint", "node")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            key = table["key"].to_numpy()
            whole = int(np.argmax(key == key[-1])) if len(key) else 0  # the last key may go on
            yield from _links(table.slice(0, whole), radius)
            rest = table.slice(whole)
        if rest is not None:
            yield from _links(rest, radius)

    return meeting.mapInArrow(run, "a long, b long")


def _written_groups(docs: DataFrame, keep: list[str], key: str, shingle: int, radius: int, text: str) -> tuple[DataFrame, DataFrame]:
    """The rows with their fingerprints, and the first row of every fingerprint (``own``) and of its group (``first``).

    Every row gets a number, ``row``, when it is written.  Rows are in the order of their ids, those
    without one last, and of their numbers.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "fingerprints")
    computed = add_fingerprints(docs, keep, shingle, text).withColumn("row", F.monotonically_increasing_id())
    computed.write.parquet(folder)
    stored = spark.read.schema(computed.schema).parquet(folder)
    number = F.col(f"doc.`{key}`").cast("long")
    distinct = stored.groupBy("fingerprint").agg(F.min(F.struct(number.isNull().alias("unnamed"), number.alias("id"), "row")).alias("own"))
    smaller = smallest_reachable(link_near(distinct.select("fingerprint", F.col("own.row").alias("node")), radius))
    rooted = distinct.join(smaller, F.col("own.row") == F.col("a"), "left").select("fingerprint", "own", F.coalesce("b", "own.row").alias("root"))
    return stored, rooted.join(rooted.groupBy("root").agg(F.min("own").alias("first")), "root").select("fingerprint", "own", "first")


def near_duplicate_groups(
    docs: DataFrame, keep: list[str], key: str = "doc_id", shingle: int = SHINGLE_WORDS, radius: int = RADIUS, text: str = "text"
) -> DataFrame:
    """``doc``, ``fingerprint`` and ``component_id`` per row.

    ``component_id`` is the smallest id that can be reached over fingerprints at most ``radius``
    bits apart (equal ones included).  Texts without words share fingerprint zero.  Rows without
    an id take part, but a group's id comes from the others; it is null if there are none.
    ``radius`` must be smaller than ``PARTS``.
    """
    stored, groups = _written_groups(docs, keep, key, shingle, radius, text)
    return stored.join(groups, "fingerprint").select("doc", "fingerprint", F.col("first.id").alias("component_id"))


def first_of_near_duplicates(
    docs: DataFrame, keep: list[str], key: str = "doc_id", shingle: int = SHINGLE_WORDS, radius: int = RADIUS, text: str = "text"
) -> DataFrame:
    """``doc`` of one row of every group of near-duplicates: one with the smallest id, or without an id if all are."""
    stored, groups = _written_groups(docs, keep, key, shingle, radius, text)
    return stored.join(groups.where("own.row = first.row").select("own.row"), "row", "left_semi").select("doc")
