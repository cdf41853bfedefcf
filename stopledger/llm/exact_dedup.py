"""Group documents with equal text by merging sorted runs of digests up a tree.

Every part of the table becomes a run: its distinct texts' SHA-256 digests in order, each with the
smallest identifier and the number of its rows.  Runs are then exchanged in rounds.  In each round the
holders of ``FAN_IN`` runs deal them out among themselves by the next bits of the digest and merge what
they get, so after the last round every holder has all entries of its own range of digests.  No holder
ever sees more than an even share, and a text that fills a third of the table is one entry per run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.session import new_run_folder

#: Runs that are merged at a time (a power of two).
FAN_IN = 16
_BITS = FAN_IN.bit_length() - 1
#: Runs of white space that are not one space already.
_SPACES = r"[ \t-\r]{2,}|[\t-\r]"
#: The part of the table that a row number belongs to, as Spark numbers them.
_PART_BITS = 33
#: Stands for a missing identifier, which comes after all others.
_NO_ID = np.iinfo(np.int64).max

ENTRY = np.dtype([("digest", "S32"), ("id", "<i8"), ("row", "<i8"), ("size", "<i8")])
RUN = "place long, run binary"


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """One run of the entries of all; equal whole digests become one entry with the smallest (id, row)."""
    entries = np.concatenate(runs)
    entries = entries[np.lexsort((entries["row"], entries["id"], entries["digest"]))]
    first = np.flatnonzero(np.concatenate([[True], entries["digest"][1:] != entries["digest"][:-1]])[: len(entries)])
    merged = entries[first]
    if len(first):
        merged["size"] = np.add.reduceat(entries["size"], first)
    return merged


def deal(run: np.ndarray, place: int, level: int) -> Iterator[tuple[int, bytes]]:
    """Cut a sorted run by the digest's bits of this level; each piece goes to the place with those bits."""
    heads = np.frombuffer(run["digest"].astype("S8").tobytes(), ">u8")
    digit = (heads >> np.uint64(64 - _BITS * (level + 1))).astype(np.int64) & (FAN_IN - 1)
    others = place & ~((FAN_IN - 1) << _BITS * level)
    for value in np.unique(digit).tolist():
        yield others | value << _BITS * level, run[digit == value].tobytes()


def _batch(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int64()), pa.array([r for _, r in rows], pa.binary())], ["place", "run"])


def _first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of the rows that a task reads, one for each part of the table among them."""
    runs: dict[int, np.ndarray] = {}
    for batch in batches:
        entries = np.zeros(batch.num_rows, ENTRY)
        entries["digest"] = np.frombuffer(b"".join(batch.column(0).to_pylist()), "S32")
        entries["id"] = batch.column(1).fill_null(_NO_ID).to_numpy()
        entries["row"] = batch.column(2).to_numpy()
        entries["size"] = 1
        parts = entries["row"] >> _PART_BITS
        for part in np.unique(parts).tolist():
            own = entries[parts == part]
            runs[part] = merge_runs([runs[part], own] if part in runs else [own])
    for part, run in runs.items():
        yield _batch(list(deal(run, part, 0)))


def merge_tree(hashed: DataFrame, parts: int) -> DataFrame:
    """Every distinct ``digest`` of ``hashed`` (``digest``, ``id``, ``row``) with its smallest id and row and its ``size``."""
    levels = 1
    while FAN_IN**levels < parts:
        levels += 1
    runs = hashed.select("digest", "id", "row").mapInArrow(_first_runs, RUN)

    def merge_at(level: int):
        def merge(table: pa.Table) -> pa.Table:
            merged = merge_runs([np.frombuffer(run, ENTRY) for run in table["run"].to_pylist()])
            place = table["place"][0].as_py()
            rows = deal(merged, place, level) if level < levels else [(place, merged.tobytes())]
            return pa.Table.from_batches([_batch(list(rows))])

        return merge

    for level in range(1, levels + 1):
        runs = runs.groupBy("place").applyInArrow(merge_at(level), RUN)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column(1).to_pylist():
                found = np.frombuffer(run, ENTRY)
                digests = np.ascontiguousarray(found["digest"]).tobytes()
                ids = np.ascontiguousarray(found["id"])
                columns = [
                    pa.array([digests[at : at + 32] for at in range(0, len(digests), 32)], pa.binary()),
                    pa.array(ids, mask=ids == _NO_ID),
                    *[pa.array(np.ascontiguousarray(found[name])) for name in ("row", "size")],
                ]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "keep_id", "keep_row", "size"])

    return runs.mapInArrow(entries, "digest binary, keep_id long, keep_row long, size long")


def one_spaced(text: Column) -> Column:
    """Text in which every run of ASCII white space is one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _SPACES, " ")


def group_equal_texts(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (the ``keep`` columns), ``digest``, ``keep_id``, ``group_size`` and ``kept`` per row.

    Texts are equal if they differ in white space only; null counts as empty text.  Of equal texts the
    row with the smallest ``key``, a whole number, is kept, and exactly one of several rows with that
    key.  Rows without a key come last: one of them is kept only if no row of its group has a key,
    and ``keep_id`` is then null.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "equal_texts")
    hashed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
        F.unhex(F.sha2(one_spaced(F.col(f"`{text}`")), 256)).alias("digest"),
        F.col(f"`{key}`").cast("long").alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(T.StructType(hashed.schema.fields)).parquet(f"{folder}/rows")
    part = F.shiftright("row", _PART_BITS).alias("part")
    parts = (rows.agg(F.max(F.shiftright("row", _PART_BITS))).first()[0] or 0) + 1
    merge_tree(rows, parts).where("size > 1").write.parquet(f"{folder}/repeated")

    # A hot text has one row per part here, so no task gets all of its documents.
    repeated = spark.read.schema("digest binary, keep_id long, keep_row long, size long").parquet(f"{folder}/repeated")
    by_part = rows.select("digest", part).distinct().join(repeated, "digest")
    joined = rows.withColumn("part", F.shiftright("row", _PART_BITS)).join(by_part, ["part", "digest"], "left")
    return joined.select(
        "doc",
        "digest",
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"),
    )
