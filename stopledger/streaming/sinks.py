"""Idempotent micro-batch sinks and the readers that reduce them to current results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopledger.session import path_exists


def epoch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={batch_id:012d}"


def write_epoch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(epoch_folder(root, batch_id))


def read_epochs(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Every epoch written so far with its ``epoch`` number, or None when nothing was written.

    A stream that may write batches without any row leaves no file to take the columns from;
    its reader passes the ``schema``.
    """
    if not path_exists(spark, root):
        return None
    reader = spark.read.schema(f"{schema}, epoch bigint") if schema else spark.read
    return reader.parquet(root).withColumn("epoch", F.col("epoch").cast("bigint"))


def newest_finished_epoch(spark: SparkSession, root: str) -> int:
    """The last batch id whose write has been committed, or -1; batches are written one after another."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/epoch=*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(mark.getPath().getParent().getName().removeprefix("epoch=")) for mark in marks or []), default=-1)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest epoch for each key, without the epoch column.

    ``max`` over a struct led by the epoch is an ordinary aggregate, so each task keeps one
    row per key before the shuffle.
    """
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("row"))
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def latest_snapshot(rows: DataFrame) -> DataFrame:
    """The rows of the newest epoch, for queries that rewrite their whole result each batch."""
    newest = rows.select(F.max("epoch")).scalar()
    return rows.where(F.col("epoch") == newest).drop("epoch")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that was there when it started."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def for_each_epoch(root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes (optionally transformed) batches by epoch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform is not None else batch
        write_epoch(out, root, batch_id)

    return write


COMPACTED = "_compacted"


def _newest_compaction(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot under ``root`` and the last batch id it covers (-1 if none)."""
    folder = f"{root.rstrip('/')}/{COMPACTED}"
    if not path_exists(spark, folder):
        return None, -1
    snapshots = spark.read.parquet(folder)
    upto = snapshots.select(F.max(F.col("upto").cast("bigint"))).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == upto).drop("upto"), int(upto)


def read_current(
    spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame], upto: int | None = None
) -> DataFrame | None:
    """The newest compacted snapshot and the finished batches after it (to ``upto``), brought together by ``combine``.

    Batches covered by the snapshot are pruned by their ``epoch`` partition, so a read costs
    one snapshot plus the batches since the last compaction, however long the stream has run.
    """
    snapshot, covered = _newest_compaction(spark, root)
    batches = read_epochs(spark, root)
    if batches is not None:
        finished = newest_finished_epoch(spark, root) if upto is None else upto
        batches = batches.where((F.col("epoch") > covered) & (F.col("epoch") <= finished)).drop("epoch")
    if snapshot is None:
        return None if batches is None else combine(batches)
    return combine(snapshot if batches is None else snapshot.unionByName(batches))


def compact(spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame]) -> int:
    """Fold every finished batch into a new compacted snapshot; returns the last batch id it covers.

    The snapshot goes to a new folder named by that batch id and is written completely before
    readers can pick it; older batches and snapshots are left in place (readers skip them).
    A batch that is still being written is left for the next compaction.
    """
    finished = newest_finished_epoch(spark, root)
    _, covered = _newest_compaction(spark, root)
    if finished <= covered:
        return covered
    read_current(spark, root, combine, finished).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{COMPACTED}/upto={finished:012d}")
    return finished
