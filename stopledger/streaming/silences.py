"""Check posts that have stopped uploading, reported while their uploads are still missing.

The clock is the newest upload of any post: when it has moved more than ``silent_days`` past a post's
last upload, the post is silent.  Each post keeps its uploads as runs without a silence, and a timer
for the end of the newest run.  A late upload can only join, lengthen or add runs, so it withdraws the
reports it disproves and raises those it brings.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stopledger.streaming.sinks import for_each_epoch, latest_per_key, read_epochs

SILENT_DAYS = 14
#: Uploads that arrive later than this after newer ones are not counted.
LATEST_DAYS = 3650

_DAY = 86_400_000_000  # microseconds
CHANGES = "post_code string, last_upload_at long, silent boolean"
STATE = "starts array<long>, ends array<long>, reported array<long>"


def join_runs(runs: list[tuple[int, int]], times: list[int], gap: int) -> list[tuple[int, int]]:
    """Runs of times with no gap longer than ``gap``, after more times came in."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted([*runs, *((t, t) for t in times)]):
        if joined and start - joined[-1][1] <= gap:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _follow_post(silent_days: int, latest_days: int):
    """What one post's uploads, or its timer, change in its reports.

    Spark's watermark trails the newest upload by ``latest_days``, so that no late upload is dropped;
    timers are set as much earlier.
    """
    gap, trail = silent_days * _DAY, latest_days * _DAY

    def follow(key: tuple, uploads: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends, reported = state.get if state.exists else ([], [], [])
        runs = list(zip(starts, ends))
        if not state.hasTimedOut:
            for part in uploads:
                runs = join_runs(runs, part["at"].unique().tolist(), gap)
        watermark = state.getCurrentWatermarkMs()
        due = (runs[-1][1] + gap - trail) // 1000  # when the newest run has become a silence
        silent = [end for _, end in runs[:-1]] + ([runs[-1][1]] if state.hasTimedOut or watermark > due else [])
        state.update((*map(list, zip(*runs)), silent))
        if silent[-1:] != [runs[-1][1]]:
            state.setTimeoutTimestamp(max(due, watermark + 1))
        changes = [(key[0], end, True) for end in silent if end not in reported] + [(key[0], end, False) for end in reported if end not in silent]
        yield pd.DataFrame(changes, columns=["post_code", "last_upload_at", "silent"])

    return follow


def start_silent_posts(
    files: DataFrame, checkpoint: str, output: str, silent_days: int = SILENT_DAYS, latest_days: int = LATEST_DAYS, once: bool = True
) -> StreamingQuery:
    """Report posts without an upload for ``silent_days``, each silence once, and withdraw disproved reports."""
    changes = (
        files.select("post_code", "uploaded_at", F.unix_micros("uploaded_at").alias("at"))
        .withWatermark("uploaded_at", f"{latest_days} days")
        .groupBy("post_code")
        .applyInPandasWithState(_follow_post(silent_days, latest_days), CHANGES, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    )
    writer = changes.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(for_each_epoch(output))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()


def read_silent_posts(spark: SparkSession, output: str, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The silences that stand: the post, its last upload before, and when it counted as silent."""
    changes = read_epochs(spark, output, CHANGES)
    if changes is None:
        changes = spark.createDataFrame([], f"{CHANGES}, epoch long")
    standing = latest_per_key(changes, ["post_code", "last_upload_at"]).where("silent")
    return standing.select(
        "post_code", F.timestamp_micros("last_upload_at").alias("last_upload_at"), F.timestamp_micros(F.col("last_upload_at") + silent_days * _DAY).alias("alert_at")
    )
