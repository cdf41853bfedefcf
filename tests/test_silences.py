"""The silence stream against a plain computation over all uploads; all uploads are made up."""

import datetime as dt
import random

import pytest

from stopledger.session import new_run_folder
from stopledger.streaming import silences
from stopledger.streaming.sinks import run_until_caught_up

START = dt.datetime(2024, 1, 1)
GAP = dt.timedelta(days=14)


def plain_silences(uploads):
    newest = max(at for _, at in uploads)
    found = set()
    for post, at in set(uploads):
        later = [t for p, t in uploads if p == post and at < t <= at + GAP]
        if not later and newest > at + GAP:
            found.add((post, at, at + GAP))
    return found


@pytest.mark.parametrize("ordered", [True, False])
def test_stream_equals_plain_computation_after_every_restart(spark, ordered):
    pick = random.Random(5)
    uploads = [(f"CP-{pick.randrange(4)}", START + dt.timedelta(hours=pick.randrange(24 * 150))) for _ in range(40)]
    uploads += [("CP-9", START + dt.timedelta(days=d)) for d in (0, 14, 29)]
    if ordered:
        uploads.sort(key=lambda u: u[1])
    root, seen, reports = new_run_folder(spark, "t"), [], 0
    for wave in (uploads[:20], uploads[20:40], uploads[40:]):
        spark.createDataFrame(wave, "post_code string, uploaded_at timestamp").write.mode("append").parquet(f"{root}/in")
        seen += wave
        stream = spark.readStream.schema("post_code string, uploaded_at timestamp").parquet(f"{root}/in")
        run_until_caught_up(silences.start_silent_posts(stream, f"{root}/ck", f"{root}/out"))
        found = silences.read_silent_posts(spark, f"{root}/out").collect()
        assert {tuple(r) for r in found} == plain_silences(seen)
    changes = silences.read_epochs(spark, f"{root}/out", silences.CHANGES).where("silent")
    assert changes.count() == changes.dropDuplicates(["post_code", "last_upload_at"]).count()


def test_nothing_is_silent_before_the_gap_is_over(spark):
    root = new_run_folder(spark, "t")
    rows = [("CP-1", START), ("CP-2", START + GAP)]
    spark.createDataFrame(rows, "post_code string, uploaded_at timestamp").write.parquet(f"{root}/in")
    stream = spark.readStream.schema("post_code string, uploaded_at timestamp").parquet(f"{root}/in")
    run_until_caught_up(silences.start_silent_posts(stream, f"{root}/ck", f"{root}/out"))
    assert silences.read_silent_posts(spark, f"{root}/out").isEmpty()
