"""The command-line runner lists jobs and writes a job's result."""

import contextlib
import io
import os
import tempfile

from stopledger.__main__ import main


def test_run_writes_result(spark, tiny):
    target = os.path.join(tempfile.mkdtemp(prefix="stopledger-cli-"), "core_metrics")
    assert main(["core_metrics", tiny, "--output", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["total_stops", "total_arrests", "total_warnings", "drug_related_stops"]
    assert written.count() == 1
