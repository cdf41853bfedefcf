"""The catalogue of jobs by name, for the command line and for schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stopledger.plans import learning_jobs, ledger_jobs, load_jobs, prediction_jobs, refresh_jobs, report_jobs, stream_jobs

MODULES = [report_jobs, ledger_jobs, load_jobs, prediction_jobs, stream_jobs, learning_jobs, refresh_jobs]


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``job(spark, tables)``, by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            value = getattr(module, name)
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", None) == module.__name__:
                jobs[name] = value
    return dict(sorted(jobs.items()))
