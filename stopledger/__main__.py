"""Run one job over a tables folder from the command line.

    python -m stopledger list
    python -m stopledger top_arrest_rate_violations /data/tables
    python -m stopledger dedup_ledger /data/tables --shared /shared/checkpoints
    python -m stopledger run_report /data/tables --set name=stops_by_hour
    python -m stopledger vehicle_history /data/tables --output /data/out/vehicle_history

Without ``--output`` the first rows are shown; with it the full result is written as
Parquet.  ``--shared`` sets ``spark.checkpoint.dir`` when the cluster has not named one.
"""

import argparse
import sys

from stopledger.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stopledger", description="Run a stopledger job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding stop_log.parquet and the other tables")
    parser.add_argument("--output", help="write the result as Parquet to this new location")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--shared", help="shared folder for spark.checkpoint.dir, if the cluster has none")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job, such as name=stops_by_hour; may be repeated")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.job == "list":
        for name, job in jobs.items():
            print(f"{name:40s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"give a job name from 'list' and a tables folder (got {args.job!r})")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"stopledger {args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.shared and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.shared)

    options = dict(option.split("=", 1) for option in args.set)
    result = jobs[args.job](spark, args.tables, **{name: int(v) if v.isdigit() else v for name, v in options.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
