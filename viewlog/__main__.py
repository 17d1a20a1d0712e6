"""Run one job and write its result as Parquet.

    python -m viewlog period_profile /data/viewing /data/out/period_profile
    python -m viewlog daily_profile /data/viewing /data/out/daily --start 2024-03-01 --end 2024-03-31 --partition-by log_date

On a cluster, ship the package and submit this file:
``zip -r viewlog.zip viewlog`` then
``spark-submit --py-files viewlog.zip viewlog/__main__.py period_profile /data/viewing /data/out/period_profile``.

The job is looked up by name in ``viewlog.plans`` (profiles, reports, feeds, landing,
store, models) and ``viewlog.streaming.jobs``; ``--start`` and ``--end`` are
passed to jobs that take them.  The session comes from ``getOrCreate``, so
cluster settings given to ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from viewlog.plans import churn, erasure, feeds, known_profiles, landing, models, packages, profiles, reach, reports, store
from viewlog.sources.sinks import write_table
from viewlog.streaming import alerts
from viewlog.streaming import jobs as streaming

MODULES = (profiles, reports, feeds, landing, store, models, streaming, erasure, packages, reach, known_profiles, churn, alerts)


def find_job(name: str):
    """The job function called ``name``: it takes ``(spark, root)`` first."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewlog", description="Run a viewlog job and write its result.")
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--start", type=dt.date.fromisoformat)
    parser.add_argument("--end", type=dt.date.fromisoformat)
    parser.add_argument("--partition-by", nargs="*", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    params = inspect.signature(job).parameters
    kwargs = {k: v for k, v in (("start", args.start), ("end", args.end)) if v is not None and k in params}
    spark = SparkSession.builder.appName(f"viewlog-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **kwargs)
    write_table(result, args.output, partition_by=args.partition_by)


if __name__ == "__main__":
    main(sys.argv[1:])
