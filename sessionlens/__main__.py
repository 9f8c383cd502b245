"""Command line: run one job on a data folder and store or show its result.

    spark-submit --py-files sessionlens.zip -m sessionlens daily_refresh /data/export --as-of 2026-01-09
    python -m sessionlens funnel_kpis_wide /data/export --out /warehouse/kpis

Cluster settings come from ``spark-submit`` (or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from sessionlens import jobs


def job_names() -> list[str]:
    """Public ``(spark, data_dir, ...)`` jobs of :mod:`sessionlens.jobs`."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sessionlens", description="Run a clickstream report job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding web_events and the rule tables")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="run day (default: today)")
    parser.add_argument("--out", default=None, help="store the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sessionlens-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
