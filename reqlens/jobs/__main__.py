"""Run one job from the command line.

    python -m reqlens.jobs top_users /data/tables --show 20
    spark-submit -m reqlens.jobs overview_report /data/tables --out /lake/overview

With ``--out`` the result is written as Parquet (replacing earlier output);
otherwise the first rows are printed. The session comes from
``SparkSession.builder.getOrCreate()``, so spark-submit settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reqlens import jobs

_INPUTS = {"requests", "api_keys", "edits", "lookups"}


def _is_job(name: str, value) -> bool:
    if name.startswith("_") or name in _INPUTS or not inspect.isfunction(value):
        return False
    return value.__module__ == jobs.__name__ and list(inspect.signature(value).parameters) == ["spark", "tables_dir"]


JOBS = sorted(name for name, value in vars(jobs).items() if _is_job(name, value))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reqlens.jobs", description="Run one reqlens job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables_dir", help="folder holding request_log.parquet and the lookup tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reqlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
