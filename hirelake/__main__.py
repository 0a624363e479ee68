"""Run one job from the command line.

    python -m hirelake JOB DATA_DIR [--store DIR] [--checkpoints DIR] [--out PATH] [--show N]

JOB is the name of a function in ``hirelake.plans`` (for example
``above_average_vacancies`` or ``load_vacancies``). The result is shown, or
written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelake.plans import crawl, employers, ingest, loads, market, pay, rates, reports, text

_MODULES = [reports, ingest, crawl, employers, rates, loads, text, market, pay]


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and names[:2] == ["spark", "data_dir"] and rest_optional:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m hirelake", description="Run a hirelake job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    parser.add_argument("--store", default=None, help="folder that load jobs publish tables to and other jobs read them from")
    parser.add_argument("--checkpoints", default=None, help="shared checkpoint folder (spark.checkpoint.dir)")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from hirelake.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"hirelake-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if args.checkpoints:
        builder = builder.config("spark.checkpoint.dir", args.checkpoints)
    spark = builder.getOrCreate()
    job = jobs[args.job]
    shared = {"store_dir": args.store} if args.store and "store_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.data_dir, **shared)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
