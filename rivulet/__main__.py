"""Command line: list the jobs, or run one over a folder of landed tables.

    python -m rivulet list
    python -m rivulet run rule_filter_as_of --base-dir /data/landed --out /data/out/passed
    python -m rivulet run dynamic_rule_filter --base-dir /data/landed --out /data/out/passed --master yarn

A run writes the job's full result to ``--out`` (Parquet, or JSON lines with
``--format json``); the folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from rivulet.plans import batch
from rivulet.streaming import account_balances, current_tables, landed_changes, sensor_outages, waiting_filter
from rivulet.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name -> function of (spark, base_dir), batch and stream-run jobs alike.

    Where a job has both forms the batch form has the plain name and the
    stream-run form the suffix ``_stream``.
    """
    found = {}
    for module in (batch, stream_jobs, current_tables, waiting_filter, landed_changes, sensor_outages, account_balances):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if name in found:
                # a job with both forms: the batch form keeps the name
                name = f"{name}_stream"
            params = list(inspect.signature(fn).parameters.values())
            others_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and others_optional and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--base-dir", required=True, help="folder holding <table>.parquet for each input")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run.add_argument("--master", default=None, help="Spark master; default: taken from spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m rivulet list'")

    from pyspark.sql import SparkSession

    from rivulet.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"rivulet-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.base_dir)
    # an existing --out is refused rather than replaced
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
