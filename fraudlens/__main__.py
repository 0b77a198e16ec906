"""Run one job over a tables folder and write its result as Parquet.

    python -m fraudlens <job> <tables_dir> <output_dir> [--master local[8]]
    python -m fraudlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import (audit, backtest, features, ingest, investigation, maintenance, reconciliation, reports,
                             scoring, training)
from fraudlens.streaming import enrichment, jobs

MODULES = (scoring, features, audit, ingest, reports, maintenance, training, backtest, investigation, reconciliation,
           jobs, enrichment)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, tables_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__ or name.startswith(("run_", "start_")):
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            optional = all(sig[n].default is not inspect.Parameter.empty for n in params[2:])
            if params[:2] == ["spark", "tables_dir"] and optional and fn.__doc__:
                found[name] = fn
    return found


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="fraudlens", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("output_dir", nargs="?")
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    found = available_jobs()
    if a.list or not a.job:
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if a.job not in found or not (a.tables_dir and a.output_dir):
        p.error("give a job from --list, a tables folder and an output folder")
    builder = SparkSession.builder.appName(f"fraudlens-{a.job}").config("spark.sql.session.timeZone", "UTC")
    if a.master:
        builder = builder.master(a.master)
    spark = builder.getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        p.error("set spark.checkpoint.dir to a folder shared by the cluster")
    df: DataFrame = found[a.job](spark, a.tables_dir)
    df.write.mode("errorifexists").parquet(a.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
