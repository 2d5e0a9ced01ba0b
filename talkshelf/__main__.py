"""Run one job from the command line and store its result.

    python -m talkshelf get_transcript /data/catalog /data/out/answers --format json
    spark-submit --py-files talkshelf.zip talkshelf/__main__.py build_watch_next /data/catalog /data/out/wn

The job reads the tables in the given folder; its result is written to the
output path with the chosen format (Parquet by default). Spark settings,
including ``spark.checkpoint.dir``, come from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from talkshelf.jobs import collections, discovery, harvest, lookups, quality, shelves, streams

MODULES = (collections, discovery, harvest, lookups, quality, shelves, streams)


def is_job(fn: Callable) -> bool:
    """Whether a function can be called with ``(spark, tables_dir)`` alone."""
    parameters = list(inspect.signature(fn).parameters.values())
    optional = all(p.default is not p.empty for p in parameters[2:])
    return [p.name for p in parameters[:2]] == ["spark", "tables_dir"] and optional


def available_jobs() -> dict:
    """Job name -> function taking ``(spark, tables_dir)`` and, if any, optional settings."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and is_job(fn):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="talkshelf", description="Run a talkshelf job and store its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, ...)")
    parser.add_argument(
        "--mode",
        default="errorifexists",
        choices=["errorifexists", "append", "ignore"],
        help="what to do when the output exists; the command never replaces it",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"talkshelf-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
