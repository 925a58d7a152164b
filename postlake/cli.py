"""Command-line runner for the lake's jobs.

    spark-submit --py-files postlake.zip postlake/cli.py daily_engagement /lake --out /reports/gold
    python -m postlake.cli keyword_daily_share /lake --show 20

Every job reads the lake root and returns a table; ``--out`` writes it as
Parquet (replacing the folder), ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlake.plans import audits, erasure, exports, extract, gold, landing, reports, silver
from postlake.streaming import deadlines
from postlake.streaming import jobs as streams


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every ``run_*`` job of the library, by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (gold, reports, audits, silver, exports, landing, extract, streams, deadlines, erasure):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found


def parameters(job: Callable[..., DataFrame], settings: list[str]) -> dict[str, str | int]:
    """Arguments of a job from ``name=value`` texts."""
    known = inspect.signature(job).parameters
    given: dict[str, str | int] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known or name in ("spark", "root"):
            raise SystemExit(f"this job has no parameter {name!r}")
        given[name] = int(value) if known[name].annotation in (int, "int") else value
    return given


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="postlake", description="Run a lake job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="lake root holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    given = parameters(known[args.job], args.set)
    spark = SparkSession.builder.appName(f"postlake-{args.job}").getOrCreate()
    result = known[args.job](spark, args.root, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
