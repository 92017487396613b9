"""Run one job from the command line.

    spark-submit hirelake/__main__.py salary_by_skill /data/jobmarket --show 20
    python -m hirelake full_refresh /data/jobmarket
    python -m hirelake top_companies_hiring /data/jobmarket --output /data/out/top
    python -m hirelake lake_scheduled_run /data/jobmarket --lake /data/lake --first 2024-01-01 --last 2024-01-15

Jobs that keep a lake take its folder with --lake, and weekly jobs their Mondays
with --week, or --first and --last.  With --output the job's result is written there as Parquet; otherwise its first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from hirelake.plans import jobs
from hirelake.session import build_session


def available_jobs() -> dict:
    """Functions of a session and a folder of tables; all else has defaults."""

    def runnable(fn) -> bool:
        required = [n for n, p in inspect.signature(fn).parameters.items() if p.default is p.empty]
        return required == ["spark", "tables_dir"]

    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__ and runnable(fn)
    }


def main(argv: list[str] | None = None) -> None:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="hirelake", description="Run a job-market job on Spark.")
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("tables", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--lake", help="folder of the lake to refresh; by default a new one")
    parser.add_argument("--week", help="the week to refresh, by its Monday")
    parser.add_argument("--first", help="the first week to refresh, by its Monday")
    parser.add_argument("--last", help="the last week to refresh, by its Monday")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    options = {name: value for name in ("lake", "week", "first", "last") if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(catalogue[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")

    spark = build_session(f"hirelake-{args.job}")
    result = catalogue[args.job](spark, args.tables, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
