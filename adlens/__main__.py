"""Command-line runner: ``python -m adlens <report> <data_dir> [--out PATH]``.

Runs one named report over a folder of source tables (``<data_dir>/<table>.parquet``)
and either shows its first rows or writes it as Parquet to ``--out``
(partitioned by ``event_date`` when the report has that column).
``python -m adlens --list`` prints the available reports.

``name=value`` arguments after the folder set dates and options of a job, and
publishing runs (``run_...``) take the names of their tables the same way::

    python -m adlens build_daily_dashboard /data start=2025-06-01 end=2025-06-30 as_of=2025-07-01
    python -m adlens run_backfill_replace /data table=daily days=2025-06-03,2025-06-04
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

if __package__ in (None, ""):
    import os

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from adlens.plans import jobs, queries, runs
    from adlens.session import build_session
    from adlens.sources.readers import Sources
else:
    from .plans import jobs, queries, runs
    from .session import build_session
    from .sources.readers import Sources


def reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def publishing_runs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction) if name.startswith("run_") and fn.__module__ == runs.__name__}


def instant(text: str) -> dt.datetime:
    """An ISO date and time; without a time zone it is in UTC."""
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def configured(name: str, options: dict[str, str]):
    """A function of (spark, data_dir) that calls the job or run ``name`` with ``options``."""
    fn = publishing_runs().get(name) or getattr(jobs, name, None)
    known = inspect.signature(fn).parameters if fn else {}
    if not fn or not set(options) <= set(known):
        raise ValueError(f"{name} does not take {', '.join(sorted(set(options) - set(known)))}")
    read = {"days": lambda v: v.split(","), "dedupe": lambda v: v.lower() == "true", "since": instant, "run_at": instant}
    values = {k: read.get(k, str)(v) for k, v in options.items()}

    def call(spark, data_dir):
        src = Sources.from_dir(spark, data_dir)
        given = {"spark": spark, "src": src, "playback": src.playback, "dashboard": src.dashboard_daily}
        return fn(**{k: v for k, v in given.items() if k in known} | values)

    return call


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adlens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("options", nargs="*", metavar="name=value", help="dates, tables and options of a job or run")
    parser.add_argument("--out", help="write the report as Parquet to this new path (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name, fn in sorted((available | publishing_runs()).items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().split(chr(10))[0]}")
        return 0
    if args.report not in available | publishing_runs() or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir; see --list")
    if not all("=" in o for o in args.options):
        parser.error("options are written name=value")
    report = available.get(args.report)
    if args.options or report is None:
        try:
            report = configured(args.report, dict(o.split("=", 1) for o in args.options))
        except ValueError as err:
            parser.error(str(err))
    spark = build_session(args.master)
    df = report(spark, args.data_dir)
    if isinstance(df, list):
        print(*df, sep="\n")
    elif args.out:
        writer = df.write.mode("errorifexists")
        if "event_date" in df.columns:
            writer = writer.partitionBy("event_date")
        writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
