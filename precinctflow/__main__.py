"""Run one job from the command line.

    python -m precinctflow <job> <folder> [--show N] [--output ROOT]
    python -m precinctflow medallion_refresh <folder> --root ROOT [--with links reports quarantine]

`<folder>` holds the raw tables as `<table>.parquet`, or tables that
`medallion_refresh` published.  With `--output` the result is published as
table `reports.<job>` under ROOT, where an earlier result stays readable until
the new one is complete; otherwise the first N rows are shown.
`python -m precinctflow --list` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from precinctflow import jobs
from precinctflow.session import build_session
from precinctflow.sources.store import publish

#: What a refresh publishes besides silver and gold tables, and the argument that asks for it.
EXTRAS = {"links": "with_links", "reports": "with_reports", "quarantine": "quarantine"}


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m precinctflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--root", help="where medallion_refresh publishes its tables")
    parser.add_argument("--with", dest="extras", nargs="+", default=[], choices=EXTRAS, help="what else it publishes")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    options = {"root": args.root} if args.root else {}
    options |= {EXTRAS[extra]: True for extra in args.extras}
    spark = build_session(args.master)
    df = registry[args.job](spark, args.raw_dir, **options)
    if args.output:
        publish(df, args.output, "reports", args.job)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
