"""Run one job from the command line.

    python -m eventlake --list
    python -m eventlake <job> <data_folder> [--output <folder>] [--state <folder>]
                                          [--master local[*]]

The job's result is written as Parquet to ``--output`` (which must not exist
yet) or, without it, its first rows are shown. Any scheduler can start jobs
this way. A job that takes ``--state`` keeps its table and checkpoint there and
goes on from them when it is started again; other state goes under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import analytics, blocks, delivery, events, flows, log, profiles, streams

MODULES = [events, analytics, log, delivery, profiles, flows, streams, blocks]


def jobs() -> dict:
    """Every public job function: takes (spark, data_folder) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--state")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_folder:
        parser.error("give a job from --list and the folder holding its input tables")
    options = {"state": args.state} if args.state else {}
    if not options.keys() <= inspect.signature(table[args.job]).parameters.keys():
        parser.error(f"{args.job} keeps no state")
    from .session import build_session
    spark = build_session(f"eventlake-{args.job}", master=args.master)
    result = table[args.job](spark, args.data_folder, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
