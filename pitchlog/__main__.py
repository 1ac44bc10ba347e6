"""Run one job from the command line.

    python -m pitchlog <job> <tables_dir> [--show N] [--write PATH] [--master local[8]]

<job> is a job name such as latest_matches, load_pages_compact or
match_results; ``python -m pitchlog list`` prints them all.
"""

from __future__ import annotations

import argparse
import sys

from pitchlog.plans import calendar, corrections, forecast, loads, models, pages, players, stored, streams, upkeep
from pitchlog.session import build_session

_MODULES = (pages, loads, calendar, stored, streams, models, players, upkeep, corrections, forecast)


def jobs() -> dict:
    """Every job function of (spark, tables_dir), by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    """Command-line entry point; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="python -m pitchlog", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="also write the result as Parquet to this new path (never replaced)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
