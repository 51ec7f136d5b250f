"""Run a job from the command line.

    python -m yardstick --list
    python -m yardstick agency_scorecard_critical /data/indicators --show 20
    python -m yardstick score_indicators /data/indicators --out /data/out/scores --format csv
    python -m yardstick agency_scorecard_all /data/indicators --as-of 2021-10-01
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace
from datetime import date
from inspect import signature

from yardstick.catalog import jobs
from yardstick.config import DEFAULT
from yardstick.session import build_session
from yardstick.sources.sinks import write_report, write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m yardstick", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--as-of", type=date.fromisoformat, help="reporting date to score, e.g. 2021-10-01; default: the latest")
    parser.add_argument("--scales", help="saved share table to score with instead of learning one")
    parser.add_argument("--no-projection", action="store_true", help="take the values as they are, as for a closed year")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables and stream state")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.list:
        for name, fn in catalog.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    settings = {"as_of": args.as_of, "saved_scales": args.scales, "project": False if args.no_projection else None}
    settings = {name: value for name, value in settings.items() if value is not None}
    if settings and "cfg" not in signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} takes no --as-of, --scales or --no-projection")
    result = catalog[args.job](spark, args.data_dir, **({"cfg": replace(DEFAULT, **settings)} if settings else {}))
    if args.out:
        if args.format == "csv":
            write_report(result, args.out)
        else:
            write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
