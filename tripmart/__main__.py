"""Command line: `python -m tripmart refresh --input DIR --root DIR` rebuilds every layer;
`python -m tripmart run NAME --input DIR --output DIR` runs one job and stores its result."""

from __future__ import annotations

import argparse

from tripmart.plans import jobs
from tripmart.plans.bronze import PERIOD_END, PERIOD_START
from tripmart.plans.refresh import refresh_layers
from tripmart.session import build_session
from tripmart.sources.files import TripInputs
from tripmart.streaming import jobs as stream_jobs


def _job(name: str):
    for module in (jobs, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and gold tables")
    refresh.add_argument("--input", required=True, help="folder with the raw trip, zone and weather files")
    refresh.add_argument("--root", required=True, help="shared folder for the layer tables")
    refresh.add_argument("--start", default=PERIOD_START, help="first pickup time to load")
    refresh.add_argument("--end", default=PERIOD_END, help="pickup time at which the load ends")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("name")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        report = refresh_layers(spark, TripInputs.from_dir(args.input), args.root, args.start, args.end)
        report.show(truncate=False)
    else:
        _job(args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
