"""Run one job from the command line and print or save its result.

    python -m tickerlake top_coins /data/warehouse
    python -m tickerlake candles_weekly /data/warehouse --output /data/out/weekly --format parquet
    python -m tickerlake --list

Jobs that write need ``spark.checkpoint.dir`` (pass ``--conf``), e.g.
``--conf spark.checkpoint.dir=hdfs:///shared/tickerlake``.
"""

from __future__ import annotations

import argparse
import inspect

from tickerlake import jobs
from tickerlake.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("warehouse", nargs="?", help="folder with one Parquet file or folder per table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.warehouse:
        parser.error(f"unknown job {args.job!r} or missing warehouse folder")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, extra_conf=conf)
    result = registry[args.job](spark, args.warehouse)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
