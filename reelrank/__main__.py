"""Run one job over a data folder.

    python -m reelrank JOB DATA_DIR [--show N] [--out PATH]
    python -m reelrank --list

Jobs are the public functions of ``reelrank.plans`` and ``reelrank.streaming``
that take ``(spark, data_dir)``. The result is shown, or written as Parquet
to a new folder with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from reelrank.config import build_session
from reelrank.plans import fresh_lists, ingest, profile, requests, serving, stored_model, training
from reelrank.streaming import ratings_stream, request_streams

MODULES = [ingest, profile, serving, stored_model, fresh_lists, training, requests, request_streams, ratings_stream]


def jobs() -> dict:
    """Every public function of the job modules whose first parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session(f"reelrank-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        # Never replace what is already at a path the caller named: the write fails if it exists.
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
