"""Run one named query over a folder of topic dumps and write its result.

    spark-submit fleetflow/__main__.py status_changes /data/dumps /data/out/status_changes
    python -m fleetflow --list

The query names are the functions of :mod:`fleetflow.queries`; the result is
written as parquet (overwriting ``out``).  Work folders go under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def available() -> list[str]:
    from fleetflow import queries

    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet dumps")
    parser.add_argument("out", nargs="?", help="output folder for the result (parquet)")
    parser.add_argument("--list", action="store_true", help="list query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.query and args.tables and args.out):
        parser.error("query, tables and out are required")
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}; see --list")

    from fleetflow import queries
    from fleetflow.session import build_session

    spark = build_session(app_name=f"fleetflow-{args.query}")
    getattr(queries, args.query)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    # Run as a file by spark-submit: make the package importable from its checkout.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
