"""Command line: run a shop job over a folder of tables and write its results.

    python -m posy list
    python -m posy run best_sellers --tables /data/shop [--out /data/results] [--show 20]
    python -m posy apply cart_add_batch --tables /data/shop --out /data/shop_next

``run`` computes a query (its result is written as parquet under ``--out`` or
shown).  ``apply`` runs a change job and writes the new versions of the tables
it changes under ``--out``, one folder per table, plus the job's summary; the
input folder is never modified.  The part of a change job that several
outputs share is persisted while they are written, so it is computed once.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from posy.jobs import CHANGE_JOBS, QUERIES
from posy.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="posy", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list queries and change jobs")
    run = sub.add_parser("run", help="compute a query")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    apply = sub.add_parser("apply", help="run a change job and write new table versions")
    apply.add_argument("name", choices=sorted(CHANGE_JOBS))
    apply.add_argument("--tables", required=True)
    apply.add_argument("--out", required=True)
    for p in (run, apply):
        p.add_argument("--master")
        p.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("queries:", ", ".join(sorted(QUERIES)))
        print("change jobs:", ", ".join(sorted(CHANGE_JOBS)))
        return 0
    conf = dict(kv.split("=", 1) for kv in args.conf)
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(f"posy-{args.name}", master=args.master, conf=conf)
    if args.command == "run":
        df = QUERIES[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        kept: list = []

        def keep(df):
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        outputs = CHANGE_JOBS[args.name](spark, args.tables, keep=keep)
        for table, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{args.out}/{table}")
        for df in kept:
            df.unpersist()
    if owns_session:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
