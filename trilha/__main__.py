"""Command line: run one named query over a folder of tables.

    python -m trilha <query> --tables <folder> [--out <folder>] [--master local[8]]
                     [--checkpoint <shared folder>] [--show N]

The result is written as Parquet to --out, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from trilha.catalog import QUERIES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trilha", description="Run a trilha query over a folder of tables.")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--checkpoint", help="shared folder for staging and lineage cuts")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from trilha.session import build_session

    conf = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else {}
    spark = build_session(args.master, args.shuffle_partitions, **conf)
    result = QUERIES[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
