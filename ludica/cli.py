"""Command line: run the batch build, publish the answers, or run one query.

    python -m ludica.cli build   --dumps DIR --warehouse DIR [--no-resume]
    python -m ludica.cli publish --warehouse DIR --answers DIR
    python -m ludica.cli query   NAME --dumps DIR --out DIR [--target ID ...] [--genre NAME] [--year YEAR]

The session comes from ``spark-submit`` (or a local one when run directly);
on a cluster ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ludica import jobs
from ludica.plans import build


def query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ludica")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="raw dumps -> five game tables (resumable)")
    b.add_argument("--dumps", required=True)
    b.add_argument("--warehouse", required=True)
    b.add_argument("--no-resume", action="store_true")
    p = sub.add_parser("publish", help="stored game tables -> service answer tables")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--answers", required=True)
    q = sub.add_parser("query", help="run one query on the dumps and store its result")
    q.add_argument("name", choices=query_names())
    q.add_argument("--dumps", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--target", type=int, nargs="+",
                   help="game ids for similar_items_for_game (several) or genre_candidates (one)")
    q.add_argument("--genre", help="answer for this genre only")
    q.add_argument("--year", type=int, help="answer for this year only")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ludica-{args.command}").getOrCreate()
    if args.command == "build":
        build.build_game_tables(spark, args.dumps, args.warehouse, resume=not args.no_resume).show()
    elif args.command == "publish":
        build.publish_answer_tables(spark, args.warehouse, args.answers).show()
    else:
        job = getattr(jobs, args.name)
        kwargs = {}
        params = inspect.signature(job).parameters
        for name in ("genre", "year"):
            if getattr(args, name) is not None:
                if name not in params:
                    parser.error(f"{args.name} takes no {name}")
                kwargs[name] = getattr(args, name)
        if args.target:
            if "targets" in params:
                kwargs["targets"] = args.target
            elif "target" in params:
                kwargs["target"] = args.target[0]
            else:
                parser.error(f"{args.name} takes no target")
        job(spark, args.dumps, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
