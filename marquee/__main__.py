"""Command line: run the warehouse jobs and reports with spark-submit.

    spark-submit -m marquee clean --raw /data/raw --out /data/cleaned
    spark-submit -m marquee star --cleaned /data/cleaned --raw /data/raw --out /data/star
    spark-submit -m marquee load --star /data/star --warehouse /data/warehouse [--replace]
    spark-submit -m marquee report genre_performance --raw /data/raw --out /data/reports/genres

(or ``python -m marquee ...``).  The checkpoint directory must name shared
storage: ``--conf spark.checkpoint.dir=...``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from marquee.operators.load import load_warehouse
from marquee.plans import catalog, jobs
from marquee.schemas import LOAD_ORDER
from marquee.session import apply_recommended_conf
from marquee.sources.tables import read_raw, read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="clean the raw tables into the cleaned layer")
    c.add_argument("--raw", required=True)
    c.add_argument("--out", required=True)
    s = sub.add_parser("star", help="build the star schema from the cleaned layer")
    s.add_argument("--cleaned", required=True)
    s.add_argument("--raw", required=True, help="folder holding language_codes")
    s.add_argument("--out", required=True)
    ld = sub.add_parser("load", help="merge (or replace) the star into the Parquet warehouse")
    ld.add_argument("--star", required=True)
    ld.add_argument("--warehouse", required=True)
    ld.add_argument("--replace", action="store_true")
    r = sub.add_parser("report", help="run a named query and write its result as Parquet")
    r.add_argument("name")
    r.add_argument("--raw", required=True)
    r.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    try:
        _run(spark, args)
    finally:
        spark.stop()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "clean":
        jobs.clean_all(read_raw(spark, args.raw), args.out)
    elif args.command == "star":
        jobs.build_star(jobs.read_cleaned(spark, args.cleaned), read_table(spark, args.raw, "language_codes"),
                        args.out)
    elif args.command == "load":
        star = {name: spark.read.parquet(f"{args.star}/{name}") for name in LOAD_ORDER}
        load_warehouse(star, args.warehouse, mode="replace" if args.replace else "upsert")
    elif args.command == "report":
        query = getattr(catalog, args.name, None)
        if query is None or not callable(query):
            raise SystemExit(f"unknown query {args.name!r}")
        query(spark, args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
