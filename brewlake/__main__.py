"""Command line for scheduled runs, with ``python -m brewlake`` or under spark-submit:

    spark-submit --py-files brewlake.zip brewlake/__main__.py bronze-to-silver \\
        --source bronze.events --customers bronze.customers --destination silver.ratings --mode append
    python -m brewlake silver-to-gold --silver silver.ratings --stores ref.stores --database gold
    python -m brewlake backfill --source bronze.events --customers bronze.customers \\
        --destination silver.ratings_by_day --first-day 2024-02-01 --last-day 2024-02-07

The session comes from the launcher's configuration; nothing here overrides it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from brewlake.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brewlake")
    sub = parser.add_subparsers(dest="command", required=True)
    b2s = sub.add_parser("bronze-to-silver", help="extract enriched customer ratings into the silver table")
    b2s.add_argument("--source", required=True)
    b2s.add_argument("--customers", required=True)
    b2s.add_argument("--destination", required=True)
    b2s.add_argument("--mode", default="errorifexists")
    b2s.add_argument("--hot-key-share", type=float, default=None,
                     help="salt customer ids holding at least this share of rating events")
    s2g = sub.add_parser("silver-to-gold", help="publish the gold tables from the silver table")
    s2g.add_argument("--silver", required=True)
    s2g.add_argument("--stores", required=True)
    s2g.add_argument("--database", required=True)
    bf = sub.add_parser("backfill", help="recompute day partitions of the day-partitioned silver table")
    bf.add_argument("--source", required=True)
    bf.add_argument("--customers", required=True)
    bf.add_argument("--destination", required=True)
    bf.add_argument("--first-day", required=True, type=dt.date.fromisoformat)
    bf.add_argument("--last-day", required=True, type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.getOrCreate()
    if args.command == "bronze-to-silver":
        jobs.bronze_to_silver(spark, args.source, args.customers, args.destination, args.mode, args.hot_key_share)
    elif args.command == "silver-to-gold":
        jobs.silver_to_gold(spark, args.silver, args.stores, args.database)
    else:
        jobs.backfill_days(spark, spark.table(args.source), spark.table(args.customers), args.destination,
                           args.first_day, args.last_day)


if __name__ == "__main__":
    main()
