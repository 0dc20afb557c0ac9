"""Daily store ratings, published every night with numbered corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.catalog import scratch_database
from brewlake.plans.silver import silver_ratings
from brewlake.session import checkpoint_root
from brewlake.sinks import publish_partitions

REVISIONS = "storeId string, day date, published date, version bigint, rows bigint, ratings bigint, avg_rating double"


def publish_revisions(spark: SparkSession, silver: DataFrame, table: str, until: dt.date) -> None:
    """Publish what the nightly runs up to midnight (UTC) of ``until`` have to add to ``table``.

    A run knows the rows with ``ingestedAt`` before its midnight. It adds a version of each store and event day
    with rows that the run before didn't know; earlier versions stay as they are. Missed runs are made up for
    with the dates they should have had, and a repeated run adds nothing. Only rows that arrived
    since the last published night are read; their sums are added to those of the last version.
    Rows without a store or an arrival time are in no version.
    """
    known = spark.table(table) if spark.catalog.tableExists(table) else None
    last = known.agg(F.max("published")).first()[0] if known is not None else None
    midnight = lambda day: F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    arrived = silver.where(F.col("storeId").isNotNull() & (F.col("ingestedAt") < midnight(until)))
    if last is not None:
        arrived = arrived.where(F.col("ingestedAt") >= midnight(last))
    added = arrived.groupBy("storeId", F.to_date("created").alias("day"), F.date_add(F.to_date("ingestedAt"), 1).alias("published")).agg(
        F.lit(1).cast("long").alias("version"), F.count(F.lit(1)).alias("rows"), F.count("rating").alias("ratings"),
        F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("rating_sum")).checkpoint()
    if added.isEmpty():
        return
    steps = added
    if known is not None:
        touched = added.select(F.col("storeId").alias("_store"), F.col("day").alias("_day")).distinct()
        newest = F.max_by(F.struct("published", "version", "rows", "ratings", "rating_sum"), "version").alias("_last")
        steps = added.unionByName(
            known.join(touched, (F.col("storeId") == F.col("_store")) & F.col("day").eqNullSafe(F.col("_day")), "left_semi")
            .groupBy("storeId", "day").agg(newest).select("storeId", "day", "_last.*"))
    so_far = Window.partitionBy("storeId", "day").orderBy("published")
    totals = steps.select("storeId", "day", "published", *[F.sum(c).over(so_far).alias(c) for c in ("version", "rows", "ratings", "rating_sum")])
    fresh = totals if last is None else totals.where(F.col("published") > F.lit(last))
    mean = F.try_divide(F.col("rating_sum"), F.col("ratings")).alias("avg_rating")
    publish_partitions(fresh.select("storeId", "day", "version", "rows", "ratings", "rating_sum", mean, "published"), table, "published")


def publish_rating_revisions(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """All published versions of each store's daily ratings, after a few runs that each make up for missed nights."""
    checkpoint_root(spark)
    silver = silver_ratings(spark, data_dir)
    first, last = silver.agg(F.min("ingestedAt"), F.max("ingestedAt")).first()
    if first is None:
        return spark.createDataFrame([], REVISIONS)
    table = f"{scratch_database(spark, 'revisions')}.daily_store_ratings"
    for run in range(1, runs + 1):
        publish_revisions(spark, silver, table, (first + (last - first) * run / runs).date() + dt.timedelta(days=1))
    if not spark.catalog.tableExists(table):  # no rating has a store
        return spark.createDataFrame([], REVISIONS)
    return spark.table(table).select("storeId", "day", "published", "version", "rows", "ratings", "avg_rating")


PUBLISH_RATING_REVISIONS_SQL = """
WITH added AS (
  SELECT e.storeId, e.created::DATE AS day, e.ingestedAt::DATE + 1 AS published, count(*) AS n, count(e.rating) AS rated, sum(e.rating) AS total
  FROM customer_profiles p JOIN bronze_events e ON p.customerId = e.customerId
  WHERE e.eventType = 'CustomerRatingEventType' AND e.storeId IS NOT NULL GROUP BY ALL)
SELECT storeId, day, published::DATE AS published, row_number() OVER w AS version, (sum(n) OVER w)::BIGINT AS rows,
       (sum(rated) OVER w)::BIGINT AS ratings, (sum(total) OVER w) / nullif(sum(rated) OVER w, 0) AS avg_rating
FROM added WINDOW w AS (PARTITION BY storeId, day ORDER BY published)
"""
