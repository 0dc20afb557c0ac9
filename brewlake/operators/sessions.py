"""Sessionization of customer events, split so a hot customer spreads over many tasks.

A session starts at a customer's first event and whenever the gap to the
previous event exceeds the limit. A window partitioned by customer alone
would put all of a dominant customer's events in one task, so events are
shuffled once by (customer, time bucket) and ordered only inside a bucket.

Inside a bucket every event whose gap to the previous event of the bucket
exceeds the limit starts a session; events before the bucket's first such
start form the bucket's head. Events are then reduced to fragments, one per
(customer, bucket, in-bucket start or head). Whether a head opens a new
session or continues the previous bucket's last session is decided on the
fragment table, which holds a handful of rows per customer and hour, with
windows ordered by time per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, gap_minutes: int = 30, bucket: str = "hour",
               key: str = "customerId", time: str = "created", distinct: bool = False) -> DataFrame:
    """One row per session: key, session_start, session_end, events, ratings.

    Each event counts once; with ``distinct`` repeated rows are collapsed
    first. A gap of exactly the limit continues a session. Event rows are
    shuffled once; de-duplication, the in-bucket window and the reduction to
    fragments all reuse that partitioning.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = events.withColumn("_bucket", F.date_trunc(bucket, time)).repartition(key, "_bucket")
    if distinct:
        ev = ev.dropDuplicates()

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag(time).over(in_bucket)
    marked = ev.withColumn("_opens", prev.isNotNull() & (F.col(time) > prev + gap))
    marked = marked.withColumn("_local", F.max(F.when(F.col("_opens"), F.col(time))).over(so_far))
    fragments = marked.groupBy(key, "_bucket", "_local").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.count(F.lit(1)).alias("_events"), F.count("rating").alias("_ratings"),
    )

    # Per customer, in time order: does a fragment open a session, and which
    # session does a continuing head belong to?
    ordered = Window.partitionBy(key).orderBy("_bucket", "_first")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.max("_last").over(before)
    opens = F.col("_local").isNotNull() | prev_last.isNull() | (F.col("_first") > prev_last + gap)
    flagged = fragments.withColumn("_own", F.when(opens, F.coalesce("_local", "_first")))
    sessions = flagged.withColumn("session_start", F.coalesce("_own", F.max("_own").over(before)))
    return sessions.groupBy(key, "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_ratings").alias("ratings"),
    )


def customer_sessions(bronze: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions over distinct (customerId, eventId, created, rating) events with a customer."""
    events = bronze.where(F.col("customerId").isNotNull()).select("customerId", "eventId", "created", "rating")
    return sessionize(events, gap_minutes, distinct=True)
