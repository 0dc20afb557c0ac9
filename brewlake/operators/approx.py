"""Approximate aggregates that stay cheap and bounded at any scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable quantile summaries (``percentile_approx``); both
combine per-task sketches instead of shuffling raw rows, and so do heavy
hitters (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_active_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: exact event rows and estimated distinct customers."""
    return (
        events.where(F.col("customerId").isNotNull())
        .groupBy(F.to_date("created").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("customerId", rsd).alias("customers_est"))
    )


def distinct_customers_per_store(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store: estimated distinct customers."""
    return (
        ratings.where(F.col("storeId").isNotNull() & F.col("customerId").isNotNull())
        .groupBy("storeId")
        .agg(F.approx_count_distinct("customerId", rsd).alias("customers_est"))
    )


def rating_quantiles_per_item(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per item: exact rating count and approximate median and 90th percentile."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        ratings.where(F.col("itemId").isNotNull() & F.col("rating").isNotNull())
        .groupBy("itemId")
        .agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q"))
        .select("itemId", "ratings", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL rows, with counts within ``error`` of the total.

    Returned: every key whose count is at least share * N and no key below
    (share - error) * N. One sketch a task, of a size set by ``error`` alone, is
    merged into one; its estimates are never below the true count.
    """
    # The sketch is off by at most 3.5 / tracked of the total.
    tracked = math.ceil(8 / error)
    top = df.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key).cast("string"), F.lit(math.ceil(1 / (share - error))), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    return top.select("_total", F.inline("_top").alias(key, "events_est")).where(
        F.col("events_est") >= F.lit(share) * F.col("_total")
    ).select(key, F.col("events_est").cast("bigint").alias("events_est"))
