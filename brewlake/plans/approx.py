"""Approximate queries over the bronze event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators import approx as A
from brewlake.operators.events import CUSTOMER_RATING_TAG, RATING_KINDS, filter_event_type, filter_event_types
from brewlake.plans.silver import bronze
from brewlake.session import checkpoint_root


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers per day, all event kinds."""
    return A.daily_active_customers(bronze(spark, data_dir))


def approx_distinct_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers that rated each store."""
    return A.distinct_customers_per_store(filter_event_type(bronze(spark, data_dir), CUSTOMER_RATING_TAG))


def approx_rating_quantiles_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per menu item."""
    return A.rating_quantiles_per_item(filter_event_types(bronze(spark, data_dir), RATING_KINDS))


def approx_top_customers(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Customers producing at least 0.1% of events, found with bounded memory."""
    checkpoint_root(spark)
    events = bronze(spark, data_dir).where(F.col("customerId").isNotNull())
    return A.heavy_hitters(events, "customerId", share, share / 2)
