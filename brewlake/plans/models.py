"""Queries built on rating behaviour: profile history, recommendations and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.events import CUSTOMER_RATING_TAG, filter_event_type
from brewlake.operators.history import ratings_with_profile_version
from brewlake.operators.models import recommend_items, segment_customers
from brewlake.operators.silence import silence_scores
from brewlake.plans.silver import bronze, profiles, silver_ratings
from brewlake.session import checkpoint_root
from brewlake.sources.tables import read_table


def rating_history_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer rating with the profile version current when it was made."""
    return ratings_with_profile_version(filter_event_type(bronze(spark, data_dir), CUSTOMER_RATING_TAG),
                                        profiles(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top menu items per customer from a model of everyone's item ratings."""
    checkpoint_root(spark)
    ratings = silver_ratings(spark, data_dir).where(F.col("rating").between(1, 5))
    return recommend_items(ratings.select("customerId", "itemId", "rating"), read_table(spark, data_dir, "menu_items"), k)


def customer_rating_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Customers clustered by rating volume, mean, store/item mix and time of day."""
    ratings = filter_event_type(bronze(spark, data_dir), CUSTOMER_RATING_TAG)
    return segment_customers(ratings, k, profiles=profiles(spark, data_dir))


# Two weeks before the sample events end, so that their outcome can be looked up.
DEFAULT_CUTOFF = dt.datetime(2024, 3, 18)


def customer_silence_scores(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How likely each customer known by a cutoff is to stay away for the next two weeks, to aim win-back offers."""
    checkpoint_root(spark)
    return silence_scores(bronze(spark, data_dir), cutoff)
