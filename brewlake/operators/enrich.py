"""Customer enrichment: the dimension projection and the event join.

The join is an inner equi-join on the customer id with the dimension on the
left. No join strategy is forced: Catalyst broadcasts the dimension only when
its statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and uses a
sort-merge join otherwise, where adaptive execution splits partitions of hot
customer ids. Callers may also salt known hot keys explicitly (see
``brewlake.functions.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.skew import salted_join
from brewlake.operators.events import CUSTOMER_RATING_TAG, filter_event_type
from brewlake.operators.gold import points_band

DIMENSION_COLUMNS = ("customerId", "firstName", "lastName", "email")


def customer_dimension(profiles: DataFrame, extra: tuple = ()) -> DataFrame:
    """Project profiles to customerId, firstName, lastName, email and joined (= created)."""
    return profiles.select(*DIMENSION_COLUMNS, F.col("created").alias("joined"), *extra)


def enrich(events: DataFrame, dimension: DataFrame, key: str = "customerId",
           hot_keys: list | None = None, salt_buckets: int = 16) -> DataFrame:
    """Attach dimension columns to events with an exactly equal, non-NULL key.

    Output columns: the key, the other dimension columns, then every other
    event column unchanged. Duplicate dimension keys multiply rows; events
    with NULL or unknown keys disappear. ``hot_keys`` salts those keys over
    ``salt_buckets`` tasks; the result is the same either way.
    """
    if hot_keys:
        return salted_join(dimension, events, key, hot_keys, salt_buckets)
    return dimension.join(events, key, "inner")


def extract_customer_ratings(events: DataFrame, profiles: DataFrame,
                             hot_keys: list | None = None) -> DataFrame:
    """Flagship: customer-rating events with the rating customer's details."""
    return enrich(filter_event_type(events, CUSTOMER_RATING_TAG), customer_dimension(profiles), hot_keys=hot_keys)


def enrich_all_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every event whose customer id matches a profile, whatever its kind."""
    return enrich(events, customer_dimension(profiles))


def rating_customer_facts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flagship rows carrying the matched profile's ``active`` flag and membership presence."""
    dim = customer_dimension(profiles, ("active", F.col("membership").isNotNull().alias("isMember")))
    return enrich(filter_event_type(events, CUSTOMER_RATING_TAG), dim)


def rating_band_facts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flagship rows carrying the matched profile's loyalty band."""
    dim = customer_dimension(profiles, (points_band(F.col("membership.points")).alias("band"),))
    return enrich(filter_event_type(events, CUSTOMER_RATING_TAG), dim)


def dropped_rating_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customer-rating events the flagship drops, with reason customer_null or customer_unknown."""
    tagged = filter_event_type(events, CUSTOMER_RATING_TAG)
    ids = profiles.select("customerId").where(F.col("customerId").isNotNull())
    unmatched = tagged.join(ids, "customerId", "left_anti")
    reason = F.when(F.col("customerId").isNull(), F.lit("customer_null")).otherwise(F.lit("customer_unknown"))
    return unmatched.select(*events.columns, reason.alias("reason"))


def enrich_store_item(silver: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """Silver ratings with the rated store's and menu item's details; no row dropped."""
    store_cols = stores.select("storeId", F.col("name").alias("store_name"), "city", "state")
    item_cols = items.select("itemId", F.col("name").alias("item_name"), "price")
    base = silver.select("customerId", "eventId", "created", "rating", "ratingType", "storeId", "itemId")
    return base.join(store_cols, "storeId", "left").join(item_cols, "itemId", "left").select(
        "customerId", "eventId", "created", "rating", "ratingType", "storeId", "itemId",
        "store_name", "city", "state", "item_name", "price",
    )
