"""Silver-tier queries: the flagship extraction and the event-log views around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import enrich as E
from brewlake.operators import events as V
from brewlake.sources.tables import read_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_events")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows over the raw tables; the input of every gold query."""
    return E.extract_customer_ratings(bronze(spark, data_dir), profiles(spark, data_dir))


def extract_customer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep customer-rating events and attach the customer's name, email and join time."""
    return silver_ratings(spark, data_dir)


EXTRACT_CUSTOMER_RATINGS_SQL = """
SELECT p.customerId, p.firstName, p.lastName, p.email, p.created AS joined,
       e.eventId, e.created, e.eventType, e.label, e.rating, e.ratingType,
       e.storeId, e.itemId, e.ingestedAt
FROM customer_profiles p
JOIN bronze_events e ON p.customerId = e.customerId
WHERE e.eventType = 'CustomerRatingEventType'
"""


def filter_customer_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events tagged exactly as customer-rating events, all columns unchanged."""
    return V.filter_event_type(bronze(spark, data_dir))


FILTER_CUSTOMER_RATING_EVENTS_SQL = """
SELECT * FROM bronze_events WHERE eventType = 'CustomerRatingEventType'
"""


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles projected to the enrichment columns, created renamed to joined."""
    return E.customer_dimension(profiles(spark, data_dir))


CUSTOMER_DIMENSION_SQL = """
SELECT customerId, firstName, lastName, email, created AS joined FROM customer_profiles
"""


def enrich_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer details attached to every event with a matching customer id."""
    return E.enrich_all_events(bronze(spark, data_dir), profiles(spark, data_dir))


ENRICH_ALL_EVENTS_SQL = """
SELECT p.customerId, p.firstName, p.lastName, p.email, p.created AS joined,
       e.eventId, e.created, e.eventType, e.label, e.rating, e.ratingType,
       e.storeId, e.itemId, e.ingestedAt
FROM customer_profiles p
JOIN bronze_events e ON p.customerId = e.customerId
"""


def conform_event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known-kind event shaped to its kind's record."""
    return V.conform_event_kinds(bronze(spark, data_dir))


CONFORM_EVENT_KINDS_SQL = """
SELECT eventId, created, eventType, label,
       CASE WHEN eventType IN ('CustomerEvent', 'CustomerRatingEventType') THEN customerId END AS customerId,
       CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType') THEN rating END AS rating,
       CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType') THEN ratingType END AS ratingType,
       CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType') THEN storeId END AS storeId,
       CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType') THEN itemId END AS itemId,
       ingestedAt
FROM bronze_events
WHERE eventType IN ('BasicEvent', 'CustomerEvent', 'RatingEvent', 'CustomerRatingEventType')
"""


def rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat Rating records of the rating events."""
    return V.rating_records(bronze(spark, data_dir))


RATING_RECORDS_SQL = """
SELECT created, customerId, rating AS score, itemId AS item, storeId AS store
FROM bronze_events WHERE eventType IN ('CustomerRatingEventType', 'RatingEvent')
"""


def enrich_ratings_store_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver ratings with store and menu-item details."""
    return E.enrich_store_item(
        silver_ratings(spark, data_dir), read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "menu_items")
    )


ENRICH_RATINGS_STORE_ITEM_SQL = f"""
SELECT s.customerId, s.eventId, s.created, s.rating, s.ratingType, s.storeId, s.itemId,
       st.name AS store_name, st.city, st.state, m.name AS item_name, m.price
FROM ({EXTRACT_CUSTOMER_RATINGS_SQL}) s
LEFT JOIN stores st ON s.storeId = st.storeId
LEFT JOIN menu_items m ON s.itemId = m.itemId
"""


def dropped_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-rating events the flagship drops, with the reason."""
    return E.dropped_rating_events(bronze(spark, data_dir), profiles(spark, data_dir))


DROPPED_RATING_EVENTS_SQL = """
SELECT e.*, CASE WHEN e.customerId IS NULL THEN 'customer_null' ELSE 'customer_unknown' END AS reason
FROM bronze_events e
WHERE e.eventType = 'CustomerRatingEventType'
  AND NOT EXISTS (SELECT 1 FROM customer_profiles p WHERE p.customerId = e.customerId)
"""


def event_counts_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw kind tag, to watch the feed's mix."""
    return V.event_counts_by_tag(bronze(spark, data_dir))


EVENT_COUNTS_BY_TAG_SQL = """
SELECT eventType, count(*) AS events, count(customerId) AS customer_rows
FROM bronze_events GROUP BY eventType
"""


def preview_latest_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most recently arrived events in a repeatable order."""
    return V.latest_events(bronze(spark, data_dir), n)


PREVIEW_LATEST_EVENTS_SQL = """
SELECT * FROM bronze_events ORDER BY ingestedAt DESC, eventId DESC, created DESC LIMIT 20
"""


def dedupe_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id: its first arrival."""
    return V.dedupe_first_arrival(bronze(spark, data_dir))


def sample_events_by_tag(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A 1% per-tag random sample of bronze events for inspection."""
    return V.sample_by_tag(bronze(spark, data_dir), fraction, seed)
