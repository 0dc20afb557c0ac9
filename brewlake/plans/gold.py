"""Gold-tier queries: aggregates of the silver ratings, published as tables.

The summary queries write their gold table into a database of their own in
the session's warehouse and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.catalog import scratch_database
from brewlake.functions.skew import frequent_keys
from brewlake.operators import enrich as E
from brewlake.operators import gold as G
from brewlake.operators.events import filter_event_type
from brewlake.plans.silver import EXTRACT_CUSTOMER_RATINGS_SQL, bronze, profiles, silver_ratings
from brewlake.sinks import save_table
from brewlake.sources.tables import read_table


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
            database: str | None = None) -> DataFrame:
    """Write ``df`` as gold table ``name`` (overwrite) and return the stored table."""
    db = database or scratch_database(spark, "gold")
    table = f"{db}.{name}"
    save_table(df, table, "overwrite", partition_by)
    return spark.table(table).select(*df.columns)


SILVER_CTE = f"WITH silver AS ({EXTRACT_CUSTOMER_RATINGS_SQL})"


def customer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-rating events before they meet the profiles, for totals per customer."""
    return filter_event_type(bronze(spark, data_dir))


def store_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, mean, minimum and maximum per store (gold table)."""
    return publish(spark, G.summarize_ratings(silver_ratings(spark, data_dir), "storeId"), "store_rating_summary")


STORE_RATING_SUMMARY_SQL = SILVER_CTE + """
SELECT storeId, count(*) AS rows, count(rating) AS ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM silver WHERE storeId IS NOT NULL GROUP BY storeId
"""


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, mean, minimum and maximum per menu item (gold table)."""
    return publish(spark, G.summarize_ratings(silver_ratings(spark, data_dir), "itemId"), "item_rating_summary")


ITEM_RATING_SUMMARY_SQL = SILVER_CTE + """
SELECT itemId, count(*) AS rows, count(rating) AS ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM silver WHERE itemId IS NOT NULL GROUP BY itemId
"""


def customer_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer rating statistics with first and last rating time (gold table)."""
    totals = G.customer_rating_summary(customer_ratings(spark, data_dir))
    return publish(spark, G.per_matching_profile(totals, profiles(spark, data_dir), ("rows", "ratings")), "customer_rating_summary")


CUSTOMER_RATING_SUMMARY_SQL = SILVER_CTE + """
SELECT customerId, count(*) AS rows, count(rating) AS ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(created) AS first_rated, max(created) AS last_rated
FROM silver GROUP BY customerId
"""


def daily_store_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rating count and mean per store, stored partitioned by day."""
    return publish(spark, G.daily_store_ratings(silver_ratings(spark, data_dir)), "daily_store_ratings", ["day"])


DAILY_STORE_RATINGS_SQL = SILVER_CTE + """
SELECT storeId, CAST(created AS DATE) AS day, count(*) AS rows, count(rating) AS ratings, avg(rating) AS avg_rating
FROM silver WHERE storeId IS NOT NULL GROUP BY storeId, CAST(created AS DATE)
"""


def state_city_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ratings with city, state and grand-total subtotals."""
    return G.state_city_rollup(silver_ratings(spark, data_dir), read_table(spark, data_dir, "stores"))


STATE_CITY_RATING_ROLLUP_SQL = SILVER_CTE + """
, located AS (
  SELECT upper(trim(st.state)) AS state, st.city, s.storeId, s.rating
  FROM silver s JOIN stores st ON s.storeId = st.storeId WHERE s.rating IS NOT NULL)
SELECT CAST(3 - grouping(state) - grouping(city) - grouping(storeId) AS INTEGER) AS level,
       state, city, storeId, count(*) AS ratings, avg(rating) AS avg_rating
FROM located GROUP BY ROLLUP (state, city, storeId)
"""


def store_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, ratings of each score 1 to 5 in five columns."""
    return G.store_rating_histogram(silver_ratings(spark, data_dir))


STORE_RATING_HISTOGRAM_SQL = SILVER_CTE + """
SELECT storeId,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS other
FROM silver WHERE storeId IS NOT NULL GROUP BY storeId
"""


def top_rated_stores(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 30) -> DataFrame:
    """The best-rated known stores with enough ratings."""
    summary = G.summarize_ratings(silver_ratings(spark, data_dir), "storeId")
    return G.top_rated_stores(summary, read_table(spark, data_dir, "stores"), k, min_ratings)


TOP_RATED_STORES_SQL = SILVER_CTE + """
, summary AS (SELECT storeId, count(rating) AS ratings, avg(rating) AS avg_rating
              FROM silver WHERE storeId IS NOT NULL GROUP BY storeId)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, s.storeId) AS INTEGER) AS rank,
       s.storeId, st.name, s.ratings, s.avg_rating
FROM summary s JOIN stores st ON s.storeId = st.storeId
WHERE s.ratings >= 30
ORDER BY rank LIMIT 10
"""


def top_items_per_store(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each store's most often rated menu items."""
    return G.top_items_per_store(silver_ratings(spark, data_dir), k)


TOP_ITEMS_PER_STORE_SQL = SILVER_CTE + """
, per_item AS (SELECT storeId, itemId, count(*) AS rows, avg(rating) AS avg_rating
               FROM silver WHERE storeId IS NOT NULL AND itemId IS NOT NULL GROUP BY storeId, itemId)
SELECT storeId, rank, itemId, rows, avg_rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY storeId ORDER BY rows DESC, itemId) AS INTEGER) AS rank
  FROM per_item) WHERE rank <= 3
"""


def weekly_store_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean rating per store and its change from the previous rated week."""
    return G.weekly_store_rating_trend(silver_ratings(spark, data_dir))


WEEKLY_STORE_RATING_TREND_SQL = SILVER_CTE + """
, weekly AS (SELECT storeId, CAST(date_trunc('week', created) AS DATE) AS week_start,
                    count(*) AS ratings, avg(rating) AS avg_rating
             FROM silver WHERE storeId IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)
SELECT storeId, week_start, ratings, avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY storeId ORDER BY week_start) AS change
FROM weekly
"""


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and ratings per join-month cohort and event month."""
    return G.join_cohort_activity(silver_ratings(spark, data_dir))


JOIN_COHORT_ACTIVITY_SQL = SILVER_CTE + """
SELECT CAST(date_trunc('month', joined) AS DATE) AS cohort, CAST(date_trunc('month', created) AS DATE) AS month,
       count(DISTINCT customerId) AS raters, count(*) AS ratings
FROM silver GROUP BY 1, 2
"""


def membership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, points and membership age by active flag."""
    return G.membership_summary(profiles(spark, data_dir))


MEMBERSHIP_SUMMARY_SQL = """
SELECT active, count(*) AS customers, count(membership) AS members,
       CAST(coalesce(sum(membership.points), 0) AS BIGINT) AS points_total,
       max(membership.points) AS points_max, min(membership.since) AS first_since
FROM customer_profiles GROUP BY active
"""


def store_member_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the share of rating traffic from loyalty members."""
    return G.store_member_share(E.rating_customer_facts(bronze(spark, data_dir), profiles(spark, data_dir)))


STORE_MEMBER_SHARE_SQL = """
WITH facts AS (
  SELECT e.storeId, e.rating, p.membership IS NOT NULL AS isMember
  FROM customer_profiles p JOIN bronze_events e ON p.customerId = e.customerId
  WHERE e.eventType = 'CustomerRatingEventType' AND e.storeId IS NOT NULL)
SELECT storeId, count(*) AS rows, count(*) FILTER (WHERE isMember) AS member_rows,
       count(*) FILTER (WHERE isMember) / count(*) AS member_share,
       avg(CASE WHEN isMember THEN rating END) AS member_avg_rating,
       avg(CASE WHEN NOT isMember THEN rating END) AS other_avg_rating
FROM facts GROUP BY storeId
"""


def inactive_customer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings left by customers whose matched profile is inactive."""
    return G.inactive_customer_ratings(customer_ratings(spark, data_dir), profiles(spark, data_dir))


INACTIVE_CUSTOMER_RATINGS_SQL = """
SELECT p.customerId, count(*) AS ratings, avg(e.rating) AS avg_rating
FROM customer_profiles p JOIN bronze_events e ON p.customerId = e.customerId
WHERE e.eventType = 'CustomerRatingEventType' AND p.active = false
GROUP BY p.customerId
"""


def events_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, flagship rows dated before the customer joined."""
    # Each event meets its profiles here, so frequent customers are spread over tasks in the join.
    ratings = customer_ratings(spark, data_dir)
    hot = frequent_keys(ratings, "customerId")
    return G.events_before_joining(E.extract_customer_ratings(ratings, profiles(spark, data_dir), hot_keys=hot))


EVENTS_BEFORE_JOINING_SQL = SILVER_CTE + """
SELECT customerId, count(*) AS early_rows, min(created) AS first_event, max(joined) AS joined
FROM silver WHERE created < joined GROUP BY customerId
"""


def customer_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known customer's latest event and the days from joining to it."""
    return G.customer_last_activity(bronze(spark, data_dir), profiles(spark, data_dir))


CUSTOMER_LAST_ACTIVITY_SQL = """
WITH j AS (SELECT customerId, min(created) AS joined FROM customer_profiles GROUP BY customerId),
     a AS (SELECT customerId, count(*) AS events, max(created) AS last_event
           FROM bronze_events WHERE customerId IS NOT NULL GROUP BY customerId)
SELECT j.customerId, j.joined, coalesce(a.events, 0) AS events, a.last_event,
       CAST(floor(date_diff('microsecond', j.joined, a.last_event) / 86400000000.0) AS BIGINT) AS days_since_join
FROM j LEFT JOIN a ON j.customerId = a.customerId
"""


def late_event_audit(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Per event day, events arriving later than the limit and the largest delay."""
    return G.late_event_audit(bronze(spark, data_dir), limit_seconds)


LATE_EVENT_AUDIT_SQL = """
SELECT CAST(created AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE date_diff('microsecond', created, ingestedAt) > 3600000000) AS late,
       count(*) FILTER (WHERE ingestedAt < created) AS early,
       CAST(floor(max(date_diff('microsecond', created, ingestedAt)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM bronze_events GROUP BY 1
"""


def store_item_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and menu item, rating count and mean with the item's details, for menu decisions."""
    return G.store_item_ratings(silver_ratings(spark, data_dir), read_table(spark, data_dir, "menu_items"))


STORE_ITEM_RATING_MATRIX_SQL = SILVER_CTE + """
, pairs AS (SELECT storeId, itemId, count(*) AS rows, count(rating) AS ratings, avg(rating) AS avg_rating
            FROM silver WHERE storeId IS NOT NULL AND itemId IS NOT NULL GROUP BY storeId, itemId)
SELECT p.storeId, p.itemId, m.name AS item_name, m.price, p.rows, p.ratings, p.avg_rating
FROM pairs p LEFT JOIN menu_items m ON p.itemId = m.itemId
"""


def store_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days rated well below the store's own trailing 28-day mean, for operations follow-up."""
    return G.store_rating_alerts(silver_ratings(spark, data_dir))


STORE_RATING_ALERTS_SQL = SILVER_CTE + """
, daily AS (SELECT storeId, CAST(created AS DATE) AS day, count(*) AS ratings, sum(rating) AS s
            FROM silver WHERE storeId IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2),
scored AS (
  SELECT d.storeId, d.day, d.ratings, d.s / d.ratings AS avg_rating,
         (SELECT sum(p.ratings) FROM daily p WHERE p.storeId = d.storeId
            AND p.day BETWEEN d.day - INTERVAL 28 DAY AND d.day - INTERVAL 1 DAY) AS trailing_ratings,
         (SELECT sum(p.s) FROM daily p WHERE p.storeId = d.storeId
            AND p.day BETWEEN d.day - INTERVAL 28 DAY AND d.day - INTERVAL 1 DAY) AS trailing_sum
  FROM daily d)
SELECT storeId, day, ratings, avg_rating, trailing_ratings, trailing_sum / trailing_ratings AS trailing_avg,
       trailing_sum / trailing_ratings - avg_rating AS drop
FROM scored
WHERE ratings >= 5 AND trailing_ratings >= 20 AND trailing_sum / trailing_ratings - avg_rating >= 1.0
"""


def item_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean rating per menu item and its change from the item's previous rated week."""
    return G.weekly_rating_trend(silver_ratings(spark, data_dir), "itemId")


ITEM_RATING_TREND_SQL = SILVER_CTE + """
, weekly AS (SELECT itemId, CAST(date_trunc('week', created) AS DATE) AS week_start,
                    count(*) AS ratings, avg(rating) AS avg_rating
             FROM silver WHERE itemId IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)
SELECT itemId, week_start, ratings, avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY itemId ORDER BY week_start) AS change
FROM weekly
"""


def customer_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose last two weeks of ratings moved a point or more from their own mean."""
    daily = G.customer_rating_days(customer_ratings(spark, data_dir))
    return G.customer_rating_drift(G.per_matching_profile(daily, profiles(spark, data_dir), ("ratings", "rating_sum")))


CUSTOMER_RATING_DRIFT_SQL = SILVER_CTE + """
, daily AS (SELECT customerId, CAST(created AS DATE) AS day, count(*) AS n, sum(rating) AS s
            FROM silver WHERE rating IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, max(day) OVER (PARTITION BY customerId) AS last_day FROM daily),
totals AS (
  SELECT customerId, max(last_day) AS last_day, sum(n) AS ratings, sum(s) AS total,
         sum(CASE WHEN day > last_day - INTERVAL 14 DAY THEN n ELSE 0 END) AS recent_ratings,
         sum(CASE WHEN day > last_day - INTERVAL 14 DAY THEN s END) AS recent_total
  FROM marked GROUP BY customerId)
SELECT customerId, CAST(last_day AS DATE) AS last_day, CAST(ratings AS BIGINT) AS ratings, total / ratings AS avg_rating,
       CAST(recent_ratings AS BIGINT) AS recent_ratings, recent_total / recent_ratings AS recent_avg,
       recent_total / recent_ratings - total / ratings AS drift
FROM totals
WHERE ratings >= 10 AND recent_ratings >= 3 AND abs(recent_total / recent_ratings - total / ratings) >= 1.0
"""


def points_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per store and loyalty points band, to see whether members rate differently."""
    return G.ratings_by_points_band(E.rating_band_facts(bronze(spark, data_dir), profiles(spark, data_dir)))


POINTS_BAND_RATINGS_SQL = """
WITH facts AS (
  SELECT e.storeId, e.rating,
         CASE WHEN p.membership.points IS NULL THEN 'none'
              WHEN p.membership.points < 1000 THEN 'under_1000'
              WHEN p.membership.points <= 10000 THEN '1000_to_10000'
              ELSE 'over_10000' END AS band
  FROM customer_profiles p JOIN bronze_events e ON p.customerId = e.customerId
  WHERE e.eventType = 'CustomerRatingEventType' AND e.storeId IS NOT NULL)
SELECT storeId, band, count(*) AS rows, count(rating) AS ratings, avg(rating) AS avg_rating
FROM facts GROUP BY storeId, band
"""
