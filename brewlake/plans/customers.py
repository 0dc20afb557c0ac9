"""Customer queries: dimension hygiene, identity, relational bridge, sessions."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.catalog import scratch_database
from brewlake.functions.pseudonyms import pseudonym
from brewlake.operators import customers as C
from brewlake.operators import enrich as E
from brewlake.operators import responses as R
from brewlake.operators.recovery import recovered_ratings
from brewlake.operators.sessions import customer_sessions
from brewlake.plans.silver import bronze, profiles
from brewlake.session import checkpoint_root
from brewlake.sinks import publish_partitions, save_table
from brewlake.sources.tables import read_table


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids re-sent in several profile rows, with distinct versions."""
    return C.duplicate_customer_ids(profiles(spark, data_dir))


DUPLICATE_CUSTOMER_IDS_SQL = """
WITH v AS (SELECT customerId, count(*) AS n FROM customer_profiles GROUP BY ALL)
SELECT customerId, sum(n)::BIGINT AS rows, count(*) AS versions FROM (
  SELECT customerId, active, created, firstName, lastName, email, nickname, membership, preferences, count(*) AS n
  FROM customer_profiles GROUP BY ALL) GROUP BY customerId HAVING sum(n) > 1
"""


def customer_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For re-sent customers with differing rows, the fields that changed."""
    return C.customer_profile_changes(profiles(spark, data_dir))


CUSTOMER_PROFILE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_profiles)
SELECT customerId, count(*) AS versions,
  list_filter([
    CASE WHEN count(DISTINCT row(active)) > 1 THEN 'active' END,
    CASE WHEN count(DISTINCT row(created)) > 1 THEN 'created' END,
    CASE WHEN count(DISTINCT row(email)) > 1 THEN 'email' END,
    CASE WHEN count(DISTINCT row(firstName)) > 1 THEN 'firstName' END,
    CASE WHEN count(DISTINCT row(lastName)) > 1 THEN 'lastName' END,
    CASE WHEN count(DISTINCT row(membership)) > 1 THEN 'membership' END,
    CASE WHEN count(DISTINCT row(nickname)) > 1 THEN 'nickname' END,
    CASE WHEN count(DISTINCT row(preferences)) > 1 THEN 'preferences' END], lambda x: x IS NOT NULL) AS changed
FROM d GROUP BY customerId HAVING count(*) >= 2
"""


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several customers, ignoring case and accents."""
    return C.duplicate_emails(profiles(spark, data_dir))


DUPLICATE_EMAILS_SQL = """
SELECT min(email) AS email, count(DISTINCT customerId) AS customers, count(*) AS rows
FROM customer_profiles WHERE email IS NOT NULL
GROUP BY lower(strip_accents(email)) HAVING count(DISTINCT customerId) > 1
"""


def reconcile_crm_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational customers matched to profiles by email, with one-sided groups."""
    return C.reconcile_emails(read_table(spark, data_dir, "crm_customers"), profiles(spark, data_dir))


RECONCILE_CRM_PROFILES_SQL = """
WITH u AS (
  SELECT trim(email) AS e, id AS crm, NULL::VARCHAR AS prof FROM crm_customers WHERE email IS NOT NULL
  UNION ALL
  SELECT trim(email), NULL::BIGINT, customerId FROM customer_profiles WHERE email IS NOT NULL)
SELECT min(e) AS email, count(DISTINCT crm) AS crm_ids, count(DISTINCT prof) AS profile_ids,
       CASE WHEN count(crm) > 0 AND count(prof) > 0 THEN 'both'
            WHEN count(crm) > 0 THEN 'crm_only' ELSE 'profiles_only' END AS side
FROM u GROUP BY lower(strip_accents(e))
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped into people by shared emails, transitively."""
    checkpoint_root(spark)
    return C.identity_clusters(profiles(spark, data_dir))


def crm_as_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational customer table in the flagship's dimension shape."""
    return C.crm_as_customer_dimension(read_table(spark, data_dir, "crm_customers"))


CRM_AS_CUSTOMER_DIMENSION_SQL = """
SELECT CAST(id AS VARCHAR) AS customerId, first_name AS firstName, last_name AS lastName, email, created AS joined
FROM crm_customers
"""


def sessionize_customer_events(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Customer visits separated by more than 30 minutes of silence."""
    return customer_sessions(bronze(spark, data_dir), gap_minutes)


SESSIONIZE_CUSTOMER_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT customerId, eventId, created, rating FROM bronze_events WHERE customerId IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created) OVER w IS NULL OR created > lag(created) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY customerId ORDER BY created)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customerId ORDER BY created, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customerId, min(created) AS session_start, max(created) AS session_end, count(*) AS events,
       count(rating) AS ratings
FROM n GROUP BY customerId, sid
"""


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row a person across profiles and relational customers, with membership, events and ratings (gold table)."""
    checkpoint_root(spark)
    table = f"{scratch_database(spark, 'people')}.customer_360"
    save_table(C.customer_360(profiles(spark, data_dir), read_table(spark, data_dir, "crm_customers"), bronze(spark, data_dir)), table)
    return spark.table(table)


def pickup_rating_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many order pickups the same customer rated within 24 hours, and how soon."""
    return R.pickup_response(bronze(spark, data_dir))


PICKUP_RATING_RESPONSE_SQL = """
WITH p AS (SELECT customerId, eventId, min(created) AS created FROM bronze_events
           WHERE eventType = 'CustomerEvent' AND label = 'order.pickup' AND customerId IS NOT NULL GROUP BY ALL),
r AS (SELECT customerId, eventId, min(created) AS created FROM bronze_events
      WHERE eventType = 'CustomerRatingEventType' AND rating IS NOT NULL AND customerId IS NOT NULL GROUP BY ALL),
a AS (SELECT p.created, CASE WHEN r.created <= p.created + INTERVAL 24 HOUR THEN r.created END AS answer
      FROM p ASOF LEFT JOIN r ON p.customerId = r.customerId AND p.created < r.created)
SELECT CAST(created AS DATE) AS day, count(*) AS pickups, count(answer) AS answered, count(answer) / count(*) AS answered_share,
       avg(epoch_us(answer) - epoch_us(created)) / 1000000 AS avg_wait_seconds
FROM a GROUP BY 1
"""


def repeat_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who rated a store or item twice within a week, and how the second rating differed."""
    return R.repeat_raters(bronze(spark, data_dir))


REPEAT_RATERS_SQL = """
WITH t AS (SELECT *, CASE ratingType WHEN 'rating.store' THEN storeId WHEN 'rating.item' THEN itemId END AS targetId FROM bronze_events
           WHERE eventType = 'CustomerRatingEventType' AND customerId IS NOT NULL AND rating IS NOT NULL),
o AS (SELECT * FROM t WHERE targetId IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY customerId, ratingType, targetId, eventId ORDER BY ingestedAt, created, rating) = 1),
n AS (SELECT *, lead(created) OVER w AS second_rated, lead(rating) OVER w AS second_rating FROM o
      WINDOW w AS (PARTITION BY customerId, ratingType, targetId ORDER BY created, eventId))
SELECT customerId, ratingType, targetId, created AS first_rated, second_rated, rating AS first_rating, second_rating,
       CAST(second_rating AS BIGINT) - rating AS change
FROM n WHERE second_rated <= created + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY customerId, ratingType, targetId ORDER BY created, eventId) = 1
"""


def publish_ratings(spark: SparkSession, events: DataFrame, customers: DataFrame, table: str) -> None:
    """Keep silver in two parts, ``extracted`` and ``recovered``, each replaced as a whole when this is run again."""
    silver = E.extract_customer_ratings(events, customers).withColumn("origin", F.lit("extracted"))
    publish_partitions(silver, table, "origin")


def recover_ratings(spark: SparkSession, events: DataFrame, customers: DataFrame, table: str) -> None:
    """Add the ratings that silver lacks only for how their tag or customer id is written.

    They are a part of the table of their own, so a repeated run adds nothing twice, while events that
    were delivered twice stay two rows. Readers see all recovered rows or none.
    """
    publish_partitions(recovered_ratings(events, customers).withColumn("origin", F.lit("recovered")), table, "origin", ["recovered"])


def recover_dropped_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings brought back into silver although their tag or customer id is padded or in the wrong case."""
    table = f"{scratch_database(spark, 'recovery')}.silver"
    events, customers = bronze(spark, data_dir), profiles(spark, data_dir)
    publish_ratings(spark, events, customers, table)
    recover_ratings(spark, events, customers, table)
    return spark.table(table).where("origin = 'recovered'").drop("origin")


RECOVER_DROPPED_RATINGS_SQL = """
WITH e AS (
  SELECT *, translate(trim(customerId, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM bronze_events
  WHERE translate(trim(eventType, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'customerratingeventtype'
    AND eventId NOT IN (SELECT eventId FROM bronze_events JOIN customer_profiles USING (customerId)
                        WHERE eventType = 'CustomerRatingEventType')),
alike AS (SELECT translate(trim(customerId, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k, min(customerId) AS id
          FROM customer_profiles GROUP BY 1 HAVING count(DISTINCT customerId) = 1),
r AS (SELECT e.*, CASE WHEN e.customerId IN (SELECT customerId FROM customer_profiles) THEN e.customerId ELSE alike.id END AS id
      FROM e LEFT JOIN alike ON e.k = alike.k)
SELECT p.customerId, p.firstName, p.lastName, p.email, p.created AS joined, r.eventId, r.created, 'CustomerRatingEventType' AS eventType,
       r.label, r.rating, r.ratingType, r.storeId, r.itemId, r.ingestedAt
FROM r JOIN customer_profiles p ON p.customerId = r.id
"""


def publish_pseudonymised(silver: DataFrame, key: bytes, table: str) -> None:
    """Publish silver ratings without personal data; ``key`` turns customer ids into lasting pseudonyms."""
    save_table(silver.select(
        pseudonym("customerId", key).alias("person"), F.to_date(F.date_trunc("month", "joined")).alias("joined_month"),
        F.to_date("created").alias("day"), "rating", "ratingType", "storeId", "itemId"), table, "overwrite")


def pseudonymised_ratings(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Silver ratings for outside analysts: pseudonyms for customers, days for times. Without a key, one is made for this run."""
    table = f"{scratch_database(spark, 'published')}.ratings"
    publish_pseudonymised(E.extract_customer_ratings(bronze(spark, data_dir), profiles(spark, data_dir)), key or secrets.token_bytes(32), table)
    return spark.table(table)
