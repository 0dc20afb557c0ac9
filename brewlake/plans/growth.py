"""Growth queries: weekly activity, signup funnel, items liked together, and the references that joins rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.catalog import scratch_database
from brewlake.operators import growth as G
from brewlake.operators import references as R
from brewlake.plans.silver import bronze, profiles
from brewlake.session import checkpoint_root
from brewlake.sinks import save_table
from brewlake.sources import json_feed as J
from brewlake.sources.tables import read_table


def weekly_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, how many active customers are new, kept, returning or lost."""
    return G.weekly_growth(bronze(spark, data_dir))


WEEKLY_CUSTOMER_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT customerId AS c, CAST(date_trunc('week', created) AS DATE) AS week FROM bronze_events WHERE customerId IS NOT NULL),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a),
s AS (SELECT a.week, (SELECT count(*) FROM a b WHERE b.c = a.c AND b.week = a.week - 7) AS last_week,
             (SELECT count(*) FROM a b WHERE b.c = a.c AND b.week < a.week) AS earlier FROM a)
SELECT week, (SELECT count(*) FROM s WHERE s.week = w.week) AS active, (SELECT count(*) FROM s WHERE s.week = w.week AND earlier = 0) AS new,
  (SELECT count(*) FROM s WHERE s.week = w.week AND last_week = 1) AS kept,
  (SELECT count(*) FROM s WHERE s.week = w.week AND earlier > 0 AND last_week = 0) AS returned,
  (SELECT count(*) FROM a WHERE a.week = w.week - 7 AND a.c NOT IN (SELECT c FROM a b WHERE b.week = w.week)) AS lost
FROM w
"""


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup week, how many customers go on to log in, pick up an order and rate within 30 days."""
    return G.signup_funnel(bronze(spark, data_dir))


SIGNUP_FUNNEL_SQL = """
WITH e AS (SELECT customerId AS c, created AS t, CASE WHEN eventType = 'CustomerRatingEventType' THEN 'rating'
                  WHEN eventType = 'CustomerEvent' THEN label END AS step FROM bronze_events WHERE customerId IS NOT NULL),
s AS (SELECT c, min(t) AS t FROM e WHERE step = 'customer.signup' GROUP BY c),
l AS (SELECT s.c, s.t AS s, e.t FROM s JOIN e ON e.c = s.c AND step = 'customer.login' AND e.t > s.t AND e.t <= s.t + INTERVAL 720 HOUR),
p AS (SELECT DISTINCT l.c, s, e.t FROM l JOIN e ON e.c = l.c AND step = 'order.pickup' AND e.t > l.t AND e.t <= s + INTERVAL 720 HOUR),
r AS (SELECT DISTINCT p.c FROM p JOIN e ON e.c = p.c AND step = 'rating' AND e.t > p.t AND e.t <= s + INTERVAL 720 HOUR)
SELECT CAST(date_trunc('week', t) AS DATE) AS week, count(*) AS signups, count(*) FILTER (c IN (SELECT c FROM l)) AS logged_in,
       count(*) FILTER (c IN (SELECT c FROM p)) AS picked_up, count(*) FILTER (c IN (SELECT c FROM r)) AS rated
FROM s GROUP BY 1
"""


def menu_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items that the same customers like, with the lift of each pair."""
    return G.item_pairs(bronze(spark, data_dir), read_table(spark, data_dir, "menu_items"))


MENU_ITEM_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT customerId AS c, itemId AS i, name FROM bronze_events JOIN menu_items USING (itemId)
           WHERE eventType = 'CustomerRatingEventType' AND ratingType = 'rating.item' AND rating >= 4 AND customerId IS NOT NULL),
n AS (SELECT i, count(*) AS n FROM l GROUP BY i)
SELECT a.i AS first_item, b.i AS second_item, min(a.name) AS first_name, min(b.name) AS second_name, min(x.n) AS first_likers, min(y.n) AS second_likers,
       count(*) AS both_likers, count(*) * (SELECT count(DISTINCT c) FROM l) / (min(x.n) * min(y.n)) AS lift
FROM l a JOIN l b ON a.c = b.c AND a.i < b.i JOIN n x ON x.i = a.i JOIN n y ON y.i = b.i GROUP BY 1, 2
"""


def audit_references(sources: dict[str, DataFrame], targets: dict[str, DataFrame], table: str) -> DataFrame:
    """Count the references of each source by kind of match, and store the near and unmatched values in ``table``."""
    values = R.referring_values(sources, targets).checkpoint()
    save_table(values.where("match in ('near', 'unmatched')"), table)
    return R.reference_summary(values, list(sources), list(targets))


def audit_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, store and item ids of events and the ratings feed, checked against the tables they refer to."""
    checkpoint_root(spark)
    feed = J.parse_lines(J.feed_lines(read_table(spark, data_dir, "json_lines"), J.RATING_FEED)).where("_valid")
    targets = {"customerId": profiles(spark, data_dir), "storeId": read_table(spark, data_dir, "stores"), "itemId": read_table(spark, data_dir, "menu_items")}
    ratings = feed.select(*(J.text_at(F.col("_v"), f"$.{c}").alias(c) for c in targets))
    return audit_references({"bronze_events": bronze(spark, data_dir), "customer_ratings": ratings}, targets, f"{scratch_database(spark, 'links')}.values")


AUDIT_TABLE_LINKS_SQL = """
WITH j AS (SELECT line FROM json_lines WHERE feed = 'customer_ratings' AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'),
v AS (SELECT 'bronze_events' AS source, unnest(['customerId', 'storeId', 'itemId']) AS k, unnest([customerId, storeId, itemId]) AS v FROM bronze_events
      UNION ALL SELECT 'customer_ratings', unnest(['customerId', 'storeId', 'itemId']), unnest([line->>'customerId', line->>'storeId', line->>'itemId']) FROM j),
t AS (SELECT 'customerId' AS k, customerId AS v FROM customer_profiles UNION SELECT 'storeId', storeId FROM stores UNION SELECT 'itemId', itemId FROM menu_items),
m AS (SELECT v.*, CASE WHEN v IS NULL THEN 'missing' WHEN (k, v) IN (SELECT (k, v) FROM t) THEN 'matched'
        WHEN (k, translate(trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) IN (
          SELECT (k, translate(trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) FROM t) THEN 'near' ELSE 'unmatched' END AS m FROM v)
SELECT source, k, count(*), count(*) FILTER (m = 'missing'), count(*) FILTER (m = 'matched'), count(*) FILTER (m = 'near'),
       count(*) FILTER (m = 'unmatched'), count(DISTINCT v) FILTER (m = 'unmatched') FROM m GROUP BY ALL
"""
