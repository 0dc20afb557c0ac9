"""The flagship extraction and the event-log views, against plain SQL."""

import pytest
from pyspark.sql import functions as F

from brewlake.functions.skew import frequent_keys, rows_without, tiled_join
from brewlake.operators import enrich as E
from brewlake.operators import events as V
from brewlake.plans import silver as S
from tests.conftest import assert_same_rows

CASES = [
    (S.extract_customer_ratings, S.EXTRACT_CUSTOMER_RATINGS_SQL),
    (S.filter_customer_rating_events, S.FILTER_CUSTOMER_RATING_EVENTS_SQL),
    (S.customer_dimension, S.CUSTOMER_DIMENSION_SQL),
    (S.enrich_all_events, S.ENRICH_ALL_EVENTS_SQL),
    (S.conform_event_kinds, S.CONFORM_EVENT_KINDS_SQL),
    (S.rating_records, S.RATING_RECORDS_SQL),
    (S.enrich_ratings_store_item, S.ENRICH_RATINGS_STORE_ITEM_SQL),
    (S.dropped_rating_events, S.DROPPED_RATING_EVENTS_SQL),
    (S.event_counts_by_tag, S.EVENT_COUNTS_BY_TAG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_flagship_columns(spark, sf01):
    df = S.extract_customer_ratings(spark, sf01)
    assert df.columns == [
        "customerId", "firstName", "lastName", "email", "joined", "eventId", "created",
        "eventType", "label", "rating", "ratingType", "storeId", "itemId", "ingestedAt",
    ]
    assert dict(df.dtypes)["joined"] == "timestamp_ntz"


def test_flagship_edge_rows(spark):
    ts = "2024-01-02 03:04:05"
    # Made-up customers and events for the test.
    customers = spark.createDataFrame(
        [("C1", True, ts, "Ann", "Lee", "ann@x.test"), ("C1", False, ts, "Ann", "Lee", "ANN@x.test"),
         ("C2", False, "2025-01-01 00:00:00", "Bo", "Ng", None), (None, True, ts, "No", "Key", "n@x.test")],
        "customerId string, active boolean, created string, firstName string, lastName string, email string",
    ).withColumn("created", F.to_timestamp_ntz("created"))
    events = spark.createDataFrame(
        [("e1", "CustomerRatingEventType", "C1", 5), ("e1", "CustomerRatingEventType", "C1", 5),
         ("e2", "customerRatingEventType", "C1", 4), ("e3", "CustomerRatingEventType ", "C1", 4),
         ("e4", None, "C1", 3), ("e5", "CustomerRatingEventType", None, 2),
         ("e6", "CustomerRatingEventType", "c2", 1), ("e7", "CustomerRatingEventType", "C2", 9),
         ("e8", "CustomerEvent", "C2", None)],
        "eventId string, eventType string, customerId string, rating int",
    ).withColumn("created", F.to_timestamp_ntz(F.lit(ts)))
    out = E.extract_customer_ratings(events, customers)
    got = sorted((r.eventId, r.customerId, r.email) for r in out.collect())
    # two copies of e1 times two C1 profiles, and e7 for C2 dated before joining
    assert got == sorted([("e1", "C1", "ann@x.test"), ("e1", "C1", "ANN@x.test")] * 2 + [("e7", "C2", None)])
    assert V.filter_event_type(V.filter_event_type(events)).count() == V.filter_event_type(events).count()


def test_flagship_plan_pushes_filter_and_prunes(spark, sf01):
    plan = S.extract_customer_ratings(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(eventType,CustomerRatingEventType)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    dim_plan = S.customer_dimension(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "membership" not in dim_plan


def test_salted_join_equals_plain_join(spark, sf01):
    events = S.bronze(spark, sf01)
    profiles = S.profiles(spark, sf01)
    plain = E.extract_customer_ratings(events, profiles)
    hot = frequent_keys(events.where("eventType = 'CustomerRatingEventType'"), "customerId", 0.05, 0.5)
    assert hot
    salted = E.extract_customer_ratings(events, profiles, hot_keys=hot)
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_preview_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(S.preview_latest_events(spark, data_dir), S.PREVIEW_LATEST_EVENTS_SQL, data_dir)


def test_pairs_of_a_key_frequent_on_both_sides_are_shared_out(spark):
    people = spark.range(400).selectExpr("id", "if(id < 300, 'hot', string(id)) as k", "'same' as name")
    ratings = spark.range(500).selectExpr("id", "if(id < 300, 'hot', if(id < 310, null, string(id - 150))) as k", "id % 5 as score")
    got = tiled_join(people, ratings, "k", "id", tile_rows=50)
    want = people.drop("id").join(ratings.drop("id"), "k")
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    largest = got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 300 * 300 / 3


def test_an_anti_join_shares_out_rows_without_a_key(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(3000).selectExpr("id", "if(id < 1500, null, if(id < 2900, if(id % 2 = 0, 'hot', 'gone'), string(id))) as k")
        gone = spark.createDataFrame([("gone",), ("2950",)], "k string")
        left = rows_without(rows, gone, "k", ["hot", "gone"])
        assert sorted(r.id for r in left.collect()) == [i for i in range(3000) if not (1500 <= i < 2900 and i % 2) and i != 2950]
        assert left.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
