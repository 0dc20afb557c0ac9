"""Profile history, recommendations and segments: structure and brute-force checks."""

from collections import defaultdict

from pyspark.sql import functions as F

from brewlake.plans import models as M
from brewlake.plans import silver as S


def test_history_matches_each_rating_once(spark, sf01):
    got = M.rating_history_by_customer_version(spark, sf01)
    ratings = S.bronze(spark, sf01).where("eventType = 'CustomerRatingEventType'")
    known = ratings.join(S.profiles(spark, sf01).select("customerId").distinct(), "customerId", "left_semi")
    assert got.count() == known.count()
    profiles = defaultdict(list)
    for p in S.profiles(spark, sf01).select("customerId", "created").distinct().collect():
        profiles[p.customerId].append(p.created)
    for r in got.limit(500).collect():
        earlier = [c for c in profiles[r.customerId] if c <= r.created]
        assert r.valid_from == (max(earlier) if earlier else min(profiles[r.customerId]))
        assert 1 <= r.version <= r.versions


def test_recommendations_shape(spark, sf01):
    recs = M.item_recommendations(spark, sf01, k=3)
    rows = recs.collect()
    assert rows
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r.customerId].append(r)
    for items in by_customer.values():
        ranks = sorted(r.rank for r in items)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 3
        scores = [r.score for r in sorted(items, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)
    raters = S.extract_customer_ratings(spark, sf01).where("itemId IS NOT NULL AND rating BETWEEN 1 AND 5")
    assert set(by_customer) == {r.customerId for r in raters.select("customerId").distinct().collect()}


def test_segments_cover_customers(spark, sf01):
    seg = M.customer_rating_segments(spark, sf01, k=4)
    silver = S.extract_customer_ratings(spark, sf01)
    assert seg.count() == silver.select("customerId").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
    shares = seg.select((F.col("morning_share") + F.col("afternoon_share") + F.col("evening_share")
                         + F.col("night_share")).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_recommendations_recover_held_out_taste(spark):
    from brewlake.operators.models import recommend_items

    # Made-up ratings: customers a* like items 0-4 and dislike 5-9, customers b* the opposite. Nobody rated
    # item 10, and item 11 isn't on the menu.
    rows = []
    held_out = {}
    for g, liked in (("a", range(0, 5)), ("b", range(5, 10))):
        for c in range(12):
            cid = f"{g}{c}"
            for i in range(10):
                if (c + i) % 5 == 0:
                    held_out[cid, f"I{i}"] = i in liked
                    continue
                rows.append((cid, f"I{i}", 5 if i in liked else 1))
            rows.append((cid, "I11", 5))
    ratings = spark.createDataFrame(rows, "customerId string, itemId string, rating int")
    items = spark.createDataFrame([(f"I{i}", f"item {i}") for i in range(11)], "itemId string, name string")
    recs = {(r.customerId, r.itemId): r for r in recommend_items(ratings, items, k=10).collect()}
    assert {key for key in recs if key[1] != "I10"} == set(held_out)
    for (cid, item), liked in held_out.items():
        score = recs[cid, item].score
        assert score >= 4 if liked else score <= 2
        assert recs[cid, item].rank == (1 if liked else 3) and recs[cid, "I10"].rank == 2


def test_recommendations_without_ratings_or_menu(spark):
    from brewlake.operators.models import recommend_items

    ratings = spark.createDataFrame([("c", "x", 5), (None, "x", 5), ("d", None, 1)], "customerId string, itemId string, rating int")
    items = spark.createDataFrame([("x", "X"), ("y", None), ("x", "X"), (None, "Z")], "itemId string, name string")
    assert [(r.customerId, r.itemId, r.item_name) for r in recommend_items(ratings, items).collect()] == [("c", "y", None)]
    assert recommend_items(ratings.limit(0), items).collect() == [] == recommend_items(ratings, items.limit(0)).collect()


def test_recommended_items_are_new_and_on_the_menu(spark, sf01):
    recs = M.item_recommendations(spark, sf01).select("customerId", "itemId")
    rated = S.extract_customer_ratings(spark, sf01).where("rating BETWEEN 1 AND 5").select("customerId", "itemId")
    assert recs.intersect(rated).count() == 0
    assert recs.join(spark.read.parquet(f"{sf01}/menu_items.parquet"), "itemId", "left_anti").count() == 0


def test_segments_recover_planted_groups(spark):
    import datetime as dt

    from brewlake.operators.models import segment_customers

    # Made-up silver rows: four planted behaviours (volume, score, store/item mix, time of day).
    rows = []
    plans = [(2, 5, "rating.store", 8), (2, 1, "rating.item", 20), (30, 3, "rating.store", 13), (30, 4, "rating.item", 2)]
    for g, (n, score, kind, hour) in enumerate(plans):
        for c in range(10):
            for k in range(n):
                rows.append((f"g{g}c{c}", dt.datetime(2024, 1, 1 + k % 28, hour), score, kind))
    silver = spark.createDataFrame(rows, "customerId string, created timestamp_ntz, rating int, ratingType string")
    seg = {r.customerId: r.segment for r in segment_customers(silver, k=4, seed=3).collect()}
    for g in range(4):
        assert len({seg[f"g{g}c{c}"] for c in range(10)}) == 1
    assert len({seg[f"g{g}c0"] for g in range(4)}) == 4


def test_history_as_of_every_rating(spark, sf01):
    got = {(r.eventId, r.created, r.customerId): r.valid_from
           for r in M.rating_history_by_customer_version(spark, sf01).select("eventId", "created", "customerId", "valid_from").distinct().collect()}
    joins = defaultdict(set)
    for p in S.profiles(spark, sf01).select("customerId", "created").collect():
        joins[p.customerId].add(p.created)
    ratings = S.bronze(spark, sf01).where("eventType = 'CustomerRatingEventType' AND customerId IS NOT NULL").collect()
    for r in ratings:
        if r.customerId not in joins:
            continue
        earlier = [c for c in joins[r.customerId] if c <= r.created]
        assert got[(r.eventId, r.created, r.customerId)] == (max(earlier) if earlier else min(joins[r.customerId]))
