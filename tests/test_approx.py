"""Approximate queries within their stated error of exact answers."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewlake.operators.approx import heavy_hitters
from brewlake.plans import approx as P
from brewlake.plans import silver as S


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_estimates_within_ten_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = S.bronze(spark, data_dir).where(F.col("customerId").isNotNull())
    exact = {r.day: (r.events, r.n) for r in events.groupBy(F.to_date("created").alias("day")).agg(
        F.count("*").alias("events"), F.count_distinct("customerId").alias("n")).collect()}
    for r in P.approx_daily_active_customers(spark, data_dir).collect():
        assert r.events == exact[r.day][0]
        assert abs(r.customers_est - exact[r.day][1]) <= 0.1 * exact[r.day][1]
    tagged = events.where("eventType = 'CustomerRatingEventType' AND storeId IS NOT NULL")
    exact_store = dict(tagged.groupBy("storeId").agg(F.count_distinct("customerId")).collect())
    got = dict(P.approx_distinct_customers_per_store(spark, data_dir).collect())
    assert got.keys() == exact_store.keys()
    assert all(abs(got[k] - exact_store[k]) <= 0.1 * exact_store[k] for k in got)


def exact_quantile(values, q):
    values = sorted(values)
    need = math.ceil(q * len(values))
    return values[max(need, 1) - 1]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = S.bronze(spark, data_dir).where(
        "eventType IN ('CustomerRatingEventType', 'RatingEvent') AND itemId IS NOT NULL AND rating IS NOT NULL"
    ).select("itemId", "rating").collect()
    by_item = {}
    for r in rows:
        by_item.setdefault(r.itemId, []).append(r.rating)
    for r in P.approx_rating_quantiles_per_item(spark, data_dir).collect():
        values = by_item[r.itemId]
        assert r.ratings == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            allowed = {exact_quantile(values, x) for x in (q - 0.01, q, q + 0.01) if 0 < x <= 1}
            low, high = min(allowed), max(allowed)
            assert low <= got <= high


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_heavy_hitters_guarantees(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys = [r.customerId for r in S.bronze(spark, data_dir).where("customerId IS NOT NULL").select("customerId").collect()]
    counts = Counter(keys)
    n = len(keys)
    got = dict(P.approx_top_customers(spark, data_dir).collect())
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.0005 * n


def test_heavy_hitters_tiny_budget(spark):
    # One hot key among many rare ones, with a counter budget far below the key count.
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(5000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = dict(heavy_hitters(df, "k", share=0.1, error=0.05).collect())
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.05 * 8000


def test_sample_fraction_per_tag(spark, sf01):
    events = S.bronze(spark, sf01)
    sample = S.sample_events_by_tag(spark, sf01, 0.01, 5)
    assert sample.exceptAll(events).count() == 0
    sizes = dict(sample.groupBy("eventType").count().collect())
    for tag, n in events.groupBy("eventType").count().collect():
        f = 0.01
        assert abs(sizes.get(tag, 0) - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1
    again = S.sample_events_by_tag(spark, sf01, 0.01, 5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))
