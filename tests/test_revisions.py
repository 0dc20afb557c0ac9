import datetime as dt

import pytest

from brewlake.catalog import scratch_database
from brewlake.operators.gold import daily_store_ratings
from brewlake.plans import revisions as R
from brewlake.plans.silver import silver_ratings
from tests.conftest import assert_same_rows, normalized_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_versions_and_the_last_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    versions = R.publish_rating_revisions(spark, data_dir)
    assert_same_rows(versions, R.PUBLISH_RATING_REVISIONS_SQL, data_dir)
    last = versions.groupBy("storeId", "day").agg({"version": "max"}).toDF("storeId", "day", "version")
    newest = versions.join(last, ["storeId", "day", "version"]).select("storeId", "day", "rows", "ratings", "avg_rating")
    assert normalized_rows(newest.collect()) == normalized_rows(daily_store_ratings(silver_ratings(spark, data_dir)).collect())


def test_a_late_rating_makes_a_new_version_and_a_repeated_run_none(spark):
    at = lambda day, hour=12: dt.datetime(2024, 5, day, hour)
    rows = [("S1", at(1), at(1), 4), ("S1", at(1), at(2, 0), 2), ("S2", at(1), at(1), None), ("S1", at(1), at(5), 3), (None, at(1), at(1), 5)]
    silver = spark.createDataFrame(rows, "storeId string, created timestamp_ntz, ingestedAt timestamp_ntz, rating int")
    table = f"{scratch_database(spark, 'revisions')}.ratings"
    day = lambda n: dt.date(2024, 5, n)
    read = lambda: sorted(tuple(r) for r in spark.table(table).select("storeId", "published", "version", "rows", "ratings", "avg_rating").collect())
    R.publish_revisions(spark, silver, table, day(1))
    assert not spark.catalog.tableExists(table)
    first = [("S1", day(2), 1, 1, 1, 4.0), ("S2", day(2), 1, 1, 0, None)]
    for _ in range(2):
        R.publish_revisions(spark, silver, table, day(2))
        assert read() == first
    for until in (9, 9, 12):
        R.publish_revisions(spark, silver, table, day(until))
        assert read() == sorted([*first, ("S1", day(3), 2, 2, 2, 3.0), ("S1", day(6), 3, 3, 3, 3.0)])
