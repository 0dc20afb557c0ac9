"""Gold-tier aggregates against plain SQL, on the regular and the odd tables."""

import pytest

from brewlake.plans import gold as Q
from tests.conftest import assert_same_rows

NAMES = [
    "store_rating_summary", "item_rating_summary", "customer_rating_summary", "daily_store_ratings",
    "state_city_rating_rollup", "store_rating_histogram", "top_rated_stores", "top_items_per_store",
    "weekly_store_rating_trend", "join_cohort_activity", "membership_summary", "store_member_share",
    "inactive_customer_ratings", "events_before_joining", "customer_last_activity", "late_event_audit",
    "store_item_rating_matrix", "store_rating_alerts", "item_rating_trend", "customer_rating_drift",
    "points_band_ratings",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    query = getattr(Q, name)
    sql = getattr(Q, name.upper() + "_SQL")
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_store_rating_alerts_at_larger_scale(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.1")
    got = Q.store_rating_alerts(spark, data_dir)
    assert got.count() > 0
    assert_same_rows(got, Q.STORE_RATING_ALERTS_SQL, data_dir)


def test_customer_rating_drift_at_larger_scale(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.1")
    got = Q.customer_rating_drift(spark, data_dir)
    assert got.count() > 0
    assert_same_rows(got, Q.CUSTOMER_RATING_DRIFT_SQL, data_dir)
