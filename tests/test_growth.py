"""Queries about growth and references, and profiles brought up to date by a delivery."""

from __future__ import annotations

import datetime as dt

import pytest

from brewlake.catalog import scratch_database
from brewlake.operators import growth as G
from brewlake.plans import growth as P
from brewlake.plans import silver
from brewlake.sinks import save_table
from brewlake.sources.tables import read_table
from tests.conftest import assert_same_rows

CASES = [(P.weekly_customer_growth, P.WEEKLY_CUSTOMER_GROWTH_SQL), (P.signup_funnel, P.SIGNUP_FUNNEL_SQL),
         (P.menu_item_pairs, P.MENU_ITEM_PAIRS_SQL), (P.audit_table_links, P.AUDIT_TABLE_LINKS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_weeks_without_anyone(spark):
    """Made-up customers: both pause for three weeks, one comes back."""
    rows = [("a", "2024-01-01 00:00:00"), ("a", "2024-01-07 23:59:59"), ("b", "2024-01-03 00:00:00"), ("a", "2024-01-29 00:00:00"), (None, "2024-03-01 00:00:00")]
    events = spark.createDataFrame(rows, "customerId string, created string").selectExpr("customerId", "cast(created as timestamp_ntz) as created")
    got = sorted((r.week.day, *r[1:]) for r in G.weekly_growth(events).collect())
    assert got == [(1, 2, 2, 0, 0, 0), (8, 0, 0, 0, 0, 2), (15, 0, 0, 0, 0, 0), (22, 0, 0, 0, 0, 0), (29, 1, 0, 0, 1, 0)]
    assert G.weekly_growth(events.limit(0)).count() == 0


def test_audit_of_empty_sources(spark, odd):
    events = silver.bronze(spark, odd)
    got = P.audit_references({"none": events.limit(0)}, {"storeId": read_table(spark, odd, "stores")}, f"{scratch_database(spark, 'none')}.values")
    assert [tuple(r) for r in got.collect()] == [("none", "storeId", 0, 0, 0, 0, 0, 0)]
