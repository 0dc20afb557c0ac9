"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, one event shuffle in sessions."""

import re

import pytest

from brewlake.operators import gold as G
from brewlake.plans import customers, gold, signups, silver

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")

QUERIES = [
    silver.extract_customer_ratings, silver.enrich_all_events, silver.conform_event_kinds,
    silver.enrich_ratings_store_item, silver.dropped_rating_events, silver.dedupe_bronze_events,
    gold.state_city_rating_rollup, gold.store_rating_histogram, gold.top_rated_stores, gold.top_items_per_store,
    gold.weekly_store_rating_trend, gold.join_cohort_activity, gold.store_member_share,
    gold.customer_last_activity, gold.late_event_audit, customers.duplicate_emails,
    customers.reconcile_crm_profiles, customers.customer_profile_changes, customers.sessionize_customer_events,
    signups.check_signup_rows,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cross_join(spark, sf01, query):
    plan = executed_plan(query(spark, sf01))
    assert not FORBIDDEN.search(plan), FORBIDDEN.findall(plan)


def test_gold_reads_only_needed_columns(spark, sf01):
    summary = G.summarize_ratings(spark.read.parquet(f"{sf01}/bronze_events.parquet"), "storeId")
    executed_plan(summary)
    scan = [line for line in summary._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "label" not in scan[0] and "rating" in scan[0]


def test_sessions_shuffle_events_once(spark, sf01):
    plan = executed_plan(customers.sessionize_customer_events(spark, sf01))
    assert len(re.findall(r"FileScan parquet|Scan parquet", plan)) == 1
    assert len(re.findall(r"REPARTITION_BY_COL", plan)) == 1


@pytest.mark.parametrize("query", [
    gold.customer_rating_summary, gold.inactive_customer_ratings, gold.customer_rating_drift], ids=lambda q: q.__name__)
def test_events_are_summed_up_before_they_meet_profiles(spark, sf01, query, monkeypatch):
    """One customer's events must not land in one task: every join has aggregates on both sides."""
    monkeypatch.setattr(gold, "publish", lambda spark, df, *_: df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    below = plan[plan.index("Join Inner"):]
    assert below.count("Aggregate [") == 2 and below.count("Relation [") == 2


def test_a_frequent_customer_is_spread_over_tasks(spark, sf01):
    from brewlake.operators import enrich as E

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = E.extract_customer_ratings(silver.bronze(spark, sf01), silver.profiles(spark, sf01), hot_keys=["C00000000007"])
        plan = G.events_before_joining(rows)._jdf.queryExecution().sparkPlan().toString()
        executed = executed_plan(G.events_before_joining(rows))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_salt" in plan and len(re.findall(r"ENSURE_REQUIREMENTS", executed.split("Initial Plan")[0])) == 3
