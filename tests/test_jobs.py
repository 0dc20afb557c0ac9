"""Table-writing jobs: settings checks, save modes, backfills, merges, upserts, quarantine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlake import catalog
from brewlake.plans import jobs as J
from brewlake.plans import silver as S
from tests.conftest import assert_same_rows


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def raw_db(spark, sf01):
    return J.catalog_raw_tables(spark, sf01, ("bronze_events", "customer_profiles"), "test")


def test_bronze_to_silver_equals_flagship(spark, sf01):
    out = J.bronze_to_silver_ratings(spark, sf01)
    assert out.columns == S.extract_customer_ratings(spark, sf01).columns
    assert_same_rows(out, S.EXTRACT_CUSTOMER_RATINGS_SQL, sf01)


def test_bronze_to_silver_settings(spark, raw_db):
    src, cust = f"{raw_db}.bronze_events", f"{raw_db}.customer_profiles"
    with pytest.raises(RuntimeError, match="source"):
        J.bronze_to_silver(spark, "", cust, f"{raw_db}.out")
    with pytest.raises(RuntimeError, match="same table"):
        J.bronze_to_silver(spark, src, cust, src.upper())
    with pytest.raises(RuntimeError, match="does not exist"):
        J.bronze_to_silver(spark, f"{raw_db}.nothing", cust, f"{raw_db}.out")
    with pytest.raises(RuntimeError, match="unknown save mode"):
        J.bronze_to_silver(spark, src, cust, f"{raw_db}.out", "upsert")
    with pytest.raises(RuntimeError, match=f"Missing Table: {raw_db}.nobody"):
        J.bronze_to_silver(spark, src, f"{raw_db}.nobody", f"{raw_db}.out")
    assert not spark.catalog.tableExists(f"{raw_db}.out")


def test_bronze_to_silver_modes(spark, raw_db):
    src, cust, dest = f"{raw_db}.bronze_events", f"{raw_db}.customer_profiles", f"{raw_db}.silver"
    J.bronze_to_silver(spark, src, cust, dest, "ErrorIfExists")
    n = spark.table(dest).count()
    with pytest.raises(Exception):
        J.bronze_to_silver(spark, src, cust, dest)
    J.bronze_to_silver(spark, src, cust, dest, "IGNORE")
    assert spark.table(dest).count() == n
    J.bronze_to_silver(spark, src, cust, dest, "append")
    assert spark.table(dest).count() == 2 * n
    J.bronze_to_silver(spark, src, cust, dest, "overwrite")
    J.bronze_to_silver(spark, src, cust, dest, "overwrite")
    assert spark.table(dest).count() == n


def test_view_does_not_hide_table(spark, raw_db):
    dest = f"{raw_db}.silver_v"
    J.bronze_to_silver(spark, f"{raw_db}.bronze_events", f"{raw_db}.customer_profiles", dest)
    catalog.register_view(spark.range(3), "silver_v")
    with catalog.use_database(spark, raw_db):
        assert spark.table(f"{raw_db}.silver_v").count() > 3
    assert spark.catalog.currentDatabase() == "default"


def test_backfill_replaces_only_range(spark, sf01):
    events, profiles = S.bronze(spark, sf01), S.profiles(spark, sf01)
    full = J.backfill_silver_days(spark, sf01)
    want = S.extract_customer_ratings(spark, sf01).withColumn("day", F.to_date("created"))
    assert same(full.select(*want.columns), want)
    db = catalog.scratch_database(spark, "bf")
    table = f"{db}.s"
    J.backfill_days(spark, events, profiles, table, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    before = spark.table(table).where("day < '2024-02-01' OR day > '2024-02-03'").checkpoint()
    # Re-run a range with a profile table missing everyone: those days empty out, others stay.
    J.backfill_days(spark, events, profiles.limit(0), table, dt.date(2024, 2, 1), dt.date(2024, 2, 3))
    after = spark.table(table)
    assert after.where("day BETWEEN '2024-02-01' AND '2024-02-03'").count() == 0
    assert same(after, before)
    J.backfill_days(spark, events, profiles, table, dt.date(2024, 2, 1), dt.date(2024, 2, 3))
    assert same(spark.table(table).select(*want.columns), want)


def test_incremental_merge(spark, sf01):
    got = J.silver_incremental_merge(spark, sf01, increments=3)
    events = S.bronze(spark, sf01)
    latest = J.latest_copies(events)
    want = S.E.enrich(latest, S.E.customer_dimension(S.profiles(spark, sf01))).select(*J.MERGE_COLUMNS)
    key = ["eventId", "customerId", "ingestedAt"]
    assert same(got.select(*key), want.select(*key))
    assert got.count() == want.count()


def test_merge_resumes_after_mark(spark, sf01):
    events, profiles = S.bronze(spark, sf01), S.profiles(spark, sf01)
    db = catalog.scratch_database(spark, "resume")
    lo, hi = events.agg(F.min("ingestedAt"), F.max("ingestedAt")).first()
    mid = lo + (hi - lo) / 2
    J.merge_increments(spark, events, profiles, f"{db}.s", f"{db}.m", [mid])
    J.merge_increments(spark, events, profiles, f"{db}.s", f"{db}.m", [mid, hi])
    J.merge_increments(spark, events, profiles, f"{db}.s", f"{db}.m", [mid, hi])
    assert J.read_mark(spark, f"{db}.m") == hi
    other = J.silver_incremental_merge(spark, sf01, increments=1)
    key = ["eventId", "customerId", "ingestedAt"]
    assert same(spark.table(f"{db}.s").select(*key), other.select(*key))


def test_dimension_upsert_one_row_per_id(spark, sf01):
    dim = J.customer_dimension_upsert(spark, sf01)
    ids = S.profiles(spark, sf01).select("customerId").distinct()
    assert dim.count() == ids.count() == dim.select("customerId").distinct().count()
    assert dim.exceptAll(S.profiles(spark, sf01).distinct()).count() == 0


def test_crm_snapshot_equals_source(spark, sf01):
    got = J.incremental_crm_snapshot(spark, sf01, runs=3)
    src = spark.read.parquet(f"{sf01}/crm_customers.parquet")
    assert same(got.select(*src.columns), src)


def test_crm_snapshot_picks_up_changes(spark):
    db = catalog.scratch_database(spark, "crm")
    t0 = dt.datetime(2024, 1, 1)
    schema = "id bigint, created timestamp_ntz, updated timestamp_ntz, first_name string, last_name string, email string"
    # Made-up customer rows for the test.
    v1 = spark.createDataFrame([(1, t0, None, "A", "B", "a@x.test"), (2, None, None, "C", "D", "c@x.test")], schema)
    J.refresh_snapshot(spark, v1, f"{db}.t", f"{db}.m")
    v2 = spark.createDataFrame([(1, t0, t0 + dt.timedelta(days=1), "A2", "B", "a@x.test"),
                                (2, None, None, "C", "D", "c@x.test"),
                                (3, t0 + dt.timedelta(days=2), None, "E", "F", "e@x.test")], schema)
    J.refresh_snapshot(spark, v2, f"{db}.t", f"{db}.m")
    assert same(spark.table(f"{db}.t").drop(J.KEY_BUCKET), v2)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quarantine_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(J.bronze_event_quarantine(spark, d), J.BRONZE_EVENT_QUARANTINE_SQL, d)


def test_quarantine(spark, sf01):
    out = J.bronze_event_quarantine(spark, sf01)
    events = S.bronze(spark, sf01)
    assert out.count() == events.count()
    known = ("CustomerRatingEventType", "RatingEvent", "CustomerEvent", "BasicEvent")
    for r in out.where(F.size("reasons") > 0).limit(200).collect():
        assert r.reasons
    for r in out.where("eventType IS NULL OR eventType NOT IN %s" % (known,)).collect():
        assert r.reasons[0] == "tag_unknown"
    assert out.where("eventType = 'BasicEvent' AND size(reasons) > 0").count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_dedupe_keeps_first_arrival(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = S.dedupe_bronze_events(spark, d)
    rows = S.bronze(spark, d).collect()
    first = {}
    for r in rows:
        if r.eventId not in first or r.ingestedAt < first[r.eventId]:
            first[r.eventId] = r.ingestedAt
    out = got.collect()
    assert len(out) == len(first) == len({r.eventId for r in out})
    assert {r.eventId: r.ingestedAt for r in out} == first
    assert got.exceptAll(S.bronze(spark, d)).count() == 0


def test_gold_refresh_publishes_all_tables(spark, sf01):
    counts = {r.table: r.rows for r in J.gold_refresh(spark, sf01).collect()}
    assert set(counts) == {"store_rating_summary", "item_rating_summary", "customer_rating_summary",
                           "daily_store_ratings", "weekly_store_rating_trend", "store_rating_histogram",
                           "state_city_rating_rollup", "join_cohort_activity"}
    from brewlake.plans import gold as G
    assert counts["store_rating_summary"] == G.store_rating_summary(spark, sf01).count()
    assert counts["daily_store_ratings"] == G.daily_store_ratings(spark, sf01).count()


def test_command_line_runs_bronze_to_silver(spark, raw_db):
    from brewlake.__main__ import main

    main(["bronze-to-silver", "--source", f"{raw_db}.bronze_events", "--customers", f"{raw_db}.customer_profiles",
          "--destination", f"{raw_db}.cli_silver", "--mode", "Overwrite"])
    assert spark.table(f"{raw_db}.cli_silver").count() > 0


def test_salted_run_equals_plain_run(spark, raw_db):
    src, cust = f"{raw_db}.bronze_events", f"{raw_db}.customer_profiles"
    J.bronze_to_silver(spark, src, cust, f"{raw_db}.plain")
    events = spark.table(src).where("eventType = 'CustomerRatingEventType'")
    from brewlake.functions.skew import frequent_keys
    assert frequent_keys(events, "customerId", 0.02, sample_fraction=0.5)
    J.bronze_to_silver(spark, src, cust, f"{raw_db}.salted", hot_key_share=0.02)
    assert same(spark.table(f"{raw_db}.plain"), spark.table(f"{raw_db}.salted"))


def test_the_newest_profile_wins_whatever_the_delivery_order(spark, odd):
    one = J.customer_dimension_upsert(spark, odd, batches=1)
    assert same(one, J.customer_dimension_upsert(spark, odd, batches=3))


def test_upsert_keeps_its_number_of_buckets(spark):
    table = f"{catalog.scratch_database(spark, 'buckets')}.t"
    rows = spark.range(100).selectExpr("id", "'old' as v")
    J.upsert(spark, table, rows, "id", buckets=8)
    with pytest.raises(ValueError, match="8 key buckets"):
        J.upsert(spark, table, rows, "id", buckets=5)
    J.upsert(spark, table, rows.where("id < 3").selectExpr("id", "'new' as v"), "id")
    assert {(r.v, r["count"]) for r in spark.table(table).groupBy("v").count().collect()} == {("old", 97), ("new", 3)}


def test_a_failed_overwrite_leaves_the_old_table(spark):
    from brewlake.sinks import save_table

    table = f"{catalog.scratch_database(spark, 'swap')}.t"
    save_table(spark.range(5), table)
    with pytest.raises(Exception, match="stop here"):
        save_table(spark.range(9).selectExpr("if(id = 8, raise_error('stop here'), id) as id"), table, "overwrite")
    assert spark.table(table).count() == 5
    save_table(spark.table(table).where("id > 1"), table, "overwrite")
    assert spark.table(table).count() == 3


def test_three_part_names_are_the_same_table(spark, raw_db):
    source = f"{raw_db}.bronze_events"
    with pytest.raises(RuntimeError, match="same table"):
        J.bronze_to_silver(spark, source, f"{raw_db}.customer_profiles", f"spark_catalog.{source}", "append")


def test_partitions_are_published_together_or_not_at_all(spark):
    from brewlake.sinks import publish_partitions

    table = f"{catalog.scratch_database(spark, 'publish')}.t"
    rows = lambda: sorted((r.day or 0, r.v) for r in spark.table(table).collect())
    publish_partitions(spark.range(4).selectExpr("nullif(id, 0) as day", "'old' as v"), table, "day")
    assert rows() == [(d, "old") for d in range(4)]
    with pytest.raises(Exception, match="stop here"):
        publish_partitions(spark.table(table).selectExpr("day", "if(day = 3, raise_error('stop here'), 'new') as v"), table, "day")
    assert rows() == [(d, "old") for d in range(4)]
    # The new rows may come from the table they replace; day 2 is emptied.
    publish_partitions(spark.table(table).where("day is null or day = 1").selectExpr("day", "v || '+' as v"), table, "day", [1, 2])
    assert rows() == [(0, "old+"), (1, "old+"), (3, "old")]


def test_a_failed_merge_changes_nothing_and_can_be_repeated(spark, odd, monkeypatch):
    events, profiles = S.bronze(spark, odd), S.profiles(spark, odd)
    db = catalog.scratch_database(spark, "again")
    lo, hi = events.agg(F.min("ingestedAt"), F.max("ingestedAt")).first()
    mid = lo + (hi - lo) / 2
    J.merge_increments(spark, events, profiles, f"{db}.s", f"{db}.m", [mid])
    before = spark.table(f"{db}.s").checkpoint()

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(J, "record_mark", fail)
        with pytest.raises(OSError):
            J.merge_increments(spark, events, profiles, f"{db}.s", f"{db}.m", [mid, hi])
    assert J.read_mark(spark, f"{db}.m") == mid and before.count() <= spark.table(f"{db}.s").count()
    J.merge_increments(spark, events, profiles, f"{db}.s", f"{db}.m", [mid, hi])
    key = ["eventId", "customerId", "ingestedAt"]
    assert same(spark.table(f"{db}.s").select(*key), J.silver_incremental_merge(spark, odd, increments=1).select(*key))
