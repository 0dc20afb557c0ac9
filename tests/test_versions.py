"""Replacing table contents: nothing lost by a stop at any point, old versions dropped in time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlake import catalog, sinks
from brewlake.operators.keyfilters import key_filters, may_hold
from brewlake.plans import jobs as J

NOW = dt.timedelta(0)


class Stopped(Exception):
    """Stands for a process that ends."""


@pytest.fixture()
def stop_after(monkeypatch):
    """Let the library make ``n`` more changes to the catalog, then end it."""

    def arm(spark, n):
        session, left = type(spark), [n]
        run = session.sql

        def sql(self, text, *args, **kwargs):
            if text.startswith(("ALTER", "CREATE", "DROP")):
                if left[0] == 0:
                    raise Stopped(text)
                left[0] -= 1
            return run(self, text, *args, **kwargs)

        monkeypatch.setattr(session, "sql", sql)
        return monkeypatch.undo

    return arm


def make_table(spark, rows=3):
    table = f"{catalog.scratch_database(spark, 'versions')}.t"
    spark.sql(f"CREATE TABLE {table} (id BIGINT COMMENT 'key', name VARCHAR(5) DEFAULT 'x') USING parquet COMMENT 'all of them'")
    spark.range(rows).selectExpr("id", "'old'").write.insertInto(table)
    return table


def names(spark, table):
    return [r.name for r in spark.table(table).orderBy("id").collect()]


def test_a_failed_load_leaves_the_old_rows(spark):
    table = make_table(spark)
    before = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    with pytest.raises(Exception, match="stop here"):
        sinks.truncate_and_load(spark.range(9).selectExpr("if(id = 5, raise_error('stop here'), id) as id", "'new' as name"), table)
    with pytest.raises(Exception, match="(?i)length"):
        sinks.truncate_and_load(spark.range(1).selectExpr("id", "'longer than five' as name"), table)
    assert names(spark, table) == ["old"] * 3 and sinks.versions(spark, table) == []
    sinks.truncate_and_load(spark.table(table).selectExpr("id + 1 as id", "name || '+' as name"), table, keep=NOW)
    assert names(spark, table) == ["old+"] * 3 and sinks.versions(spark, table) == []
    assert spark.sql(f"SHOW CREATE TABLE {table}").first()[0] == before


@pytest.mark.parametrize("how", ["load", "overwrite", "new columns"])
def test_a_load_stopped_at_any_point_can_be_repeated(spark, stop_after, how):
    rows = spark.range(4).selectExpr("id", "'new' as name", *["1 as more"] * (how == "new columns"))
    load = (lambda t: sinks.truncate_and_load(rows, t, keep=NOW)) if how == "load" else (
        lambda t: sinks.save_table(rows, t, "overwrite", keep=NOW))
    for calls in range(20):
        table = make_table(spark)
        if how == "overwrite":  # of a table that has no comments or lengths of its own
            table = f"{table}_plain"
            sinks.save_table(spark.range(3).selectExpr("id", "'old' as name"), table)
        undo = stop_after(spark, calls)
        try:
            load(table)
            done = True
        except Stopped:
            done = False
        undo()
        if spark.catalog.tableExists(table):
            assert names(spark, table) in (["old"] * 3, ["new"] * 4)
        else:
            assert how == "new columns"
        sinks.finish_replacement(spark, table)
        assert names(spark, table) in (["old"] * 3, ["new"] * 4)
        load(table)
        assert names(spark, table) == ["new"] * 4 and sinks.versions(spark, table) == []
        if done:
            return
    raise AssertionError("never finished")


def test_partitioned_overwrites_switch_all_partitions_at_once(spark):
    table = f"{catalog.scratch_database(spark, 'days')}.t"
    day = lambda lo, hi, v: spark.range(lo, hi).selectExpr("nullif(id, 0) as day", f"'{v}' as v")
    sinks.save_table(day(0, 3, "a"), table, "overwrite", ["day"])
    reader = spark.table(table)
    sinks.save_table(day(1, 5, "b"), table, "overwrite", ["day"])
    assert sorted((r.day, r.v) for r in spark.table(table).collect()) == [(d, "b") for d in range(1, 5)]
    assert reader.count() == 3  # a query that began before still finds its files
    # Another layout, then back: the names are exchanged.
    sinks.save_table(day(1, 3, "c"), table, "overwrite")
    sinks.save_table(day(1, 4, "d"), table, "overwrite", ["day"])
    sinks.drop_old_versions(spark, table, NOW)
    assert spark.table(table).count() == 3 and sinks.versions(spark, table) == []


def test_repeated_upserts_store_no_more_than_the_current_rows(spark):
    table = f"{catalog.scratch_database(spark, 'growth')}.t"
    for i in range(6):
        J.upsert(spark, table, spark.range(100).selectExpr("id", f"{i} as v"), "id", buckets=3, keep=NOW)
    assert spark.table(sinks.stored_rows(table)).count() == 100 == spark.table(table).where("v = 5").count()
    J.upsert(spark, table, spark.range(100).selectExpr("id", "7 as v"), "id")
    assert spark.table(sinks.stored_rows(table)).count() == 200
    sinks.drop_old_partitions(spark, table, J.KEY_BUCKET, NOW)
    assert spark.table(sinks.stored_rows(table)).count() == 100 == spark.table(table).where("v = 7").count()


def test_a_first_upsert_stopped_at_any_point_can_be_repeated(spark, stop_after):
    for calls in range(20):
        table = f"{catalog.scratch_database(spark, 'first')}.t"
        undo = stop_after(spark, calls)
        try:
            J.upsert(spark, table, spark.range(9).selectExpr("id", "1 as v"), "id", buckets=2)
            done = True
        except Stopped:
            done = False
        undo()
        J.upsert(spark, table, spark.range(9).selectExpr("id", "2 as v"), "id")
        J.upsert(spark, table, spark.range(3).selectExpr("id", "3 as v"), "id")
        assert sorted(r.v for r in spark.table(table).collect()) == [2] * 6 + [3] * 3
        if done:
            return
    raise AssertionError("never finished")


def test_filters_name_every_partition_that_holds_a_key(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("day"), F.format_string("event-%d", "id").alias("eventId"))
    rows = rows.unionByName(spark.createDataFrame([(99, None)], "day long, eventId string"))
    filters = key_filters(rows, "eventId", ["day"]).checkpoint()
    assert filters.select("day").distinct().count() == 8
    found = lambda keys: {r.day for r in may_hold(filters, spark.createDataFrame([(k,) for k in keys], "eventId string"), "eventId", ["day"]).collect()}
    for i in range(7):
        assert (i or None) in found([f"event-{i}", None])
    assert found([f"event-{7 * i + 3}" for i in range(50)]) == {3}
    assert found([f"other-{i}" for i in range(5000)]) == set()
    assert found([None]) == set()


def test_a_merge_searches_only_days_that_may_hold_its_ids(spark, sf01):
    events = J.bronze(spark, sf01)
    table = f"{catalog.scratch_database(spark, 'search')}.silver"
    J.merge_increment(spark, table, events, J.profiles(spark, sf01))
    one = spark.table(table).where("day = '2024-02-10'").select("eventId")
    holding = {r.day for r in spark.table(table).join(one, "eventId", "left_semi").select("day").distinct().collect()}
    assert set(J.days_to_search(spark, table, one)) == holding
    # Days of a backfill have no filter and are always searched.
    sinks.publish_partitions(spark.table(table).where("day = '2024-01-05'"), table, "day")
    assert set(J.days_to_search(spark, table, one)) == holding | {dt.date(2024, 1, 5)}
