"""Record conformers, catalog calls, sinks and the table-writing constrained load."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake import catalog, sinks
from brewlake.operators import events as V
from brewlake.operators import records as R
from brewlake.operators import signups as L
from brewlake.sources import delimited as D


def test_conform_records_and_missing_required(spark):
    df = spark.createDataFrame([("i1", "Latte", "2.5")], "id string, title string, price string")
    out = R.conform_records(df, R.ITEM, {"id": "itemId", "title": "name"})
    assert out.columns == ["itemId", "name", "description", "price"]
    assert out.first() == Row(itemId="i1", name="Latte", description=None, price=2.5)
    with pytest.raises(ValueError, match="name"):
        R.conform_records(df, R.ITEM, {"id": "itemId"})


def test_conform_customers_null_structs(spark):
    # Made-up customer rows for the test.
    schema = ("customerId string, active boolean, created timestamp, firstName string, lastName string, "
              "email string, nickname string, membership struct<membershipId:string,points:bigint>")
    df = spark.createDataFrame(
        [("C1", True, dt.datetime(2024, 1, 1), "A", "B", "a@x.test", "ab", Row(membershipId="M1", points=5)),
         ("C2", True, dt.datetime(2024, 1, 1), "C", "D", "c@x.test", "cd", Row(membershipId=None, points=None))],
        schema)
    out = {r.customerId: r for r in R.conform_customers(df).collect()}
    assert out["C1"].membership.membershipId == "M1" and out["C1"].preferences is None
    assert out["C2"].membership is None


def test_parse_timestamps_nested(spark):
    df = spark.createDataFrame(
        [("2024-01-01T23:30:00.000-05:00", Row(since="2023-12-31T20:00:00.5Z")), ("yesterday", None)],
        "created string, membership struct<since:string>")
    out = R.parse_timestamps(df, ["created", "membership.since"]).collect()
    assert out[0].created == dt.datetime(2024, 1, 2, 4, 30)
    assert out[0].membership.since == dt.datetime(2023, 12, 31, 20, 0, 0, 500000)
    assert out[1].created is None and out[1].membership is None


def test_check_unique_with_collation(spark):
    df = spark.createDataFrame([("Ana@x.test",), ("ana@x.test",), ("Aña@X.test",), ("bo@x.test",)], "email string")
    assert R.check_unique(df, ["email"]).count() == 0
    got = R.check_unique(df, ["email"], "UNICODE_CI_AI").collect()
    assert [(r.email, r["count"]) for r in got] == [("Ana@x.test", 3)]


def test_chain_and_conform_events(spark):
    basic = spark.createDataFrame([("b1", dt.datetime(2024, 1, 1), "x", dt.datetime(2024, 1, 1))],
                                  "eventId string, created timestamp_ntz, label string, ingestedAt timestamp_ntz")
    rating = spark.createDataFrame([("r1", dt.datetime(2024, 1, 1), "x", "C1", 4, "rating.item", "I1", dt.datetime(2024, 1, 1))],
                                   "eventId string, created timestamp_ntz, label string, customerId string, rating int, "
                                   "ratingType string, itemId string, ingestedAt timestamp_ntz")
    log = V.conform_events({"BasicEvent": basic, "CustomerRatingEventType": rating})
    assert log.columns == [f.name for f in V.EVENT_SCHEMA.fields]
    assert R.chain_transforms(log) is log
    out = R.chain_transforms(log, V.filter_event_type, V.rating_records).collect()
    assert [(r.customerId, r.score, r.item, r.store) for r in out] == [("C1", 4, "I1", None)]
    assert V.count_rows(log.limit(0)).first().rows == 0


def test_catalog_calls_and_modes(spark):
    db = catalog.create_database(spark, "brewlake_cat_test", "It's a test", properties={"team": "data"})
    assert catalog.create_database(spark, db, "again") == db
    assert catalog.list_databases(spark, "brewlake_cat*").count() >= 1
    table = f"{db}.items"
    catalog.create_table(spark, table, T.StructType([
        T.StructField("itemId", T.StringType(), False, {"comment": "The item's id"}),
        T.StructField("name", T.StringType(), True)]), lengths={"name": 10},
        defaults={"name": "'unnamed'"})
    spark.sql(f"INSERT INTO {table} (itemId) VALUES ('a')")
    assert spark.table(table).first().name == "unnamed"
    sinks.truncate_and_load(spark.createDataFrame([("n", "b")], "name string, itemId string"), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("b", "n")]
    comment = [f for f in spark.table(table).schema.fields if f.name == "itemId"][0].metadata.get("comment")
    assert comment == "The item's id"
    with pytest.raises(ValueError):
        sinks.normalize_mode("merge")
    catalog.drop_table(spark, table)
    catalog.drop_table(spark, table)
    assert not spark.catalog.tableExists(table)


def test_product_schema_keeps_comments():
    schema = D.product_schema()
    assert schema.fieldNames() == ["name", "roast"]
    assert "1" in schema["roast"].metadata["comment"] and "10" in schema["roast"].metadata["comment"]


def test_load_constrained_table_rejects_whole_batch(spark):
    db = catalog.scratch_database(spark, "crm")
    table = f"{db}.customers"
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("id", T.LongType()), ("created", T.TimestampNTZType()), ("updated", T.TimestampNTZType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()), ("email", T.StringType()))])
    catalog.create_table(spark, table, schema, lengths={"first_name": 100, "last_name": 100, "email": 255})
    t0 = dt.datetime(2024, 1, 1)
    # Made-up stored customer and signup batches for the test.
    spark.createDataFrame([(7, t0, t0, "Ann", "Lee", "ann@x.test")], schema).write.insertInto(table)
    signups = spark.createDataFrame(
        [(1, 1, "Bo", "Ng", "bo@x.test", None), (1, 2, "Cy", "Oh", "cy@x.test", t0),
         (2, 1, "Di", "Po", "ANN@x.test", None), (2, 2, "Ed", "Qu", "ed@x.test", None),
         (3, 1, "Fa", "Ra", "ed@x.test", None), (4, 1, "x" * 101, "Su", "gi@x.test", None)],
        "batchId bigint, lineNo int, first_name string, last_name string, email string, created timestamp_ntz")
    load = F.lit(dt.datetime(2024, 5, 1)).cast("timestamp_ntz")
    report = {r.batchId: r for r in L.load_constrained_table(spark, table, signups, load).collect()}
    assert report[1].accepted and (report[1].first_id, report[1].last_id) == (8, 9)
    assert not report[2].accepted and list(report[2].broken) == ["email_duplicate"]
    assert report[3].accepted and report[3].first_id == 10
    assert list(report[4].broken) == ["name_too_long"]
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert [r[0] for r in rows] == [7, 8, 9, 10]
    assert rows[1][1] == dt.datetime(2024, 5, 1) and rows[2][1] == t0


def test_rejected_truncating_load_changes_nothing(spark):
    from brewlake.plans.signups import CUSTOMER_TABLE

    table = f"{catalog.scratch_database(spark, 'crm')}.customers"
    catalog.create_table(spark, table, CUSTOMER_TABLE)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up stored customer and signup batch for the test.
    spark.createDataFrame([(7, t0, t0, "Ann", "Lee", "ann@x.test")], CUSTOMER_TABLE).write.insertInto(table)
    bad = spark.createDataFrame([(1, 1, None, "Ng", "bo@x.test", None)],
                                "batchId bigint, lineNo int, first_name string, last_name string, email string, created timestamp_ntz")
    report = L.load_constrained_table(spark, table, bad, F.lit(t0).cast("timestamp_ntz"), truncate=True).collect()
    assert [r.accepted for r in report] == [False] and spark.table(table).count() == 1


def test_defaults_fill_only_what_was_not_sent(spark):
    df = spark.createDataFrame([(1, None)], "id int, a string")
    assert L.apply_defaults(df, {"a": F.lit("x"), "b": F.lit("y")}).first() == (1, None, "y")


def test_drop_table_leaves_a_view_of_the_same_name(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("default.twice_named")
    spark.range(5).createOrReplaceTempView("twice_named")
    catalog.drop_table(spark, "twice_named")
    assert spark.table("twice_named").count() == 5 and not spark.catalog.tableExists("default.twice_named")
    spark.catalog.dropTempView("twice_named")
