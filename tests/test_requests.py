import json

import pytest

from brewlake.catalog import scratch_database
from brewlake.plans import requests as R
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_answers_name_every_record(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    answers = R.answer_data_requests(spark, data_dir)
    assert answers.columns == ["customerId", "table_name", "record_id", "record"]
    assert_same_rows(answers.drop("record"), R.ANSWERED_RECORDS_SQL, data_dir)


def test_a_record_is_the_whole_row_and_one_answer_is_read_alone(spark):
    """The people and their rows are made up for this test."""
    people = spark.createDataFrame([(f"C{i}", f"p{i}@example.org", None) for i in range(500)], "customerId string, email string, nickname string")
    tables = {
        "customer_profiles": people,
        "bronze_events": spark.createDataFrame([("e1", " c7", 4), ("e2", "C8", 1), ("e3", None, 2)], "eventId string, customerId string, rating int"),
        "json_lines": spark.createDataFrame([(1, '{"customerId": "C7"}'), (2, '{"customerId": "C7"')], "lineId long, line string"),
        "crm_customers": spark.createDataFrame([(5, " P7@Example.org "), (6, " "), (7, None)], "id long, email string"),
        "crm_signups": spark.createDataFrame([(7, 32, "p7@éxample.org")], "batchId int, lineNo int, email string"),
    }
    table = f"{scratch_database(spark, 'requests')}.answers"
    R.store_answers(spark, tables, people.where("customerId <> 'C8'"), table)
    answer = spark.table(table).where("customerId = 'C7'")
    got = {(r.table_name, r.record_id): json.loads(r.record) for r in answer.collect()}
    assert got == {
        ("customer_profiles", "C7"): {"customerId": "C7", "email": "p7@example.org", "nickname": None},
        ("bronze_events", "e1"): {"eventId": "e1", "customerId": " c7", "rating": 4},
        ("json_lines", "1"): {"lineId": 1, "line": '{"customerId": "C7"}'},
        ("crm_customers", "5"): {"id": 5, "email": " P7@Example.org "},
        ("crm_signups", "7/32"): {"batchId": 7, "lineNo": 32, "email": "p7@éxample.org"},
    }
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # else the plan doesn't name the buckets read
    try:
        plan = spark.table(table).where("customerId = 'C7'")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 5" in plan
    assert spark.table(table).where("customerId = 'C8'").isEmpty()


def test_a_customer_with_very_many_rows_is_written_by_several_tasks(spark, monkeypatch):
    """The people and their rows are made up for this test."""
    monkeypatch.setattr(R, "CUSTOMERS_A_BUCKET", 1)
    people = spark.range(2100).selectExpr("'C' || id as customerId", "'p' || id || '@example.org' as email")
    tables = {
        "customer_profiles": people,
        "bronze_events": spark.range(0, 40_000, 1, 8).selectExpr(
            "'e' || id as eventId", "if(id % 100 = 0, 'C8', 'C7') as customerId", "sha2(string(id), 256) as label"),
        "json_lines": spark.createDataFrame([], "lineId long, line string"),
        "crm_customers": spark.createDataFrame([], "id long, email string"),
        "crm_signups": spark.createDataFrame([], "batchId int, lineNo int, email string"),
    }
    table = f"{scratch_database(spark, 'requests')}.answers"
    # So few rows would be sent to every task, which no large table is.
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        R.store_answers(spark, tables, people, table)
    finally:
        for name in settings:
            spark.conf.unset(name)
    answer = spark.table(table).where("customerId = 'C7'")
    assert answer.count() == 39_601 and answer.selectExpr("input_file_name() as f").distinct().count() > 1
