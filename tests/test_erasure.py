"""Rebuilding the customer table and erasing customers."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from brewlake.catalog import scratch_database
from brewlake.plans import erasure as X
from brewlake.plans import signups as S
from brewlake.plans import silver
from brewlake.sinks import save_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rebuilt_customers_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = S.rebuild_customer_table(spark, d)
    assert_same_rows(out, S.REBUILD_CUSTOMER_TABLE_SQL, d)
    table = out._jdf.queryExecution().analyzed().toString()
    assert "customers" in table


def test_rebuild_keeps_definition_and_every_row(spark, odd):
    db = scratch_database(spark, "again")
    profiles, time = silver.profiles(spark, odd), dt.datetime(2024, 5, 1)
    S.create_customer_table(spark, f"{db}.c")
    definition = spark.sql(f"SHOW CREATE TABLE {db}.c").first()[0]
    S.rebuild_customers(spark, profiles, f"{db}.c", f"{db}.q", time)
    first = spark.table(f"{db}.c").drop("updated").collect()
    with pytest.raises(Exception, match="stop here"):
        broken = profiles.withColumn("firstName", F.expr("if(customerId is not null, raise_error('stop here'), firstName)"))
        S.rebuild_customers(spark, broken, f"{db}.c", f"{db}.q2", time)
    assert spark.table(f"{db}.c").count() == len(first)
    S.rebuild_customers(spark, profiles, f"{db}.c", f"{db}.q", time + dt.timedelta(1))
    again = spark.table(f"{db}.c")
    assert sorted(again.drop("updated").collect()) == sorted(first) and again.where("updated <> '2024-05-02'").count() == 0
    assert spark.sql(f"SHOW CREATE TABLE {db}.c").first()[0] == definition
    kept_aside = spark.table(f"{db}.q").agg(F.sum("copies")).first()[0]
    assert kept_aside + len(first) == profiles.count()
    assert spark.table(f"{db}.q").where("size(reasons) = 0").count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_erasure_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(X.erase_closed_accounts(spark, d), X.ERASE_CLOSED_ACCOUNTS_SQL, d)


def made_up_tables(spark):
    """Made-up customers and events; C2 and C3 are to be erased, c3 is someone else."""
    db, t = scratch_database(spark, "erase"), "timestamp_ntz'2024-01-01'"
    people = [("C1", True), ("C2", False), ("C3", False), ("c3", None)]
    events = [("C1", 5), (" c2 ", 4), ("C2", 3), ("C2", 3), ("c3", 2), ("C3", 1), ("C3 ", 1), (None, 1)]
    profiles = spark.createDataFrame(people, "customerId string, active boolean").selectExpr(
        "*", f"{t} as created", "'secret-' || customerId as firstName", "'x' as lastName", "'y' as email")
    bronze = spark.createDataFrame(events, "customerId string, rating int").selectExpr(
        "*", "'CustomerRatingEventType' as eventType", f"{t} as created", "'e' as eventId")
    save_table(profiles, f"{db}.customer_profiles")
    save_table(bronze, f"{db}.bronze_events")
    save_table(X.E.extract_customer_ratings(bronze, profiles), f"{db}.silver")
    return db


def test_an_erasure_stopped_at_any_step_is_finished_by_the_next_run(spark, monkeypatch):
    want = {("bronze_events", 8, 5, 3), ("customer_profiles", 4, 2, 2), ("silver", 5, 3, 2)}
    for name, steps in (("save_table", 1), ("truncate_and_load", 2), ("drop_old_versions", 0), ("drop_table", 1)):
        for calls in {0, steps}:
            db, left, real = made_up_tables(spark), [calls], getattr(X, name)
            ids = X.closed_accounts(spark.table(f"{db}.customer_profiles"))

            def stopping(*args, **kwargs):
                if left[0] == 0:
                    raise OSError("stopped")
                left[0] -= 1
                return real(*args, **kwargs)

            with monkeypatch.context() as m:
                m.setattr(X, name, stopping)
                try:
                    X.erase_customers(spark, db, ids)
                    continue  # this step isn't taken so often
                except OSError:
                    pass
            started = spark.catalog.tableExists(f"{db}.erasure_list")
            report = X.erase_customers(spark, db, None if started else ids)
            assert {tuple(r) for r in report.collect()} == want
            rest = spark.table(f"{db}.silver")
            now = X.E.extract_customer_ratings(spark.table(f"{db}.bronze_events"), spark.table(f"{db}.customer_profiles"))
            assert sorted(map(str, rest.collect())) == sorted(map(str, now.select(*rest.columns).collect()))
            folder = spark.catalog.getDatabase(db).locationUri.removeprefix("file:")
            files = glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)
            stored = [r for f in files for r in spark.read.parquet(f).collect()]
            assert stored and not any(c in map(str, r) for r in stored for c in ("C2", "C3", " c2 ", "secret-C2"))


def test_nothing_to_finish(spark):
    with pytest.raises(ValueError, match="no customers"):
        X.erase_customers(spark, scratch_database(spark, "none"))
