"""Erasing customers from every table that holds them, as privacy law demands.

The job keeps a log in its database, so a run that was stopped is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.catalog import drop_table, scratch_database
from brewlake.functions.loose import loose_text
from brewlake.functions.skew import frequent_keys, rows_without
from brewlake.operators import enrich as E
from brewlake.plans.silver import bronze, profiles
from brewlake.sinks import drop_old_versions, save_table, truncate_and_load

log = logging.getLogger("brewlake.erasure")

#: The tables that hold customers, and the columns of the report on them.
TABLES = ("bronze_events", "customer_profiles", "silver")
REPORT = "table_name string, rows_before long, rows_erased long, rows_left long"


def closed_accounts(customers: DataFrame) -> DataFrame:
    """Customer ids of which every profile is inactive; an unknown state is not."""
    states = customers.groupBy("customerId").agg(F.bool_and(F.coalesce(~F.col("active"), F.lit(False))).alias("_closed"))
    return states.where(F.col("_closed") & F.col("customerId").isNotNull()).select("customerId")


def _ids_in_events(events: DataFrame, customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Customer ids of events to erase: loosely equal to a listed one, but not the very id of a customer who stays."""
    ids = events.select("customerId").where(F.col("customerId").isNotNull()).distinct()
    listed = erased.select(loose_text("customerId").alias("_loose")).distinct()
    staying = customers.select("customerId").join(erased, "customerId", "left_anti")
    return ids.join(listed, loose_text("customerId") == F.col("_loose"), "left_semi").join(staying, "customerId", "left_anti")


def erase_customers(spark: SparkSession, database: str, customer_ids: DataFrame | None = None) -> DataFrame:
    """Erase customers from the three tables of ``database`` and from everything kept of their earlier versions.

    Events are found also where the customer id is padded with spaces or in the wrong case, unless it is the id
    of someone who stays. The list of customers is stored first. If a run stops, the next one finishes that
    list, whatever it is given, and must be called again for a new one. The list is dropped at
    the end, so that it holds no erased id either; the counts stay in ``erasure_log`` until the next erasure.
    No row is copied to the checkpoint folder. Returns one row for each table.
    """
    listed, report = f"{database}.erasure_list", f"{database}.erasure_log"
    if not spark.catalog.tableExists(listed):
        if customer_ids is None:
            raise ValueError("no erasure to finish, and no customers given")
        drop_table(spark, report)
        save_table(customer_ids.select("customerId").where(F.col("customerId").isNotNull()).distinct(), listed)
    else:
        log.info("finishing the erasure that %s holds", listed)
    erased = spark.table(listed)
    known = {r.table_name for r in spark.table(report).collect()} if spark.catalog.tableExists(report) else set()
    table = lambda name: spark.table(f"{database}.{name}")
    in_events = _ids_in_events(table("bronze_events"), table("customer_profiles"), erased)
    # The profiles come last: they tell which ids in the events belong to customers who stay.
    for name, ids in (("bronze_events", in_events), ("silver", erased), ("customer_profiles", erased)):
        rows = table(name)
        if name not in known:  # counted before anything is erased, so a repeated run reports the same
            save_table(_counts(name, rows, ids), report, "append")
        left = rows_without(rows, ids, "customerId", frequent_keys(rows, "customerId"))
        truncate_and_load(left, f"{database}.{name}", keep=dt.timedelta(0))
        drop_old_versions(spark, f"{database}.{name}", dt.timedelta(0))
        log.info("erased customers from %s.%s", database, name)
    drop_table(spark, listed)
    return spark.table(report)


def _counts(name: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    # Rows are counted by customer first, so that none of them is moved to be matched.
    numbers = rows.groupBy("customerId").agg(F.count(F.lit(1)).alias("_rows"))
    marked = numbers.join(ids.withColumn("_erased", F.lit(1)), "customerId", "left")
    total = lambda number: F.coalesce(F.sum(number), F.lit(0))
    before, gone = total("_rows"), total(F.when(F.col("_erased") == 1, F.col("_rows")))
    return marked.agg(F.lit(name).alias("table_name"), before.alias("rows_before"), gone.alias("rows_erased"),
                      (before - gone).alias("rows_left"))


def erase_closed_accounts(spark: SparkSession, data_dir: str,
                          choose: Callable[[DataFrame], DataFrame] = closed_accounts) -> DataFrame:
    """Rows erased from the event log, the profiles and the silver ratings for customers who closed their account."""
    database = scratch_database(spark, "erasure")
    events, customers = bronze(spark, data_dir), profiles(spark, data_dir)
    save_table(events, f"{database}.bronze_events")
    save_table(customers, f"{database}.customer_profiles")
    save_table(E.extract_customer_ratings(events, customers, frequent_keys(events, "customerId")), f"{database}.silver")
    return erase_customers(spark, database, choose(spark.table(f"{database}.customer_profiles")))


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH ids AS (SELECT customerId FROM customer_profiles GROUP BY customerId HAVING bool_and(coalesce(NOT active, false))),
loose AS (SELECT DISTINCT translate(trim(customerId, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM ids),
e AS (SELECT translate(trim(customerId, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (SELECT k FROM loose)
             AND customerId NOT IN (SELECT customerId FROM customer_profiles
                                    WHERE customerId NOT IN (SELECT customerId FROM ids)) AS gone
      FROM bronze_events),
p AS (SELECT customerId IN (SELECT customerId FROM ids) AS gone FROM customer_profiles),
s AS (SELECT p.customerId IN (SELECT customerId FROM ids) AS gone FROM customer_profiles p
      JOIN bronze_events b ON p.customerId = b.customerId WHERE b.eventType = 'CustomerRatingEventType')
SELECT 'bronze_events' AS table_name, count(*) AS rows_before, count_if(gone) AS rows_erased, count(*) - count_if(gone) AS rows_left FROM e
UNION ALL SELECT 'customer_profiles', count(*), count_if(gone), count(*) - count_if(gone) FROM p
UNION ALL SELECT 'silver', count(*), count_if(gone), count(*) - count_if(gone) FROM s
"""
