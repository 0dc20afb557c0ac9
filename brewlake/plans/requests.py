"""Answers to customers who ask for a copy of the data held about them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.catalog import scratch_database
from brewlake.functions.emails import email_key
from brewlake.functions.skew import frequent_keys, salted_join
from brewlake.operators.recovery import proper_ids
from brewlake.plans.silver import profiles
from brewlake.sources.json_feed import parse_lines, text_at
from brewlake.sources.tables import read_table

#: The expression that names a row of each table that holds customers.
RECORD_IDS = {
    "customer_profiles": "customerId",
    "bronze_events": "eventId",
    "json_lines": "string(lineId)",
    "crm_customers": "string(id)",
    "crm_signups": "concat_ws('/', batchId, lineNo)",
}
#: Customers whose answers share a bucket, and the most buckets of a table.
CUSTOMERS_A_BUCKET, MAX_BUCKETS = 100, 10_000
#: Partitions up to which a shuffle knows the size of each block; beyond that, large partitions aren't split.
SIZED_PARTITIONS = 2000
#: Tasks that share the rows of a customer who has very many.
SHARES = 64


def records_about(tables: Mapping[str, DataFrame], asked: DataFrame) -> DataFrame:
    """Every row of ``tables`` that belongs to a ``customerId`` of ``asked``: ``customerId, table_name, record_id, record``.

    ``tables`` holds those named in ``RECORD_IDS``; ``record`` is the whole row as a JSON object. Events and feed lines
    belong to the profile that their customer id means (see ``proper_ids``), lines that are no JSON object to nobody.
    Relational rows belong to every customer with a profile of the same email, whatever its case, accents and outer spaces;
    a missing or blank email matches nothing. Repeated rows are all returned.
    """
    asked = asked.select("customerId").where("customerId is not null").distinct()
    people = tables["customer_profiles"]

    def held(name: str, key: Column, rows: DataFrame | None = None) -> DataFrame:
        own = tables[name].columns
        record = F.to_json(F.struct(*own), {"ignoreNullFields": "false"})
        return (tables[name] if rows is None else rows).select(
            key, F.lit(name).alias("table_name"), F.expr(RECORD_IDS[name]).alias("record_id"), record.alias("record"))

    lines = parse_lines(tables["json_lines"]).where("_valid")
    found = held("customer_profiles", F.col("customerId")).join(asked, "customerId", "left_semi")
    for rows in (held("bronze_events", F.col("customerId")), held("json_lines", text_at(F.col("_v"), "$.customerId").alias("customerId"), lines)):
        # Only the ids are matched with those asked for, and a customer with very many rows is shared out among tasks.
        ids = proper_ids(rows, people).join(asked.withColumnRenamed("customerId", "_id"), "_id", "left_semi").select("customerId", "_id")
        own = salted_join(ids, rows, "customerId", frequent_keys(rows, "customerId"), SHARES)
        found = found.unionByName(own.withColumn("customerId", F.col("_id")).drop("_id"))
    address = email_key("email", trim=True).alias("_email")
    filled = F.trim("email") != ""
    owners = people.where(filled).select("customerId", address).join(asked, "customerId", "left_semi").distinct()
    relational = held("crm_customers", address, tables["crm_customers"].where(filled)).unionByName(
        held("crm_signups", address, tables["crm_signups"].where(filled)))
    return found.unionByName(relational.join(owners, "_email").select(*found.columns))


def store_answers(spark: SparkSession, tables: Mapping[str, DataFrame], asked: DataFrame, table: str) -> None:
    """Store what ``tables`` hold about the customers asked for in a new table, bucketed and sorted by customer.

    ``spark.table(table).where(customerId = ...)`` then reads one bucket only, and of its files the parts around that customer.
    The answers of a customer with very many rows are written by several tasks.
    """
    customers = asked.agg(F.count_distinct("customerId")).first()[0]
    buckets = min(MAX_BUCKETS, -(-customers // CUSTOMERS_A_BUCKET) or 1)
    together = -(-buckets // SIZED_PARTITIONS)
    partitions = -(-buckets // together)
    buckets = partitions * together
    # The shuffle deals rows out by the hash that names the buckets, some whole buckets a partition, so a task writes few files.
    records_about(tables, asked).hint("rebalance", partitions, "customerId").write.bucketBy(buckets, "customerId").sortBy(
        "customerId").saveAsTable(table)


def answer_data_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the tables hold about each customer with a profile, as stored for handing over."""
    tables = {name: read_table(spark, data_dir, name) for name in RECORD_IDS}
    table = f"{scratch_database(spark, 'requests')}.answers"
    store_answers(spark, tables, profiles(spark, data_dir), table)
    return spark.table(table)


#: What ``answer_data_requests`` returns, without the records' text.
ANSWERED_RECORDS_SQL = """
WITH ids AS (SELECT DISTINCT customerId AS id, translate(trim(customerId, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
             FROM customer_profiles WHERE customerId IS NOT NULL),
r AS (SELECT customerId AS c, 'bronze_events' AS t, eventId AS r FROM bronze_events
      UNION ALL SELECT json_extract_string(line, '$.customerId'), 'json_lines', lineId::VARCHAR
      FROM (SELECT lineId, CASE WHEN json_valid(line) THEN line END AS line FROM json_lines) WHERE json_type(line) = 'OBJECT'),
alike AS (SELECT k, min(id) AS id FROM ids GROUP BY k HAVING count(*) = 1),
emails AS (SELECT DISTINCT customerId AS id, lower(strip_accents(trim(email, ' '))) AS e FROM customer_profiles WHERE trim(email, ' ') <> ''),
crm AS (SELECT lower(strip_accents(trim(email, ' '))) AS e, 'crm_customers' AS t, id::VARCHAR AS r FROM crm_customers
        UNION ALL SELECT lower(strip_accents(trim(email, ' '))), 'crm_signups', batchId || '/' || lineNo FROM crm_signups)
SELECT customerId, 'customer_profiles' AS table_name, customerId AS record_id FROM customer_profiles WHERE customerId IS NOT NULL
UNION ALL SELECT coalesce(ids.id, alike.id), t, r FROM r LEFT JOIN ids ON r.c = ids.id
  LEFT JOIN alike ON translate(trim(r.c, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = alike.k
  WHERE coalesce(ids.id, alike.id) IS NOT NULL
UNION ALL SELECT emails.id, t, r FROM crm JOIN emails USING (e)
"""
