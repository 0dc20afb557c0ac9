"""Signup queries: row rules, defaults, consecutive ids and the constrained load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.catalog import create_table, scratch_database
from brewlake.operators import quality as Q
from brewlake.operators import signups as L
from brewlake.operators import rebuild as R
from brewlake.operators.ids import assign_ids
from brewlake.session import checkpoint_root
from brewlake.sinks import save_table, truncate_and_load
from brewlake.sources.tables import read_table

# Load time used by the registered queries, so that their results are repeatable.
DEFAULT_LOAD_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)

# Definition of the relational customer table.
CUSTOMER_TABLE = (
    T.StructType()
    .add("id", T.LongType(), metadata={"comment": "Key, given at loading without gaps"})
    .add("created", T.TimestampNTZType(), metadata={"comment": "When the customer signed up"})
    .add("updated", T.TimestampNTZType(), metadata={"comment": "When the row last changed"})
    .add("first_name", T.StringType())
    .add("last_name", T.StringType())
    .add("email", T.StringType(), metadata={"comment": "Unique, ignoring case and accents"})
)


def _signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_signups")


def check_signup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The not-null and length rules each signup row breaks."""
    return Q.check_signup_rows(_signups(spark, data_dir))


CHECK_SIGNUP_ROWS_SQL = """
SELECT batchId, lineNo, list_filter([
  CASE WHEN first_name IS NULL THEN 'first_name_null' END,
  CASE WHEN last_name IS NULL THEN 'last_name_null' END,
  CASE WHEN email IS NULL THEN 'email_null' END,
  CASE WHEN length(first_name) > 100 THEN 'first_name_too_long' END,
  CASE WHEN length(last_name) > 100 THEN 'last_name_too_long' END,
  CASE WHEN length(email) > 255 THEN 'email_too_long' END], lambda x: x IS NOT NULL) AS broken
FROM crm_signups
"""


def assign_signup_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Consecutive ids for signup rows in (batchId, lineNo) order."""
    return assign_ids(_signups(spark, data_dir).select("batchId", "lineNo"), ["batchId", "lineNo"], start)


ASSIGN_SIGNUP_IDS_SQL = """
SELECT row_number() OVER (ORDER BY batchId, lineNo) AS id, batchId, lineNo FROM crm_signups
"""


def apply_signup_defaults(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Omitted creation and update times filled with the load time."""
    return L.apply_signup_defaults(_signups(spark, data_dir), F.lit(load_time).cast("timestamp_ntz"))


APPLY_SIGNUP_DEFAULTS_SQL = """
SELECT batchId, lineNo, first_name, last_name, email,
       coalesce(created, TIMESTAMP '2024-04-01 00:00:00') AS created, TIMESTAMP '2024-04-01 00:00:00' AS updated
FROM crm_signups
"""


def create_customer_table(spark: SparkSession, table: str) -> None:
    """Create the relational customer table, empty, if it is absent."""
    create_table(spark, table, CUSTOMER_TABLE, defaults={"created": "localtimestamp()", "updated": "localtimestamp()"},
                 lengths={"first_name": Q.NAME_LIMIT, "last_name": Q.NAME_LIMIT, "email": Q.EMAIL_LIMIT})


def load_constrained_signups(spark: SparkSession, data_dir: str,
                             load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The relational customer table after loading every signup batch under its rules.

    The table is created with its definition and filled with the stored customers; the
    load appends to it, and the verdict on every batch is kept in ``signup_verdicts`` beside it.
    """
    checkpoint_root(spark)
    database = scratch_database(spark, "signups")
    table = f"{database}.customers"
    create_customer_table(spark, table)
    read_table(spark, data_dir, "crm_customers").select(*L.CRM_COLUMNS).write.insertInto(table)
    report = L.load_constrained_table(spark, table, _signups(spark, data_dir), F.lit(load_time).cast("timestamp_ntz"))
    save_table(report, f"{database}.signup_verdicts")
    return spark.table(table)


def signup_batch_verdicts(spark: SparkSession, data_dir: str,
                          load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per signup batch: accepted or rejected, the ids given and the rules broken."""
    checkpoint_root(spark)
    _, report = L.load_constrained(
        read_table(spark, data_dir, "crm_customers"), _signups(spark, data_dir), F.lit(load_time).cast("timestamp_ntz")
    )
    return report


def rebuild_customers(spark: SparkSession, profiles: DataFrame, table: str, quarantine: str, load_time: dt.datetime) -> None:
    """Replace the rows of the relational customer table by those of the profiles that keep its rules.

    The table is created with its definition if absent, and keeps it otherwise. All rows are checked and written
    beside the old ones first, so a run that fails or stops leaves the table as it was. Rows not
    loaded go to the table ``quarantine``, with the reasons.
    """
    checkpoint_root(spark)
    loaded, others = R.split_profiles(profiles)
    create_customer_table(spark, table)
    save_table(others, quarantine, "overwrite")
    truncate_and_load(R.relational_customers(loaded, F.lit(load_time).cast("timestamp_ntz")), table)


def rebuild_customer_table(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The relational customer table loaded afresh from the customer profiles; rows that break its rules are set aside."""
    database = scratch_database(spark, "rebuild")
    rebuild_customers(spark, read_table(spark, data_dir, "customer_profiles"), f"{database}.customers",
                      f"{database}.customers_quarantine", load_time)
    return spark.table(f"{database}.customers")


REBUILD_CUSTOMER_TABLE_SQL = """
WITH valid AS (
  SELECT created, customerId, email, firstName, lastName FROM customer_profiles
  WHERE length(firstName) <= 100 AND length(lastName) <= 100 AND length(email) <= 255),
one AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY lower(strip_accents(email)) ORDER BY created, customerId, email, firstName, lastName) = 1)
SELECT row_number() OVER (ORDER BY created, customerId, email) AS id, created, TIMESTAMP '2024-04-01 00:00:00' AS updated,
       firstName AS first_name, lastName AS last_name, email
FROM one
"""
