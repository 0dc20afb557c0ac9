"""Copies between the relational customer table and the warehouse, over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from brewlake.catalog import create_database, use_database
from brewlake.sinks import save_table
from brewlake.sources.jdbc import CRM_COLUMN_TYPES, JdbcConnection, RangeSplit, crm_rows, scan_jdbc, write_jdbc

log = logging.getLogger("brewlake.snapshots")


def snapshot_jdbc(spark: SparkSession, conn: JdbcConnection, table: str, database: str, name: str,
                  comment: str = "Snapshots of operational tables", properties: Mapping[str, str] | None = None,
                  split: RangeSplit | None = None) -> str:
    """Copy a relational table into ``database.name``, replacing the previous copy.

    The database is created if absent, under the default database's
    directory, with a comment and properties. The target is always named with
    its database, so a session view of the same name neither hides nor
    receives it, and the session's current database is restored afterwards.
    """
    create_database(spark, database, comment, properties=properties or {"source": conn.address})
    target = f"{database}.{name}"
    log.info("snapshot start: %s -> %s via %s", table, target, conn)
    with use_database(spark, database):
        save_table(scan_jdbc(spark, conn, table, split), target, "overwrite")
    log.info("snapshot end: %s", target)
    return target


def export_customers(df: DataFrame, conn: JdbcConnection, table: str, mode: str = "append",
                     truncate: bool = False) -> None:
    """Load warehouse customers into the relational table, in batches.

    With ``mode='overwrite'`` and ``truncate=True`` the table keeps its
    declared types, keys and defaults; a table created by the write gets
    bounded string types.
    """
    write_jdbc(crm_rows(df), conn, table, mode, truncate, column_types=CRM_COLUMN_TYPES)
