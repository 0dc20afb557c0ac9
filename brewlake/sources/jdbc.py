"""Relational databases over JDBC: split parallel reads and batched writes.

Credentials travel only inside the reader and writer options; the
connection's text form hides the password so it cannot reach logs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to reach a database."""

    url: str = field(repr=False)
    driver: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "driver": self.driver}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts

    @property
    def address(self) -> str:
        """The URL without user information and parameters, which may hold a password."""
        return re.sub(r"//[^/@]*@", "//", re.split(r"[?;]", self.url)[0])

    def __str__(self) -> str:
        return f"JdbcConnection(url={self.address!r}, driver={self.driver!r}, user={self.user!r})"


@dataclass(frozen=True)
class RangeSplit:
    """Parallel read of a numeric column cut into ``partitions`` ranges.

    Bounds only set where the ranges are cut: rows below the lower or above
    the upper bound go to the first or last range, and rows with a NULL
    column to the first, so every row is read exactly once.
    """

    column: str
    lower: int
    upper: int
    partitions: int


def split_options(split: RangeSplit | None) -> dict[str, str]:
    if split is None:
        return {}
    return {
        "partitionColumn": split.column,
        "lowerBound": str(split.lower),
        "upperBound": str(split.upper),
        "numPartitions": str(split.partitions),
    }


def scan_jdbc(spark: SparkSession, conn: JdbcConnection, table: str, split: RangeSplit | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table; with ``split`` the read runs as parallel range queries.

    Timestamps without a zone are read as ``timestamp_ntz``.
    """
    return (
        spark.read.format("jdbc")
        .options(**conn.options(), **split_options(split))
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
        .load()
    )


def split_from_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str,
                      rows_per_partition: int = 1_000_000) -> RangeSplit:
    """A range split sized from the table's own key bounds and row count (one small query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {table}) bounds"
    lo, hi, n = scan_jdbc(spark, conn, query).first()
    parts = max(1, min(1024, -(-int(n or 0) // rows_per_partition)))
    return RangeSplit(column, int(lo or 0), int(hi or 0) + 1, parts)


def write_jdbc(df: DataFrame, conn: JdbcConnection, table: str, mode: str = "append", truncate: bool = False,
               batch_size: int = 10_000, column_types: str | None = None, partitions: int | None = None) -> None:
    """Bulk-load rows into a relational table in batches.

    Modes: ``append``, or ``overwrite``; with ``truncate`` an overwrite empties
    the existing table and keeps its definition (types, keys, defaults)
    instead of dropping and re-creating it. ``column_types`` declares column
    types for a table the write creates, such as ``email VARCHAR(255)``.
    ``partitions`` bounds the number of concurrent connections.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported JDBC write mode: {mode!r}")
    out = df.coalesce(partitions) if partitions else df
    writer = (
        out.write.format("jdbc").mode(mode).options(**conn.options())
        .option("dbtable", table).option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


# Declared string types of the relational customer table.
CRM_COLUMN_TYPES = "first_name VARCHAR(100), last_name VARCHAR(100), email VARCHAR(255)"

CRM_COLUMNS = ("id", "created", "updated", "first_name", "last_name", "email")


def crm_rows(df: DataFrame) -> DataFrame:
    """Relational customer rows in the table's column order and types."""
    return df.select(
        F.col("id").cast("bigint"), F.col("created").cast("timestamp_ntz"), F.col("updated").cast("timestamp_ntz"),
        "first_name", "last_name", "email",
    )
