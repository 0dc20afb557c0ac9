"""Warehouse catalog calls: databases, views, table existence and DDL.

These are thin, user-level wrappers over the session catalog. Names given by
callers are quoted as identifiers and literals are escaped, so a quote in a
comment or property cannot break the statement.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Database properties Spark reserves for itself.
RESERVED_DB_PROPERTIES = ("location", "comment", "owner")


def quote_ident(name: str) -> str:
    """Quote a possibly qualified name: ``db.t`` becomes ``\\`db\\`.\\`t\\```."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(value: str) -> str:
    """A SQL string literal with quotes and backslashes escaped."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def default_location(spark: SparkSession) -> str:
    """Directory of the ``default`` database, where new databases are placed."""
    return spark.catalog.getDatabase("default").locationUri.rstrip("/")


def create_database(spark: SparkSession, name: str, comment: str | None = None,
                    location: str | None = None, properties: Mapping[str, str] | None = None) -> str:
    """Create a database if absent, by default located under the default database's directory."""
    for key in properties or {}:
        if key.lower() in RESERVED_DB_PROPERTIES:
            raise ValueError(f"reserved database property: {key}")
    loc = location or f"{default_location(spark)}/{name}.db"
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}"
    if comment is not None:
        sql += f" COMMENT {quote_literal(comment)}"
    sql += f" LOCATION {quote_literal(loc)}"
    if properties:
        props = ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in properties.items())
        sql += f" WITH DBPROPERTIES ({props})"
    spark.sql(sql)
    return name


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database in the session's warehouse for one run's tables."""
    name = f"brewlake_{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}")
    return name


def list_databases(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    """Database names as a relation with one column, ``namespace``."""
    if pattern:
        return spark.sql(f"SHOW DATABASES LIKE {quote_literal(pattern)}")
    return spark.sql("SHOW DATABASES")


@contextlib.contextmanager
def use_database(spark: SparkSession, name: str) -> Iterator[str]:
    """Resolve unqualified names in ``name`` for the block; restore the old database on exit."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield name
    finally:
        spark.catalog.setCurrentDatabase(previous)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for the session, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df


def qualified_name(spark: SparkSession, name: str) -> str:
    """``db.table`` with the current database filled in, case-folded, for comparisons."""
    if not name or not name.strip():
        raise ValueError("empty table name")
    parts = name.strip().split(".")
    if len(parts) == 3 and parts[0].strip("`").lower() == "spark_catalog":
        parts = parts[1:]
    if len(parts) == 1:
        parts = [spark.catalog.currentDatabase(), parts[0]]
    return ".".join(p.strip("`").lower() for p in parts)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if present; a session view is never touched."""
    # With its database, the name can't mean a session view.
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(qualified_name(spark, name))}")


def _column_ddl(field: T.StructField, defaults: Mapping[str, str], lengths: Mapping[str, int]) -> str:
    type_sql = f"VARCHAR({lengths[field.name]})" if field.name in lengths else field.dataType.simpleString()
    ddl = f"{quote_ident(field.name)} {type_sql}"
    if not field.nullable:
        ddl += " NOT NULL"
    if field.name in defaults:
        ddl += f" DEFAULT {defaults[field.name]}"
    comment = field.metadata.get("comment") if field.metadata else None
    if comment:
        ddl += f" COMMENT {quote_literal(comment)}"
    return ddl


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 defaults: Mapping[str, str] | None = None, lengths: Mapping[str, int] | None = None,
                 partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Create an empty table if absent, with column comments, length limits and defaults.

    ``defaults`` maps a column to a SQL expression such as ``current_timestamp()``.
    The format does not enforce NOT NULL or uniqueness; ``brewlake.operators.quality``
    checks rows before they are written.
    """
    cols = ", ".join(_column_ddl(f, defaults or {}, lengths or {}) for f in schema.fields)
    sql = f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({cols}) USING {fmt}"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
    spark.sql(sql)


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Catalog existing files as a table without copying them."""
    spark.catalog.createTable(name, path=path, source=fmt)
    return name
