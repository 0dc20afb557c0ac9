"""Reading warehouse tables by name or from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or session view by plain or ``db.table`` name."""
    return spark.table(name)


def require_table(spark: SparkSession, name: str) -> DataFrame:
    """Return the named table or view, failing before any job runs if absent."""
    if not spark.catalog.tableExists(name):
        raise RuntimeError(f"Missing Table: {name}")
    return spark.table(name)
