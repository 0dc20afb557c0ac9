"""Delimited roast files: CSV with a header and headerless text, read by position.

Lines are ``name, roast`` with a space after the comma. Spark's CSV parser does
the splitting: commas inside double quotes stay in the field, and leading
white space of each field is dropped while inner and trailing spaces of the
name are kept. Roast text that is not a number becomes NULL.

Files can be read from storage (``scan_csv``, ``scan_delimited``) or, when
the lines already sit in a table of (fileName, lineNo, line), parsed in place
with ``from_csv`` (``parse_product_lines``), which needs no files at all.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "quote": '"', "escape": '"'}
# A plain decimal number; a cast alone would also take "7d" and "nan".
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SCHEMA_FILE = os.path.join(os.path.dirname(__file__), "product_schema.json")


def load_schema(path: str = SCHEMA_FILE) -> T.StructType:
    """A schema saved in Spark's JSON form; column comments are kept as metadata."""
    with open(path, encoding="utf-8") as fh:
        return T.StructType.fromJson(json.load(fh))


def product_schema() -> T.StructType:
    """The stored product schema: name STRING and roast DOUBLE, both commented."""
    return load_schema(SCHEMA_FILE)


def parse_product_lines(lines: DataFrame, header: bool) -> DataFrame:
    """Parse (fileName, lineNo, line) rows into fileName, lineNo, name, roast.

    With ``header`` the first line of each file is skipped. Blank lines give
    no row.
    """
    rows = lines.where(F.trim("line") != F.lit(""))
    if header:
        rows = rows.where(F.col("lineNo") != F.lit(1))
    fields = F.from_csv(F.col("line"), "name STRING, roast STRING", CSV_OPTIONS)
    return rows.select("fileName", "lineNo", fields.alias("_f")).select(
        "fileName", "lineNo", F.col("_f.name").alias("name"),
        F.when(F.trim("_f.roast").rlike(NUMBER), F.trim("_f.roast").try_cast("double")).alias("roast"),
    )


def product_rows(product_lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """All roast files (``.csv`` with header, ``.txt`` without) under the product schema.

    The output's name and roast columns carry the schema's comments.
    """
    schema = schema or product_schema()
    csv = parse_product_lines(product_lines.where(F.col("fileName").endswith(".csv")), header=True)
    txt = parse_product_lines(product_lines.where(F.col("fileName").endswith(".txt")), header=False)
    both = csv.unionByName(txt)
    return both.select(
        "fileName", "lineNo",
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields],
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line; ``inferSchema`` when no schema is given."""
    reader = spark.read.options(header="true", **CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless delimited text by position under ``schema``."""
    return spark.read.options(header="false", **CSV_OPTIONS).schema(schema).csv(path)


def scan_with_stored_schema(spark: SparkSession, path: str, fmt: str, schema_path: str = SCHEMA_FILE,
                            **options: str) -> DataFrame:
    """Read files under a schema saved as JSON, keeping its column comments."""
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    opts.update(options)
    return spark.read.format(fmt).options(**opts).schema(load_schema(schema_path)).load(path)
