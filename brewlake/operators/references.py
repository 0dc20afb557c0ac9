"""References between tables: which values of a column match a row of the table they name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.loose import loose_text


def referring_values(sources: dict[str, DataFrame], targets: dict[str, DataFrame]) -> DataFrame:
    """Every distinct value of the referring columns: ``source, column_name, value, rows, match``.

    ``targets`` names the table that each column refers to, by the column of the same name. ``match`` is ``missing``
    for null, ``matched`` for a value that the table has exactly, ``near`` for one that differs in outer spaces and the
    case of A to Z only, else ``unmatched``. Rows are counted per value first, so no join sees a frequent value twice.
    """
    columns = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in targets)))
    values = reduce(DataFrame.unionByName, (
        rows.select(columns.alias("_reference")).select(F.lit(name).alias("source"), "_reference.*") for name, rows in sources.items()
    )).groupBy("source", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(DataFrame.unionByName, (
        table.select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c, table in targets.items())).where("value is not null").distinct()
    exact = known.withColumn("_exact", F.lit(True))
    loose = known.select("column_name", loose_text("value").alias("_loose"), F.lit(True).alias("_near")).distinct()
    match = F.when(F.col("value").isNull(), "missing").when(F.col("_exact"), "matched").when(F.col("_near"), "near").otherwise("unmatched")
    return values.join(exact, ["column_name", "value"], "left").withColumn("_loose", loose_text("value")).join(
        loose, ["column_name", "_loose"], "left").select("source", "column_name", "value", "rows", match.alias("match"))


def reference_summary(values: DataFrame, sources: list[str], columns: list[str]) -> DataFrame:
    """One row per source and column, also for an empty source: rows by kind of match, and distinct values without one."""
    pairs = values.sparkSession.createDataFrame([(s, c) for s in sources for c in columns], "source string, column_name string")
    kinds = ["missing", "matched", "near", "unmatched"]
    rows_of = lambda kind: F.sum(F.when(F.col("match") == kind, F.col("rows"))).alias(kind)
    sums = values.groupBy("source", "column_name").agg(
        F.sum("rows").alias("rows"), *map(rows_of, kinds), F.count_if(F.col("match") == "unmatched").alias("unmatched_values"))
    return pairs.join(sums, ["source", "column_name"], "left").fillna(0).select("source", "column_name", "rows", *kinds, "unmatched_values")
