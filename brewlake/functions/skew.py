"""Skew handling: finding hot keys and salting them across tasks.

One customer, store or event id may hold a large share of all rows. Spark's
partial aggregation already pre-combines such keys before the shuffle, and
adaptive execution splits skewed sort-merge join partitions; these helpers
make the split explicit where a plan needs it (joins, windows). Adaptive
execution judges a partition by its bytes, so it can't see that a key which is
frequent on both sides of a join makes far more rows than it reads.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01,
                  sample_fraction: float = 0.01, seed: int = 11, min_count: int = 10) -> list:
    """Keys that hold at least ``min_share`` of the rows, judged on a sample.

    At most ``1 / min_share`` keys can reach that share, so the list brought
    back to the driver has a proven size bound. A key must also appear
    ``min_count`` times in the sample, so a tiny sample flags nothing by
    chance. Keys are compared exactly; a key wrongly flagged only costs a
    few copied dimension rows, never a wrong result.
    """
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    counts = sampled.groupBy(key).count()
    total = sampled.count()
    if total == 0:
        return []
    limit = int(math.ceil(1.0 / min_share))
    rows = (counts.where((F.col("count") >= F.lit(min_share * total)) & (F.col("count") >= F.lit(min_count)))
            .orderBy(F.col("count").desc()).limit(limit).collect())
    return [r[key] for r in rows]


def salt_column(hot: Column, buckets: int, *spread: Column) -> Column:
    """Bucket 0 for ordinary rows; a stable hash bucket of ``spread`` for hot ones.

    The hash is a pure function of the row, so a recomputed task puts each
    row in the same bucket again.
    """
    return F.when(hot, F.pmod(F.xxhash64(*spread), F.lit(buckets))).otherwise(F.lit(0)).cast("int")


def salted_join(small: DataFrame, big: DataFrame, key: str, hot_keys: list,
                buckets: int = 16) -> DataFrame:
    """Inner equi-join of ``small`` (left) and ``big`` on ``key``, salting hot keys.

    Rows of ``big`` with a hot key are spread over ``buckets`` salts; the
    matching ``small`` rows are copied once per salt. Only hot keys are
    copied, so the extra rows are bounded by ``len(hot_keys) * buckets`` times
    their profile rows. Column order equals ``small.join(big, key)``.
    """
    hot = F.col(key).isin(list(hot_keys))
    big_salted = big.withColumn("_salt", salt_column(hot, buckets, *[F.col(c) for c in big.columns]))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.withColumn("_salt", F.explode(copies))
    joined = small_salted.join(big_salted, [key, "_salt"], "inner")
    ordered = [key] + [c for c in small.columns if c != key] + [c for c in big.columns if c != key]
    return joined.select(*ordered)


def rows_without(rows: DataFrame, keys: DataFrame, key: str, hot_keys: list, buckets: int = 64) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not in ``keys``, rows without a key included: an anti-join.

    Rows with a hot key, and those without one, are spread over ``buckets`` salts. A plain anti-join sends
    all rows without a key to one task.
    """
    hot = F.col(key).isin(list(hot_keys)) if hot_keys else F.lit(False)
    salt = salt_column(F.col(key).isNull() | hot, buckets, *[F.col(c) for c in rows.columns])
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    listed = keys.select(key, F.explode(copies).alias("_salt"))
    return rows.withColumn("_salt", salt).join(listed, [key, "_salt"], "left_anti").select(*rows.columns)


def tiled_join(left: DataFrame, right: DataFrame, key: str, row_id: str, tile_rows: int = 1000) -> DataFrame:
    """Inner equi-join on ``key`` whose tasks stay short where a key is frequent on both sides.

    The pairs of such a key form a rectangle. It is cut into tiles of about ``tile_rows`` squared pairs, and
    the join gets at least as many partitions as there are tiles. ``row_id``, a column of both sides
    that tells rows apart, deals them out and is left out of the result. Column order equals ``left.join(right, key)``.
    """
    spark, most = left.sparkSession, tile_rows ** 2
    count = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    cuts = lambda own, other: F.ceil(F.col(own) * F.least(other, F.lit(tile_rows)) / most).cast("int")
    large = count(left, "_l").join(count(right, "_r"), key).where(F.col("_l") * F.col("_r") > most).select(
        key, cuts("_l", "_r").alias("_rows"), cuts("_r", "_l").alias("_columns"))
    # Each of these keys has over ``tile_rows`` rows a side in the geometric mean, so there are few.
    found = large.collect()
    if not found:
        return left.drop(row_id).join(right.drop(row_id), key)
    tiles = F.broadcast(spark.createDataFrame(found, large.schema))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(r["_rows"] * r["_columns"] for r in found))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(row_id), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return df.join(tiles, key, "left").select(
            *(c for c in df.columns if c != row_id), place.alias(f"_at{own}"), copies.alias(f"_at{other}")
        ).repartition(partitions, key, "_at_rows", "_at_columns")

    joined = dealt(left, "_rows", "_columns").join(dealt(right, "_columns", "_rows"), [key, "_at_rows", "_at_columns"])
    return joined.select(key, *(c for df in (left, right) for c in df.columns if c not in (key, row_id)))
