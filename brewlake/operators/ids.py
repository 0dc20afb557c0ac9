"""Consecutive ids in a fixed total order, computed in parallel.

A global ``row_number()`` without a partition funnels every row through one
task, and ``monotonically_increasing_id`` leaves gaps. Here rows are dealt into
ranges of the order and sorted within them; a row's place within its range and
the sizes of the ranges before it give its id. The ids depend only on the
order, never on how the input happens to be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import checkpoint_root

# monotonically_increasing_id puts the partition above this many bits and the row below.
ROW_BITS = 33


def assign_ids(df: DataFrame, order_by: Sequence[str], start: int | Column = 1, id_col: str = "id",
               ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + number of rows before the row in ``order_by`` order.

    ``start`` may be a column expression such as a scalar subquery, so a
    starting point computed from another table needs no separate job. ``ranges``
    is the number of ranges, by default the session's number of shuffle partitions.

    ``order_by`` must be a total order (unique keys, no NULLs) for the ids to be
    fixed; ties would be numbered in an arbitrary order.
    """
    checkpoint_root(df.sparkSession)
    dealt = df.repartitionByRange(ranges, *order_by) if ranges else df.repartitionByRange(*order_by)
    placed = dealt.sortWithinPartitions(*order_by).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range, so the running total is short and every task can hold it.
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    first = start if isinstance(start, Column) else F.lit(start)
    ident = (first + F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).cast("bigint")
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").select(ident.alias(id_col), *df.columns)
