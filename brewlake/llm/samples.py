"""Repeatable samples and hold-outs by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for the documents whose id falls in ``fold`` of ``folds``; false where there is no id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def place(salt: str) -> Column:
    """An even spread of document ids over 0 to 999,999; another salt gives another spread."""
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(1_000_000))


def about(rows: DataFrame, number: int, salt: str) -> DataFrame:
    """All rows, or where there are more, a repeatable sample of about ``number``."""
    total = rows.count()
    return rows if total <= number else rows.where(place(salt) < int(1_000_000 * number / total))
