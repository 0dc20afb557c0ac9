"""Choosing the rows of the relational customer table from customer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.emails import email_key
from brewlake.operators.ids import assign_ids
from brewlake.operators.quality import EMAIL_LIMIT, NAME_LIMIT, broken_rules
from brewlake.operators.signups import CRM_COLUMNS

_ROW = ("created", "customerId", "email", "firstName", "lastName")


def _rules() -> list[tuple[str, Column]]:
    return [
        ("first_name_null", F.col("firstName").isNull()),
        ("last_name_null", F.col("lastName").isNull()),
        ("email_null", F.col("email").isNull()),
        ("first_name_too_long", F.char_length("firstName") > NAME_LIMIT),
        ("last_name_too_long", F.char_length("lastName") > NAME_LIMIT),
        ("email_too_long", F.char_length("email") > EMAIL_LIMIT),
    ]


def split_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile rows to load as relational customers, and those to set aside.

    A row needs both names and an email within the table's lengths. Of the rows whose emails are equal
    ignoring case and accents, the smallest by join time, customer id, email and names is loaded.

    The second frame holds every other row with ``reasons``: the rules it breaks, or ``email_duplicate``.
    Equal rows are one, with their number in ``copies``, so that neither a profile sent a million times nor an
    email that very many share makes a large group.
    """
    rows = profiles.groupBy(*_ROW).agg(F.count(F.lit(1)).alias("copies")).withColumn("reasons", broken_rules(_rules()))
    valid = rows.where(F.size("reasons") == 0).withColumn("_key", email_key("email"))
    chosen = valid.groupBy("_key").agg(F.min(F.struct(*_ROW)).alias("_first"))
    loaded = chosen.select(*[F.col(f"_first.{c}").alias(c) for c in _ROW])
    is_first = F.struct(*_ROW).eqNullSafe(F.col("_first"))
    others = valid.join(chosen, "_key").withColumn("copies", F.col("copies") - is_first.cast("int")).where("copies > 0").select(
        *_ROW, "copies", F.array(F.lit("email_duplicate")).alias("reasons"))
    return loaded, rows.where(F.size("reasons") > 0).select(*_ROW, "copies", "reasons").unionByName(others)


def relational_customers(loaded: DataFrame, load_time: Column) -> DataFrame:
    """Rows of the relational customer table, numbered from 1 by join time, customer id and email."""
    return assign_ids(loaded, ["created", "customerId", "email"]).select(
        "id", "created", load_time.alias("updated"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "email").select(*CRM_COLUMNS)
