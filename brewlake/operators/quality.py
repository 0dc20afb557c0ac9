"""Row rules: name the rules each row breaks, as an ordered array.

A rule is a name and a predicate that is true when the row breaks it. The
result column lists the broken rules in rule order and is an empty array,
never NULL, for a clean row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.operators.events import CUSTOMER_KINDS, EVENT_KIND_FIELDS, ITEM_RATING, RATING_KINDS, STORE_RATING

Rule = tuple[str, Column]


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules whose predicate holds (NULL predicates count as passed)."""
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]
    return F.array_compact(F.array(*flags))


def check_rows(df: DataFrame, rules: Sequence[Rule], column: str = "broken") -> DataFrame:
    """Add the ordered list of broken rule names to each row."""
    return df.withColumn(column, broken_rules(rules))


def not_null(name: str, column: str) -> Rule:
    return name, F.col(column).isNull()


def max_length(name: str, column: str, limit: int) -> Rule:
    """Broken when the text has more than ``limit`` Unicode characters."""
    return name, F.char_length(column) > F.lit(limit)


def in_range(name: str, column: str, low: float, high: float) -> Rule:
    """Broken when a non-NULL value lies outside ``[low, high]``."""
    return name, F.col(column).isNotNull() & ~F.col(column).between(low, high)


# Limits of the relational customer table: name columns hold 100 characters,
# the email 255.
NAME_LIMIT = 100
EMAIL_LIMIT = 255


def signup_rules() -> list[Rule]:
    """Not-null and length rules of a signup row, in reporting order."""
    return [
        not_null("first_name_null", "first_name"),
        not_null("last_name_null", "last_name"),
        not_null("email_null", "email"),
        max_length("first_name_too_long", "first_name", NAME_LIMIT),
        max_length("last_name_too_long", "last_name", NAME_LIMIT),
        max_length("email_too_long", "email", EMAIL_LIMIT),
    ]


def check_signup_rows(signups: DataFrame) -> DataFrame:
    """batchId, lineNo and the signup rules each row breaks."""
    return check_rows(signups, signup_rules()).select("batchId", "lineNo", "broken")


# Roast levels run from 1 (light) to 10 (dark).
ROAST_MIN = 1.0
ROAST_MAX = 10.0


def check_product_rows(products: DataFrame) -> DataFrame:
    """Product rows with name_null, roast_null and roast_range checks."""
    rules = [
        ("name_null", F.col("name").isNull() | (F.trim("name") == F.lit(""))),
        ("roast_null", F.col("roast").isNull()),
        in_range("roast_range", "roast", ROAST_MIN, ROAST_MAX),
    ]
    return check_rows(products, rules).select("fileName", "lineNo", "name", "roast", "broken")


# Ratings a rating event may carry.
RATING_MIN = 1
RATING_MAX = 5


def event_rules() -> list[Rule]:
    """Schema rules of the event log, in reporting order."""
    tag = F.col("eventType")
    rating_kind = tag.isin(list(RATING_KINDS))
    return [
        ("tag_unknown", ~F.coalesce(tag.isin(list(EVENT_KIND_FIELDS)), F.lit(False))),
        ("customer_missing", tag.isin(list(CUSTOMER_KINDS)) & F.col("customerId").isNull()),
        ("rating_missing", rating_kind & (F.col("rating").isNull() | F.col("ratingType").isNull())),
        ("rating_range", rating_kind & F.col("rating").isNotNull() & ~F.col("rating").between(RATING_MIN, RATING_MAX)),
        ("rating_type_unknown", rating_kind & ~F.coalesce(F.col("ratingType").isin(STORE_RATING, ITEM_RATING), F.lit(False))),
        ("target_missing", rating_kind & (
            ((F.col("ratingType") == F.lit(STORE_RATING)) & F.col("storeId").isNull())
            | ((F.col("ratingType") == F.lit(ITEM_RATING)) & F.col("itemId").isNull())
        )),
    ]


def event_quarantine_reasons(events: DataFrame) -> DataFrame:
    """Every event with the ordered list of schema rules it breaks (empty when clean)."""
    return check_rows(events, event_rules(), "reasons")
