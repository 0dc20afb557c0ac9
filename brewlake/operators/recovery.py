"""Ratings that the silver extraction drops only for how their tag or customer id is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.loose import loose_text
from brewlake.operators import enrich as E
from brewlake.operators.events import CUSTOMER_RATING_TAG


def proper_ids(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """The profile id that each ``customerId`` of ``rows`` means: ``customerId, _id``; ids that mean none are left out.

    That is the very same id or, failing that, the only one equal but for case and outer spaces.
    Decided once for each spelling, so a customer with very many rows is looked up once.
    """
    known = profiles.where("customerId is not null").select(F.col("customerId").alias("_proper")).distinct()
    single = known.groupBy(loose_text("_proper").alias("_loose")).agg(F.min("_proper").alias("_alike"), F.count(F.lit(1)).alias("_n"))
    spelt = rows.where("customerId is not null").select("customerId").distinct()
    spelt = spelt.join(known, F.col("customerId") == F.col("_proper"), "left").join(
        single.where("_n = 1"), loose_text("customerId") == F.col("_loose"), "left")
    return spelt.select("customerId", F.coalesce("_proper", "_alike").alias("_id")).where("_id is not null")


def repaired_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rating events missing from silver, with the proper tag and the customer id as its profile spells it.

    An id that a profile has exactly is kept. Otherwise the one profile id that is equal but for case and outer
    spaces is taken; where there are several, the event stays dropped, as do events without a tag or an id.
    """
    silver_ids = E.extract_customer_ratings(events, profiles).select("eventId").distinct()
    tagged = events.where(loose_text("eventType") == CUSTOMER_RATING_TAG.lower())
    dropped = tagged.join(silver_ids, "eventId", "left_anti")
    ids = proper_ids(dropped, profiles)
    return dropped.join(ids, "customerId").withColumn("customerId", F.col("_id")).withColumn(
        "eventType", F.lit(CUSTOMER_RATING_TAG)).select(*events.columns)


def recovered_ratings(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Silver rows of the repaired events."""
    return E.extract_customer_ratings(repaired_events(events, profiles), profiles)
