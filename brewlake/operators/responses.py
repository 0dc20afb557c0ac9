"""How customers act on earlier events: ratings after a pickup, and second ratings of the same thing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.operators.events import CUSTOMER_RATING_TAG, ITEM_RATING, STORE_RATING

PICKUP_TAG, PICKUP_LABEL = "CustomerEvent", "order.pickup"


def pickup_answers(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Each order pickup with the same customer's next rating: ``customerId, created, answered`` (null if none in time).

    Copies of an event count once, at their earliest time. Customers are cut into hours: a pickup looks for
    the next rating in its own hour, where the first rating of any later hour stands in for all that follow. So the
    events of one very busy customer are spread over as many tasks as they fill hours.
    """
    pickup = (F.col("eventType") == PICKUP_TAG) & (F.col("label") == PICKUP_LABEL)
    rating = (F.col("eventType") == CUSTOMER_RATING_TAG) & F.col("rating").isNotNull()
    acts = events.where((pickup | rating) & F.col("customerId").isNotNull()).groupBy("customerId", "eventId", rating.alias("_rated")).agg(
        F.min("created").alias("created")).select("customerId", "created", "_rated", F.date_trunc("hour", "created").alias("_hour"))
    hours = acts.groupBy("customerId", "_hour").agg(F.min(F.when(F.col("_rated"), F.col("created"))).alias("_first"))
    after = Window.partitionBy("customerId").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = hours.select("customerId", F.min("_first").over(after).alias("created"), F.lit(True).alias("_rated"), "_hour")
    # Latest first; at one instant pickups come before ratings, which don't answer them.
    up_to_now = Window.partitionBy("customerId", "_hour").orderBy(F.desc("created"), "_rated").rowsBetween(Window.unboundedPreceding, 0)
    following = acts.unionByName(later.where("created is not null")).withColumn(
        "_next", F.min(F.when(F.col("_rated"), F.col("created"))).over(up_to_now))
    in_time = F.col("_next") <= F.col("created") + F.make_dt_interval(hours=F.lit(within_hours))
    return following.where("not _rated").select("customerId", "created", F.when(in_time, F.col("_next")).alias("answered"))


def pickup_response(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per day: pickups, how many were answered by a rating in time, their share and the mean wait in seconds."""
    wait = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("answered"))
    return pickup_answers(events, within_hours).groupBy(F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("pickups"), F.count("answered").alias("answered"),
        (F.count("answered") / F.count(F.lit(1))).alias("answered_share"), (F.try_divide(F.sum(wait), F.count("answered")) / 1_000_000).alias("avg_wait_seconds"))


def repeat_raters(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Customers who rated one store or item twice in a short time: the earliest such pair of neighbouring ratings.

    Copies of an event count once, as they first arrived. Of each day, only the first two ratings and the last
    matter: two on one day are always near enough, and only the last can pair with a later day. So no
    group grows with the number of ratings a day.
    """
    target = F.when(F.col("ratingType") == STORE_RATING, F.col("storeId")).when(F.col("ratingType") == ITEM_RATING, F.col("itemId"))
    rated = events.where((F.col("eventType") == CUSTOMER_RATING_TAG) & F.col("customerId").isNotNull() & F.col("rating").isNotNull())
    group = ["customerId", "ratingType", "targetId"]
    once = rated.withColumn("targetId", target).where("targetId is not null").groupBy(*group, "eventId").agg(
        F.min(F.struct("ingestedAt", "created", "rating")).alias("_first")).select(
        *group, F.struct("_first.created", "eventId", "_first.rating").alias("_one"), F.to_date("_first.created").alias("_day"))
    place = F.row_number().over(Window.partitionBy(*group, "_day").orderBy("_one"))
    firsts = once.withColumn("_place", place).where("_place <= 2").select(*group, "_one")
    lasts = once.groupBy(*group, "_day").agg(F.max("_one").alias("_one")).select(*group, "_one")
    ordered = Window.partitionBy(*group).orderBy("_one")
    pairs = firsts.unionByName(lasts).distinct().withColumn("_two", F.lead("_one").over(ordered))
    near = pairs.where(F.col("_two.created") <= F.col("_one.created") + F.make_dt_interval(days=F.lit(within_days)))
    return near.groupBy(*group).agg(F.min(F.struct("_one", "_two")).alias("_pair")).select(
        *group, F.col("_pair._one.created").alias("first_rated"), F.col("_pair._two.created").alias("second_rated"),
        F.col("_pair._one.rating").alias("first_rating"), F.col("_pair._two.rating").alias("second_rating"),
        (F.col("_pair._two.rating").cast("long") - F.col("_pair._one.rating")).alias("change"))
