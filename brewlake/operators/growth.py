"""How the customer base grows: weekly activity, the way from signup to a first rating, and items liked together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.operators.events import CUSTOMER_RATING_TAG, ITEM_RATING

CUSTOMER_TAG = "CustomerEvent"


def weekly_growth(events: DataFrame) -> DataFrame:
    """Per week, from the first to the last with active customers: how many are active, new, kept, returned and lost.

    Events shrink to one row per customer and week before they are compared, so a busy customer's history is no
    longer than the calendar. No events give no weeks.
    """
    week = F.to_date(F.date_trunc("week", "created"))
    seen = events.where("customerId is not null").select("customerId", week.alias("week")).distinct()
    by_week = Window.partitionBy("customerId").orderBy("week")
    before, after = F.lag("week").over(by_week), F.lead("week").over(by_week)
    days = seen.select("week", F.date_diff("week", before).alias("_since"), F.date_diff(after, "week").alias("_until"))
    counts = days.groupBy("week").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("_since").isNull()).alias("new"), F.count_if(F.col("_since") == 7).alias("kept"),
        F.count_if(F.col("_since") > 7).alias("returned"), F.count_if(F.coalesce(F.col("_until") != 7, F.lit(True))).alias("_leaving"))
    span = counts.agg(F.min("week").alias("_first"), F.max("week").alias("_last")).where("_first is not null")
    weeks = span.select(F.explode(F.sequence("_first", "_last", F.expr("interval 7 days"))).alias("week"))
    # One row a week is left by now, few enough for a single ordered pass.
    lost = F.lag("_leaving", 1, 0).over(Window.orderBy("week"))
    return weeks.join(counts, "week", "left").fillna(0).select("week", "active", "new", "kept", "returned", lost.alias("lost"))


def signup_funnel(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Per week of signup: customers who signed up, then logged in, then picked up an order, then rated, all in time.

    Each step looks for a customer's earliest event after the step before; a later one could not lead further.
    Only events of one kind meet the customers who got that far, and their minimum is taken before the shuffle.
    """
    of_kind = lambda label: (F.col("eventType") == CUSTOMER_TAG) & (F.col("label") == label)
    known = events.where("customerId is not null")
    reached = known.where(of_kind("customer.signup")).groupBy("customerId").agg(F.min("created").alias("signups"))
    steps = {"logged_in": of_kind("customer.login"), "picked_up": of_kind("order.pickup"), "rated": F.col("eventType") == CUSTOMER_RATING_TAG}
    last, funnel = "signups", reached
    for step, condition in steps.items():
        in_time = (F.col("created") > F.col(last)) & (F.col("created") <= F.col("signups") + F.make_dt_interval(days=F.lit(within_days)))
        reached = known.where(condition).select("customerId", "created").join(reached, "customerId").where(in_time).groupBy("customerId").agg(
            F.min("signups").alias("signups"), F.min("created").alias(step))
        funnel = funnel.join(reached.select("customerId", step), "customerId", "left")
        last = step
    return funnel.groupBy(F.to_date(F.date_trunc("week", "signups")).alias("week")).agg(*(F.count(c).alias(c) for c in ("signups", *steps)))


def item_pairs(events: DataFrame, items: DataFrame, liked_from: int = 4) -> DataFrame:
    """Pairs of menu items that some customer likes both of, with the number of likers and the lift.

    Customers with the same taste are counted together before their items are paired. A taste holds each menu item at
    most once, so its pairs are bounded by the menu, however much a customer rates.
    """
    liked = events.where((F.col("eventType") == CUSTOMER_RATING_TAG) & (F.col("ratingType") == ITEM_RATING) & (F.col("rating") >= liked_from)
                         & F.col("customerId").isNotNull()).select("customerId", "itemId").join(items.select("itemId"), "itemId", "left_semi")
    tastes = liked.groupBy("customerId").agg(F.array_sort(F.collect_set("itemId")).alias("_items")).groupBy("_items").agg(
        F.count(F.lit(1)).alias("_customers"))
    # An item paired with itself counts its likers.
    pairs = tastes.select("_customers", F.posexplode("_items").alias("_at", "first_item"), "_items").select(
        "_customers", "first_item", F.explode(F.slice("_items", F.col("_at") + 1, F.size("_items"))).alias("second_item")).groupBy(
        "first_item", "second_item").agg(F.sum("_customers").alias("both_likers"))
    likers = pairs.where("first_item = second_item").join(items.select(F.col("itemId").alias("first_item"), "name"), "first_item")
    side = lambda which: likers.select(F.col("first_item").alias(f"{which}_item"), F.col("name").alias(f"{which}_name"), F.col("both_likers").alias(f"{which}_likers"))
    lift = F.col("both_likers").cast("double") * tastes.agg(F.sum("_customers")).scalar() / (F.col("first_likers").cast("double") * F.col("second_likers"))
    return pairs.where("first_item <> second_item").join(side("first"), "first_item").join(side("second"), "second_item").select(
        "first_item", "second_item", "first_name", "second_name", "first_likers", "second_likers", "both_likers", lift.alias("lift"))
