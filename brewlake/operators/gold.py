"""Gold-tier aggregates over silver ratings and the customer dimension.

All of them are hash aggregations: each task pre-combines its rows per
group before the shuffle, so a hot store or customer sends one partial
row per task rather than its raw rows. Windows only run over results that
are already aggregated (a store's weeks, a store's items).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _rating_stats(column: str = "rating") -> list[Column]:
    rating = F.col(column)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(rating).alias("ratings"),
        F.avg(rating).alias("avg_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    ]


def summarize_ratings(silver: DataFrame, by: str) -> DataFrame:
    """Rows, rated rows, mean, minimum and maximum rating per non-NULL ``by``."""
    return silver.where(F.col(by).isNotNull()).groupBy(by).agg(*_rating_stats())


def per_matching_profile(totals: DataFrame, profiles: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """Totals per customer over plain events, turned into those over enriched ratings.

    Enrichment repeats an event for every profile row of its customer, so ``counts`` are multiplied by these
    rows, and customers without a profile disappear. Summing up before the join keeps a customer with a
    large share of all events from landing in one task.
    """
    copies = profiles.groupBy("customerId").agg(F.count(F.lit(1)).alias("_copies"))
    return totals.join(copies, "customerId").select(
        *[(F.col(c) * F.col("_copies")).alias(c) if c in counts else F.col(c) for c in totals.columns])


def customer_rating_summary(silver: DataFrame) -> DataFrame:
    """Per customer: rating statistics plus first and last rating time."""
    return silver.groupBy("customerId").agg(
        *_rating_stats(), F.min("created").alias("first_rated"), F.max("created").alias("last_rated")
    )


def daily_store_ratings(silver: DataFrame) -> DataFrame:
    """Per store and calendar day of the event: rows, rated rows and mean."""
    return (
        silver.where(F.col("storeId").isNotNull())
        .groupBy("storeId", F.to_date("created").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
        .select("storeId", "day", "rows", "ratings", "avg_rating")
    )


def state_city_rollup(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """Ratings by (state, city, store), (state, city), (state) and overall.

    ``level`` is 3 for store rows down to 0 for the grand total; states are
    compared upper-cased and trimmed.
    """
    # Totals per store first: the rollup then copies a row a store, not a row a rating.
    totals = silver.where(F.col("rating").isNotNull()).groupBy("storeId").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")
    )
    located = totals.join(stores.select("storeId", F.upper(F.trim("state")).alias("state"), "city"), "storeId", "inner")
    level = (F.lit(3) - F.grouping("state") - F.grouping("city") - F.grouping("storeId")).cast("int")
    return located.rollup("state", "city", "storeId").agg(
        level.alias("level"), F.sum("_n").alias("ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_rating")
    ).select("level", "state", "city", "storeId", "ratings", "avg_rating")


def store_rating_histogram(silver: DataFrame) -> DataFrame:
    """Per store, rows with each score 1 to 5 and the rest (NULL or out of range)."""
    scores = [F.count_if(F.col("rating") == F.lit(k)).alias(f"r{k}") for k in range(1, 6)]
    other = F.count_if(F.col("rating").isNull() | ~F.col("rating").between(1, 5)).alias("other")
    return silver.where(F.col("storeId").isNotNull()).groupBy("storeId").agg(*scores, other)


def top_rated_stores(store_summary: DataFrame, stores: DataFrame, k: int = 10, min_ratings: int = 30) -> DataFrame:
    """The ``k`` best-rated known stores with at least ``min_ratings`` ratings."""
    known = stores.select("storeId", "name")
    ranked = store_summary.where(F.col("ratings") >= F.lit(min_ratings)).join(known, "storeId", "inner")
    order = [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("storeId").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "storeId", "name", "ratings", "avg_rating",
    )


def top_items_per_store(silver: DataFrame, k: int = 3) -> DataFrame:
    """Each store's ``k`` most often rated items (ties by item id)."""
    per_item = (
        silver.where(F.col("storeId").isNotNull() & F.col("itemId").isNotNull())
        .groupBy("storeId", "itemId")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("avg_rating"))
    )
    w = Window.partitionBy("storeId").orderBy(F.col("rows").desc(), F.col("itemId").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("storeId", "rank", "itemId", "rows", "avg_rating")
    )


def weekly_rating_trend(silver: DataFrame, by: str) -> DataFrame:
    """Weekly (Monday-start) mean per ``by`` and its change from that key's previous rated week.

    The window runs over the weekly totals, a few rows per key.
    """
    weekly = (
        silver.where(F.col(by).isNotNull() & F.col("rating").isNotNull())
        .groupBy(by, F.to_date(F.date_trunc("week", "created")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    )
    w = Window.partitionBy(by).orderBy("week_start")
    return weekly.withColumn("change", F.col("avg_rating") - F.lag("avg_rating").over(w)).select(
        by, "week_start", "ratings", "avg_rating", "change"
    )


def weekly_store_rating_trend(silver: DataFrame) -> DataFrame:
    """Weekly mean per store and its change from the store's previous rated week."""
    return weekly_rating_trend(silver, "storeId")


def join_cohort_activity(silver: DataFrame) -> DataFrame:
    """Distinct raters and rows per (join-month cohort, event month)."""
    return (
        silver.groupBy(F.trunc("joined", "month").alias("cohort"), F.trunc(F.to_date("created"), "month").alias("month"))
        .agg(F.count_distinct("customerId").alias("raters"), F.count(F.lit(1)).alias("ratings"))
    )


def membership_summary(profiles: DataFrame) -> DataFrame:
    """Profiles, members, points and earliest membership per active flag."""
    return profiles.groupBy("active").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("membership").alias("members"),
        F.coalesce(F.sum("membership.points"), F.lit(0)).cast("bigint").alias("points_total"),
        F.max("membership.points").alias("points_max"),
        F.min("membership.since").alias("first_since"),
    )


def store_member_share(facts: DataFrame) -> DataFrame:
    """Per store, the share of rating rows from members and the two groups' means.

    ``facts`` are flagship rows with an ``isMember`` flag from the matched profile.
    """
    member = F.col("isMember")
    return (
        facts.where(F.col("storeId").isNotNull())
        .groupBy("storeId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(member).alias("member_rows"),
            F.avg(F.when(member, F.col("rating"))).alias("member_avg_rating"),
            F.avg(F.when(~member, F.col("rating"))).alias("other_avg_rating"),
        )
        .select("storeId", "rows", "member_rows", (F.col("member_rows") / F.col("rows")).alias("member_share"),
                "member_avg_rating", "other_avg_rating")
    )


def inactive_customer_ratings(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rating rows and mean per customer whose matched profile has active = false, from plain rating events."""
    totals = ratings.groupBy("customerId").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    return per_matching_profile(totals, profiles.where(~F.col("active")), ("ratings",))


def events_before_joining(silver: DataFrame) -> DataFrame:
    """Per customer, flagship rows dated before the customer's join time."""
    return silver.where(F.col("created") < F.col("joined")).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("early_rows"), F.min("created").alias("first_event"), F.max("joined").alias("joined")
    )


def floor_div(micros: Column, unit: int) -> Column:
    """Floor division of a microsecond count by ``unit``, exact for negative values."""
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("bigint")


def customer_last_activity(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per known customer: earliest join time, event count, last event, days from join to it.

    Both sides are aggregated per customer id before they meet, so the join
    sees one row per customer however many events a hot customer has.
    """
    joined = profiles.groupBy("customerId").agg(F.min("created").alias("joined"))
    activity = events.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("events"), F.max("created").alias("last_event")
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("joined"), F.col("last_event"))
    return joined.join(activity, "customerId", "left").select(
        "customerId", "joined", F.coalesce("events", F.lit(0)).alias("events"), "last_event",
        floor_div(gap, MICROS_PER_DAY).alias("days_since_join"),
    )


def late_event_audit(events: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per event day: events, late arrivals beyond the limit, early arrivals, largest delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("ingestedAt"))
    return (
        events.withColumn("_delay", delay)
        .groupBy(F.to_date("created").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_delay") > F.lit(limit_seconds * MICROS_PER_SECOND)).alias("late"),
            F.count_if(F.col("ingestedAt") < F.col("created")).alias("early"),
            F.max("_delay").alias("_max"),
        )
        .select("day", "events", "late", "early", floor_div(F.col("_max"), MICROS_PER_SECOND).alias("max_delay_seconds"))
    )


def store_item_ratings(silver: DataFrame, items: DataFrame) -> DataFrame:
    """Per store and menu item: rows, rated rows and mean, with the item's name and price.

    The menu is joined after aggregation, so it meets one row per pair.
    """
    pairs = (
        silver.where(F.col("storeId").isNotNull() & F.col("itemId").isNotNull())
        .groupBy("storeId", "itemId")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
    )
    menu = items.select("itemId", F.col("name").alias("item_name"), "price")
    return pairs.join(menu, "itemId", "left").select(
        "storeId", "itemId", "item_name", "price", "rows", "ratings", "avg_rating"
    )


def store_rating_alerts(silver: DataFrame, trailing_days: int = 28, min_drop: float = 1.0,
                        min_day_ratings: int = 5, min_trailing_ratings: int = 20) -> DataFrame:
    """Store-days whose mean rating is at least ``min_drop`` below the store's trailing mean.

    The trailing mean covers the ``trailing_days`` days before the day, weighted
    by ratings (sum over count). Windows run over the per-store daily totals,
    a few rows per store and day, never over raw rows.
    """
    daily = (
        silver.where(F.col("storeId").isNotNull() & F.col("rating").isNotNull())
        .groupBy("storeId", F.to_date("created").alias("day"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_sum"))
    )
    day_no = F.unix_date("day")
    trailing = Window.partitionBy("storeId").orderBy(day_no).rangeBetween(-trailing_days, -1)
    scored = daily.select(
        "storeId", "day", "ratings", (F.col("_sum") / F.col("ratings")).alias("avg_rating"),
        F.sum("ratings").over(trailing).alias("trailing_ratings"),
        F.sum("_sum").over(trailing).alias("_trailing_sum"),
    ).withColumn("trailing_avg", F.col("_trailing_sum") / F.col("trailing_ratings"))
    return scored.where(
        (F.col("ratings") >= min_day_ratings)
        & (F.col("trailing_ratings") >= min_trailing_ratings)
        & (F.col("trailing_avg") - F.col("avg_rating") >= min_drop)
    ).select("storeId", "day", "ratings", "avg_rating", "trailing_ratings", "trailing_avg",
             (F.col("trailing_avg") - F.col("avg_rating")).alias("drop"))


def customer_rating_days(ratings: DataFrame) -> DataFrame:
    """Per customer and day: number and sum of ratings."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("customerId", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))


def customer_rating_drift(daily: DataFrame, recent_days: int = 14, min_drift: float = 1.0,
                          min_recent: int = 3, min_total: int = 10) -> DataFrame:
    """Customers whose recent mean rating moved at least ``min_drift`` from their long-run mean.

    "Recent" is the ``recent_days`` days ending on the customer's last rating
    day. ``daily`` holds the totals of ``customer_rating_days``, so a customer
    with a huge share of events is a few dozen rows here.
    """
    daily = daily.withColumnsRenamed({"ratings": "_n", "rating_sum": "_s"})
    last = F.max("day").over(Window.partitionBy("customerId"))
    recent = F.col("day") > F.date_sub(F.col("_last"), recent_days)
    totals = daily.withColumn("_last", last).groupBy("customerId").agg(
        F.sum("_n").alias("ratings"), F.sum("_s").alias("_sum"),
        F.sum(F.when(recent, F.col("_n")).otherwise(F.lit(0))).alias("recent_ratings"),
        F.sum(F.when(recent, F.col("_s"))).alias("_recent_sum"),
        F.max("_last").alias("last_day"),
    )
    scored = totals.select(
        "customerId", "last_day", "ratings", (F.col("_sum") / F.col("ratings")).alias("avg_rating"),
        "recent_ratings", (F.col("_recent_sum") / F.col("recent_ratings")).alias("recent_avg"),
    ).withColumn("drift", F.col("recent_avg") - F.col("avg_rating"))
    return scored.where(
        (F.col("ratings") >= min_total) & (F.col("recent_ratings") >= min_recent) & (F.abs("drift") >= min_drift)
    )


def points_band(points: Column) -> Column:
    """Loyalty band of a points balance: none, under_1000, 1000_to_10000 or over_10000."""
    return (
        F.when(points.isNull(), F.lit("none"))
        .when(points < 1000, F.lit("under_1000"))
        .when(points <= 10000, F.lit("1000_to_10000"))
        .otherwise(F.lit("over_10000"))
    )


def ratings_by_points_band(facts: DataFrame) -> DataFrame:
    """Per store and loyalty band: rows, rated rows and mean rating.

    ``facts`` are flagship rows carrying the matched profile's ``band``.
    """
    return (
        facts.where(F.col("storeId").isNotNull())
        .groupBy("storeId", "band")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
    )
