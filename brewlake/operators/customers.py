"""Customer identity operators: re-sent profiles, shared emails, identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.emails import email_key
from brewlake.operators.components import connected_components
from brewlake.operators.events import CUSTOMER_RATING_TAG

PROFILE_FIELDS = ("active", "created", "firstName", "lastName", "email", "nickname", "membership", "preferences")


def duplicate_customer_ids(profiles: DataFrame) -> DataFrame:
    """Customer ids in more than one profile row: rows and distinct versions.

    Identical rows are first collapsed with a count (NULLs compare equal in
    grouping), so the second aggregation sees one row per version.
    """
    versions = profiles.groupBy(*profiles.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("customerId")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > F.lit(1))
    )


def customer_profile_changes(profiles: DataFrame) -> DataFrame:
    """Per customer with two or more distinct rows: versions and the fields that differ.

    A field differs when its smallest and largest value among the versions are
    not equal, or when some versions hold NULL and others do not; structs
    compare field by field. One aggregation, no per-field distinct counts.
    """
    versions = profiles.distinct()
    stats = []
    for c in PROFILE_FIELDS:
        stats += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    grouped = versions.groupBy("customerId").agg(F.count(F.lit(1)).alias("versions"), *stats)
    flags = []
    for c in sorted(PROFILE_FIELDS):
        some_null = (F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))
        differs = some_null | ~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))
        flags.append(F.when(differs, F.lit(c)))
    return grouped.where(F.col("versions") >= F.lit(2)).select(
        "customerId", "versions", F.array_compact(F.array(*flags)).alias("changed")
    )


def duplicate_emails(profiles: DataFrame) -> DataFrame:
    """Emails (ignoring case and accents) used by more than one customer id."""
    keyed = profiles.where(F.col("email").isNotNull()).withColumn("_key", email_key("email"))
    return (
        keyed.groupBy("_key")
        .agg(F.min("email").alias("email"), F.count_distinct("customerId").alias("customers"),
             F.count(F.lit(1)).alias("rows"))
        .where(F.col("customers") > F.lit(1))
        .select("email", "customers", "rows")
    )


def reconcile_emails(crm: DataFrame, profiles: DataFrame) -> DataFrame:
    """Email groups (trimmed, ignoring case and accents) with ids on each side and where they exist."""
    left = crm.where(F.col("email").isNotNull()).select(
        F.trim("email").alias("_email"), F.col("id").alias("_crm"), F.lit(None).cast("string").alias("_prof")
    )
    right = profiles.where(F.col("email").isNotNull()).select(
        F.trim("email").alias("_email"), F.lit(None).cast("bigint").alias("_crm"), F.col("customerId").alias("_prof")
    )
    both = left.unionByName(right).withColumn("_key", email_key("_email"))
    side = (
        F.when((F.col("crm_ids") > 0) & (F.col("profile_ids") > 0), F.lit("both"))
        .when(F.col("crm_ids") > 0, F.lit("crm_only"))
        .otherwise(F.lit("profiles_only"))
    )
    return (
        both.groupBy("_key")
        .agg(F.min("_email").alias("email"), F.count_distinct("_crm").alias("crm_ids"),
             F.count_distinct("_prof").alias("profile_ids"))
        .select("email", "crm_ids", "profile_ids", side.alias("side"))
    )


def identity_clusters(profiles: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by shared emails.

    Every id is linked with the smallest id that has the same email key, so an
    email used by very many ids gives one link each and no pairs. Ids that share
    no email are clusters of one.
    """
    ids = profiles.select("customerId").where(F.col("customerId").isNotNull()).distinct()
    links = (
        profiles.where(F.col("customerId").isNotNull() & F.col("email").isNotNull())
        .select("customerId", email_key("email").alias("_key"))
        .distinct()
    )
    first = links.groupBy("_key").agg(F.min("customerId").alias("_first"))
    labels = connected_components(links.join(first, "_key"), "customerId", "_first").select(
        F.col("node").alias("customerId"), F.col("component").alias("label")
    )
    everyone = ids.join(labels, "customerId", "left").select(
        "customerId", F.coalesce("label", F.col("customerId")).alias("label")
    )
    sizes = everyone.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return everyone.join(sizes, "label").select("customerId", F.col("label").alias("cluster_id"), "size")


def crm_as_customer_dimension(crm: DataFrame) -> DataFrame:
    """Relational customers in the customer-dimension shape of the flagship join."""
    return crm.select(
        F.col("id").cast("string").alias("customerId"),
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        "email",
        F.col("created").alias("joined"),
    )


def customer_360(profiles: DataFrame, crm: DataFrame, events: DataFrame) -> DataFrame:
    """One row a person, across profile ids and relational customer ids.

    Ids are one person if any of their emails are equal ignoring case, accents and outer spaces, and such links
    chain; null and blank emails link nothing. Events and ratings repeated under one or several ids of
    a person count once.
    """
    rows = profiles.where("customerId is not null").select(
        F.concat(F.lit("p"), "customerId").alias("_id"), "customerId", F.lit(None).cast("long").alias("crm_id"), "email", "created",
        F.col("membership").isNotNull().alias("_member"),
    ).unionByName(crm.select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("_id"), F.lit(None).cast("string").alias("customerId"),
        F.col("id").alias("crm_id"), "email", "created", F.lit(False).alias("_member")))
    ids = rows.groupBy("_id").agg(F.first("customerId").alias("customerId"), F.first("crm_id").alias("crm_id"),
                                  F.min("created").alias("_joined"), F.bool_or("_member").alias("_member"))
    keyed = rows.where(F.trim("email") != "").select("_id", email_key("email", trim=True).alias("_key")).distinct()
    first = keyed.groupBy("_key").agg(F.min("_id").alias("_other"))
    groups = connected_components(keyed.join(first, "_key"), "_id", "_other").select(F.col("node").alias("_id"), "component")
    placed = ids.join(groups, "_id", "left").withColumn("_person", F.coalesce("component", "_id"))
    people = placed.groupBy("_person").agg(
        F.min("customerId").alias("customerId"), F.min("crm_id").alias("crm_id"), F.count("customerId").alias("profile_ids"),
        F.count("crm_id").alias("crm_ids"), F.min("_joined").alias("joined"), F.bool_or("_member").alias("member"))
    rating = F.when(F.col("eventType") == CUSTOMER_RATING_TAG, F.col("rating")).alias("_rating")
    distinct = events.groupBy("customerId", "eventId", rating).agg(F.max("created").alias("_last"))
    owners = placed.where("customerId is not null").select("customerId", "_person")
    acts = distinct.join(owners, "customerId").groupBy("_person", "eventId", "_rating").agg(F.max("_last").alias("_last"))
    active = acts.groupBy("_person", "eventId").agg(
        F.max("_last").alias("_last"), F.count("_rating").alias("_n"), F.sum("_rating").alias("_sum")).groupBy("_person").agg(
        F.count(F.lit(1)).alias("events"), F.max("_last").alias("last_event"), F.sum("_n").alias("ratings"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_rating"))
    none = F.lit(0).cast("long")
    return people.join(active, "_person", "left").select(
        "customerId", "crm_id", "profile_ids", "crm_ids", "joined", "member", F.coalesce("events", none).alias("events"),
        "last_event", F.coalesce("ratings", none).alias("ratings"), "avg_rating")


def with_newest_records(profiles: DataFrame, records: DataFrame, order: str) -> DataFrame:
    """Profiles after a delivery: each customer's last record by ``order`` replaces all rows of that customer as a whole.

    Customers without a record keep their rows, repeated ones included.
    """
    newest = records.groupBy("customerId").agg(F.max_by(F.struct(*profiles.columns), order).alias("_new"))
    return profiles.join(newest, "customerId", "left_anti").select(*profiles.columns).unionByName(newest.select("_new.*"))
