"""Customer profile versions and the version current at each rating.

Profiles carry no validity period of their own, so versions are the
distinct rows of a customer ordered by their join time (ties broken by the
whole row, which keeps the order repeatable); a version is current from its
``created`` until the next version's. Ratings are matched to versions with an
equi-join on the customer id plus the validity range, so each rating meets
only its own customer's few versions; a rating older than every version is
matched to the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Distinct profile rows per customer with version number and validity range."""
    rows = profiles.where(F.col("customerId").isNotNull()).distinct()
    others = [c for c in rows.columns if c not in ("customerId", "created")]
    order = [F.col("created").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy("customerId").orderBy(*order)
    return rows.select(
        "*",
        F.row_number().over(w).alias("version"),
        F.count(F.lit(1)).over(Window.partitionBy("customerId")).alias("versions"),
        F.col("created").alias("valid_from"),
        F.lead("created").over(w).alias("valid_to"),
    )


def ratings_with_profile_version(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each rating with the customer profile version current when it was made."""
    v = profile_versions(profiles).select(
        F.col("customerId").alias("_cid"), "version", "versions", "valid_from", "valid_to",
        "firstName", "lastName", "email", "active", F.col("membership").isNotNull().alias("isMember"),
    )
    r = ratings.select("eventId", "created", "customerId", "rating", "ratingType", "storeId", "itemId")
    current = (
        (F.col("customerId") == F.col("_cid"))
        & ((F.col("created") >= F.col("valid_from")) | (F.col("version") == 1))
        & (F.col("valid_to").isNull() | (F.col("created") < F.col("valid_to")))
    )
    return r.join(v, current, "inner").drop("_cid")
