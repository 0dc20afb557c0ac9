"""Event-log operators: tag filters, per-kind shaping, rating records, dedup.

The bronze event log is one wide table holding several event kinds, told
apart by the ``eventType`` tag; fields a kind does not carry are NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tag of the events the silver tier is built from.
CUSTOMER_RATING_TAG = "CustomerRatingEventType"

# Event kinds by tag, with the optional fields each kind carries beyond
# eventId, created, eventType, label and ingestedAt.
EVENT_KIND_FIELDS: dict[str, tuple[str, ...]] = {
    "BasicEvent": (),
    "CustomerEvent": ("customerId",),
    "RatingEvent": ("rating", "ratingType", "storeId", "itemId"),
    "CustomerRatingEventType": ("customerId", "rating", "ratingType", "storeId", "itemId"),
}

# Kinds that carry a rating, and the rating types they may name.
RATING_KINDS = ("RatingEvent", "CustomerRatingEventType")
CUSTOMER_KINDS = ("CustomerEvent", "CustomerRatingEventType")
STORE_RATING = "rating.store"
ITEM_RATING = "rating.item"

# Column layout of the wide event log.
EVENT_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ratingType", T.StringType()),
    T.StructField("storeId", T.StringType()),
    T.StructField("itemId", T.StringType()),
    T.StructField("ingestedAt", T.TimestampNTZType()),
])
OPTIONAL_EVENT_FIELDS = ("customerId", "rating", "ratingType", "storeId", "itemId")


def filter_event_type(df: DataFrame, value: str = CUSTOMER_RATING_TAG,
                      column: str = "eventType") -> DataFrame:
    """Keep rows whose tag equals ``value`` exactly; NULL tags drop.

    A plain equality keeps the predicate pushable into the Parquet scan.
    """
    return df.where(F.col(column) == F.lit(value))


def filter_event_types(df: DataFrame, values: Iterable[str],
                       column: str = "eventType") -> DataFrame:
    """Keep rows whose tag is exactly one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def _kind_carries(field: str) -> Column:
    kinds = [k for k, fields in EVENT_KIND_FIELDS.items() if field in fields]
    return F.col("eventType").isin(kinds)


def conform_event_kinds(df: DataFrame) -> DataFrame:
    """Shape each event into the record of its kind.

    Rows with a tag outside the four kinds are dropped; fields the row's
    kind lacks become NULL of their type. Column order is kept.
    """
    known = filter_event_types(df, EVENT_KIND_FIELDS)
    shaped = {
        name: F.when(_kind_carries(name), F.col(name)).otherwise(F.lit(None).cast(known.schema[name].dataType))
        for name in OPTIONAL_EVENT_FIELDS
        if name in known.columns
    }
    return known.withColumns(shaped).select(*df.columns)


def conform_events(frames_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Build one wide event log from separate per-kind frames.

    Each frame supplies the fields of its kind; a missing ``eventType`` gets
    the kind's default tag, and fields the kind lacks become typed NULLs.
    """
    out = None
    for kind, frame in frames_by_kind.items():
        if kind not in EVENT_KIND_FIELDS:
            raise ValueError(f"unknown event kind: {kind}")
        if "eventType" not in frame.columns:
            frame = frame.withColumn("eventType", F.lit(kind))
        cols = []
        for field in EVENT_SCHEMA.fields:
            carried = field.name not in OPTIONAL_EVENT_FIELDS or field.name in EVENT_KIND_FIELDS[kind]
            if carried and field.name in frame.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        shaped = frame.select(*cols)
        out = shaped if out is None else out.unionByName(shaped)
    if out is None:
        raise ValueError("no event frames given")
    return out


def rating_records(df: DataFrame) -> DataFrame:
    """Flat Rating records (created, customerId, score, item, store) of rating events."""
    return filter_event_types(df, RATING_KINDS).select(
        "created",
        "customerId",
        F.col("rating").alias("score"),
        F.col("itemId").alias("item"),
        F.col("storeId").alias("store"),
    )


def dedupe_first_arrival(df: DataFrame, key: str = "eventId",
                         arrival: str = "ingestedAt") -> DataFrame:
    """Keep one row per ``key``: a copy with the earliest ``arrival``.

    ``min_by`` is an ordinary aggregate, so each task first reduces its own
    copies (map-side) and only one row per key and task is shuffled; no
    sort of the whole table is needed.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(arrival)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def event_counts_by_tag(df: DataFrame) -> DataFrame:
    """Rows per exact tag (NULL included) and how many carry a customer id."""
    return df.groupBy("eventType").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("customerId").alias("customer_rows"),
    )


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the choice is repeatable (a top-n sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def latest_events(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently arrived events, newest first."""
    return preview(df, n, [F.col("ingestedAt").desc(), F.col("eventId").desc(), F.col("created").desc()])


def count_rows(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One-row count of all rows, or of rows matching ``predicate``; 0 when empty."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.agg(F.count_if(predicate).alias("rows"))


def sample_by_tag(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample keeping each row with probability ``fraction``.

    Every stratum (exact tag, NULL included) is sampled at the same rate,
    so the sample is stratified by tag. The same seed and input layout
    give the same sample.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
