"""Record shaping: declared record schemas, conforming frames to them, and small helpers.

Customer, Membership, Preferences, Item, Store and Rating are the warehouse's
record types. Conforming renames, casts and orders columns in one
``select``; absent optional fields become typed NULLs and absent required
fields fail before any job runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.functions.emails import email_key

MEMBERSHIP = T.StructType([
    T.StructField("customerId", T.StringType(), False),
    T.StructField("membershipId", T.StringType(), False),
    T.StructField("points", T.LongType(), False),
    T.StructField("since", T.TimestampType(), False),
])
PREFERENCES = T.StructType([
    T.StructField("customerId", T.StringType(), False),
    T.StructField("preferencesId", T.StringType(), False),
])
CUSTOMER = T.StructType([
    T.StructField("active", T.BooleanType(), False),
    T.StructField("created", T.TimestampType(), False),
    T.StructField("customerId", T.StringType(), False),
    T.StructField("firstName", T.StringType(), False),
    T.StructField("lastName", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("nickname", T.StringType(), False),
    T.StructField("membership", MEMBERSHIP, True),
    T.StructField("preferences", PREFERENCES, True),
])
ITEM = T.StructType([
    T.StructField("itemId", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
])
STORE = T.StructType([
    T.StructField("storeId", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("address", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("zipCode", T.StringType(), False),
])
RATING = T.StructType([
    T.StructField("created", T.TimestampType(), False),
    T.StructField("customerId", T.StringType(), False),
    T.StructField("score", T.IntegerType(), False),
    T.StructField("item", T.StringType(), True),
    T.StructField("store", T.StringType(), True),
])


def project_dimension(df: DataFrame, columns: Sequence[str] = ("customerId", "firstName", "lastName", "email"),
                      renames: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` and add each ``renames`` source under its new name (created → joined)."""
    renames = {"created": "joined"} if renames is None else renames
    return df.select(*columns, *[F.col(src).alias(dst) for src, dst in renames.items()])


def conform_records(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename, cast and order ``df`` into ``schema``; add absent optional columns as NULL.

    An absent non-nullable column raises ``ValueError`` before anything runs.
    """
    renamed = df.withColumnsRenamed(dict(renames or {}))
    missing = [f.name for f in schema.fields if f.name not in renamed.columns and not f.nullable]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        source = F.col(f.name) if f.name in renamed.columns else F.lit(None)
        cols.append(source.cast(f.dataType).alias(f.name))
    return renamed.select(*cols)


def _nested_or_null(df: DataFrame, name: str, schema: T.StructType) -> Column:
    """A struct of ``schema`` from the struct column ``name``, or NULL when all its fields are NULL."""
    if name not in df.columns:
        return F.lit(None).cast(schema)
    src = df.schema[name].dataType
    present = [f.name for f in schema.fields if isinstance(src, T.StructType) and f.name in src.fieldNames()]
    fields = [
        (F.col(f"{name}.{f.name}") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    anything = F.lit(False)
    for f in present:
        anything = anything | F.col(f"{name}.{f}").isNotNull()
    return F.when(anything, F.struct(*fields))


def conform_customers(df: DataFrame) -> DataFrame:
    """Shape rows into the nested Customer record; empty memberships and preferences become NULL structs."""
    flat = [f for f in CUSTOMER.fields if f.name not in ("membership", "preferences")]
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in flat]
    return df.select(
        *cols,
        _nested_or_null(df, "membership", MEMBERSHIP).alias("membership"),
        _nested_or_null(df, "preferences", PREFERENCES).alias("preferences"),
    )


def parse_timestamps(df: DataFrame, columns: Sequence[str], iso_pattern: str | None = None) -> DataFrame:
    """Turn ISO-8601 text (with offset) into timestamps; bad text becomes NULL.

    A dotted name such as ``membership.since`` converts a field inside a
    struct; a NULL struct stays NULL.
    """
    from brewlake.sources.json_feed import ISO_INSTANT

    pattern = iso_pattern or ISO_INSTANT

    def convert(c: Column) -> Column:
        return F.when(c.rlike(pattern), c.try_cast("timestamp"))

    out = df
    for name in columns:
        if "." in name:
            parent, child = name.split(".", 1)
            out = out.withColumn(parent, F.col(parent).withField(child, convert(F.col(name))))
        else:
            out = out.withColumn(name, convert(F.col(name)))
    return out


def check_unique(df: DataFrame, keys: Sequence[str], collation: str | None = None) -> DataFrame:
    """Keys held by more than one row, with their counts.

    With ``collation`` (for example ``UNICODE_CI_AI``) string keys compare
    under it, and the reported spelling is the smallest original one.
    """
    if collation is None:
        return df.groupBy(*keys).count().where(F.col("count") > F.lit(1))
    keyed = df.select(*[F.collate(F.col(k), collation).alias(f"_k_{k}") for k in keys], *[F.col(k) for k in keys])
    return (
        keyed.groupBy(*[f"_k_{k}" for k in keys])
        .agg(*[F.min(k).alias(k) for k in keys], F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > F.lit(1))
        .select(*keys, "count")
    )


def unique_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Emails held by more than one row, ignoring case and accents."""
    keyed = df.where(F.col(column).isNotNull()).withColumn("_k", email_key(column))
    return keyed.groupBy("_k").agg(F.min(column).alias(column), F.count(F.lit(1)).alias("count")).where(
        F.col("count") > F.lit(1)
    ).select(column, "count")


def chain_transforms(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``DataFrame -> DataFrame`` steps in order; the result is one lazy plan."""
    for step in steps:
        df = df.transform(step)
    return df
