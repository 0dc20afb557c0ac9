"""Batch jobs that publish warehouse tables: bronze to silver, backfills, merges, snapshots.

Each job takes table names and DataFrames, validates its settings before it
reads anything, and writes through the catalog. New rows are published in one
step once they are complete, so a failed run leaves the old table readable and
can be repeated.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.catalog import external_table, qualified_name, quote_ident, scratch_database
from brewlake.functions.skew import frequent_keys
from brewlake.operators import enrich as E
from brewlake.operators import gold as G
from brewlake.operators.events import CUSTOMER_RATING_TAG, filter_event_type
from brewlake.operators.keyfilters import key_filters, may_hold
from brewlake.operators.quality import event_quarantine_reasons
from brewlake.plans.silver import bronze, profiles
from brewlake.session import checkpoint_root
from brewlake.sinks import (
    KEEP,
    RUN,
    current_partitions,
    normalize_mode,
    partition_facts,
    publish_partitions,
    save_split,
    save_table,
    stored_rows,
)
from brewlake.sources.tables import read_table, require_table, scan_table

log = logging.getLogger("brewlake.jobs")


def _settings_error(source: str, destination: str, why: str) -> RuntimeError:
    return RuntimeError(f"Invalid settings source={source!r} destination={destination!r}: {why}")


def bronze_to_silver(spark: SparkSession, source: str, customers: str, destination: str,
                     mode: str = "errorifexists", hot_key_share: float | None = None) -> str:
    """Read the bronze table by name, run the flagship extraction and save the silver table.

    Settings are checked before any read: both names non-empty, naming
    different tables once qualified and case-folded, the source present and
    the mode known. A missing customers table fails with
    ``Missing Table: <name>``. With mode overwrite the new rows are written
    beside the old table and swapped in only when complete, so a failed run
    leaves the destination as it was.

    With ``hot_key_share``, customer ids holding at least that share of the
    tagged events (judged on a sample; at most 1/share of them) are salted
    across tasks in the join, whatever join strategy the planner picks.
    """
    if not source or not source.strip() or not destination or not destination.strip():
        raise _settings_error(source, destination, "names must not be empty")
    if qualified_name(spark, source) == qualified_name(spark, destination):
        raise _settings_error(source, destination, "source and destination are the same table")
    try:
        m = normalize_mode(mode)
    except ValueError as err:
        raise _settings_error(source, destination, str(err)) from err
    if not spark.catalog.tableExists(source):
        raise _settings_error(source, destination, "source table does not exist")
    dimension = require_table(spark, customers)
    log.info("bronze_to_silver start: %s -> %s (mode %s)", source, destination, m)
    events = scan_table(spark, source)
    hot = None
    if hot_key_share:
        hot = frequent_keys(filter_event_type(events, CUSTOMER_RATING_TAG), "customerId", hot_key_share)
        log.info("bronze_to_silver: %d hot customer ids salted", len(hot))
    silver = E.extract_customer_ratings(events, dimension, hot_keys=hot)
    save_table(silver, destination, m)
    log.info("bronze_to_silver end: %s written", destination)
    return destination


def catalog_raw_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...], purpose: str) -> str:
    """A fresh database holding the raw Parquet files of ``data_dir`` as external tables."""
    db = scratch_database(spark, purpose)
    for name in names:
        external_table(spark, f"{db}.{name}", f"{data_dir.rstrip('/')}/{name}.parquet")
    return db


def bronze_to_silver_ratings(spark: SparkSession, data_dir: str, mode: str = "errorifexists") -> DataFrame:
    """The silver table written by one bronze-to-silver run into an absent destination."""
    db = catalog_raw_tables(spark, data_dir, ("bronze_events", "customer_profiles"), "silver")
    dest = bronze_to_silver(spark, f"{db}.bronze_events", f"{db}.customer_profiles", f"{db}.silver_ratings", mode)
    return spark.table(dest)


# Backfill of the day-partitioned silver table.

def silver_days(events: DataFrame, profiles: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Flagship rows whose event day lies in [first_day, last_day], with their ``day``.

    The range is a plain comparison on ``created`` so it reaches the scan.
    """
    start = dt.datetime.combine(first_day, dt.time())
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    window = events.where((F.col("created") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("created") < F.lit(end).cast("timestamp_ntz")))
    return E.extract_customer_ratings(window, profiles).withColumn("day", F.to_date("created"))


def backfill_days(spark: SparkSession, events: DataFrame, profiles: DataFrame, table: str,
                  first_day: dt.date, last_day: dt.date) -> None:
    """Recompute silver for the day range and replace exactly those day partitions, all at once.

    Other days are never touched, days of the range without rows become
    empty, and re-running a range gives the same table.
    """
    span = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    publish_partitions(silver_days(events, profiles, first_day, last_day), table, "day", span)


def backfill_silver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned silver table after backfilling the whole event span."""
    events, dims = bronze(spark, data_dir), profiles(spark, data_dir)
    span = filter_event_type(events, CUSTOMER_RATING_TAG).agg(F.min("created"), F.max("created")).first()
    table = f"{scratch_database(spark, 'backfill')}.silver_by_day"
    first, last = (t.date() if t else dt.date(1970, 1, 1) for t in span)
    backfill_days(spark, events, dims, table, first, last)
    return spark.table(table)


# Incremental merge of bronze increments into silver.

MERGE_COLUMNS = ("eventId", "customerId", "firstName", "lastName", "email", "joined", "created", "eventType",
                 "label", "rating", "ratingType", "storeId", "itemId", "ingestedAt")


def latest_copies(events: DataFrame) -> DataFrame:
    """Per event id, the tagged copy with the largest ``ingestedAt`` (pre-aggregated per task)."""
    tagged = filter_event_type(events, CUSTOMER_RATING_TAG)
    others = [c for c in tagged.columns if c != "eventId"]
    best = tagged.groupBy("eventId").agg(F.max_by(F.struct(*others), F.col("ingestedAt")).alias("_r"))
    return best.select("eventId", *[F.col(f"_r.{c}").alias(c) for c in others])


def read_mark(spark: SparkSession, marks_table: str):
    """The last recorded high-water mark, or None before the first run."""
    if not spark.catalog.tableExists(marks_table):
        return None
    return spark.table(marks_table).agg(F.max("mark")).first()[0]


def record_mark(spark: SparkSession, marks_table: str, mark) -> None:
    row = spark.createDataFrame([(mark, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                "mark timestamp_ntz, recorded timestamp_ntz")
    save_table(row, marks_table, "append")


def merge_increment(spark: SparkSession, silver_table: str, increment: DataFrame, profiles: DataFrame,
                    keep: dt.timedelta = KEEP) -> None:
    """Merge one bronze increment: its event ids replace earlier rows, new ids are added.

    Every day of silver has a Bloom filter of its event ids, so event ids are read only from days that may hold
    one of the increment. Only the days that do hold one (or receive new rows) are
    written, once, and published together. A re-run of the same increment gives the same table.
    """
    copies = latest_copies(increment).checkpoint()
    rows = E.enrich(copies, E.customer_dimension(profiles)).withColumn("day", F.to_date("created"))
    rows = rows.select(*MERGE_COLUMNS, "day")
    filters = lambda added: key_filters(added, "eventId", ["day", RUN])
    if not spark.catalog.tableExists(silver_table):
        publish_partitions(rows, silver_table, "day", keep=keep, describe=filters)
        return
    current = spark.table(silver_table)
    touched = copies.select("eventId")
    likely = days_to_search(spark, silver_table, touched)
    # The days to rewrite: where touched ids live now, and where the new rows
    # go. At most one entry per calendar day, so the list is small.
    days = current.where(_on_days(likely)).join(touched, "eventId", "left_semi").select("day")
    touched_days = [r.day for r in days.unionByName(rows.select("day")).distinct().collect()]
    kept = current.where(_on_days(touched_days)).join(touched, "eventId", "left_anti")
    publish_partitions(kept.unionByName(rows), silver_table, "day", touched_days, keep=keep, describe=filters)


def days_to_search(spark: SparkSession, silver_table: str, ids: DataFrame) -> list:
    """Days of a merged silver table that may hold one of the event ids, by the filters of its current partitions.

    A day without a filter, as one written by a backfill, is always searched.
    """
    live = set(current_partitions(spark, silver_table, "day"))
    if not spark.catalog.tableExists(partition_facts(silver_table)):
        return [day for day, _ in live]
    stored = spark.table(partition_facts(silver_table))
    known = {tuple(r) for r in stored.select("day", RUN).distinct().collect()}
    runs = sorted({run for _, run in live & known})
    likely = {tuple(r) for r in may_hold(stored.where(F.col(RUN).isin(runs)), ids, "eventId", ["day", RUN]).collect()}
    return [part[0] for part in live if part in likely or part not in known]


def _on_days(days: list):
    """Whether a row's day is listed; the list may hold None for rows without one."""
    dated = F.col("day").isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(None in days))


def merge_increments(spark: SparkSession, events: DataFrame, profiles: DataFrame, silver_table: str,
                     marks_table: str, boundaries: list) -> None:
    """Merge bronze in ``ingestedAt`` increments ending at each boundary, resuming after the stored mark."""
    mark = read_mark(spark, marks_table)
    for upper in boundaries:
        if mark is not None and upper <= mark:
            continue
        window = events.where(F.col("ingestedAt") <= F.lit(upper).cast("timestamp_ntz"))
        if mark is not None:
            window = window.where(F.col("ingestedAt") > F.lit(mark).cast("timestamp_ntz"))
        merge_increment(spark, silver_table, window, profiles)
        record_mark(spark, marks_table, upper)
        mark = upper


def silver_incremental_merge(spark: SparkSession, data_dir: str, increments: int = 4) -> DataFrame:
    """Silver after merging bronze in equal-time ``ingestedAt`` increments."""
    checkpoint_root(spark)
    events, dims = bronze(spark, data_dir), profiles(spark, data_dir)
    lo, hi = events.agg(F.min("ingestedAt"), F.max("ingestedAt")).first()
    db = scratch_database(spark, "merge")
    if lo is None:
        return spark.createDataFrame([], E.extract_customer_ratings(events, dims).select(*MERGE_COLUMNS).schema)
    step = (hi - lo) / increments
    bounds = [lo + step * (i + 1) for i in range(increments - 1)] + [hi]
    merge_increments(spark, events, dims, f"{db}.silver", f"{db}.silver_marks", bounds)
    return spark.table(f"{db}.silver").select(*MERGE_COLUMNS)


# Upserts by key: the customer dimension and the relational snapshot.

KEY_BUCKET = "key_bucket"


def key_bucket(key: str, buckets: int):
    """A stable hash bucket of the key, used as the partition column of upserted tables."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


# Rows a bucket holds when its table is created, and the table property that keeps the number of buckets.
BUCKET_ROWS = 1_000_000
BUCKETS_PROPERTY = "key_buckets"


def upsert(spark: SparkSession, table: str, changes: DataFrame, key: str, buckets: int | None = None,
           pick: Callable[[DataFrame], DataFrame] | None = None, keep: dt.timedelta = KEEP) -> None:
    """Replace rows of ``table`` whose key appears in ``changes`` and add the new keys.

    The table is partitioned by a hash bucket of the key, so only the buckets
    holding changed keys are written, and all are published at once; a re-run
    gives the same table. The number of buckets is set from the first rows, or by
    ``buckets``, and kept with the table; asking for another number later is an error.

    ``pick`` chooses one row a key from stored and changed rows together, so that
    the result doesn't depend on the order of deliveries. Without it a change wins.
    Replaced rows stay stored for ``keep``.
    """
    store = quote_ident(stored_rows(table))
    if not spark.catalog.tableExists(table):
        buckets = buckets or 1 + changes.count() // BUCKET_ROWS
        publish_partitions(changes.withColumn(KEY_BUCKET, key_bucket(key, buckets)), table, KEY_BUCKET, keep=keep,
                           properties={BUCKETS_PROPERTY: str(buckets)})
        return
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {store}").collect()}
    stored = int(properties[BUCKETS_PROPERTY])
    if buckets not in (None, stored):
        raise ValueError(f"{table} has {stored} key buckets, not {buckets}")
    staged = changes.withColumn(KEY_BUCKET, key_bucket(key, stored))
    current = spark.table(table)
    touched = current.join(staged.select(KEY_BUCKET).distinct(), KEY_BUCKET, "left_semi")
    if pick:
        merged = pick(touched.unionByName(staged))
    else:
        merged = touched.join(staged.select(key), key, "left_anti").unionByName(staged)
    publish_partitions(merged, table, KEY_BUCKET, keep=keep)


def latest_profiles(batch: DataFrame) -> DataFrame:
    """One profile per customer id from a batch of re-sent profiles.

    Profiles carry no arrival time, so a fixed rule picks the winner: the
    latest join time, then the largest row, which makes the choice repeatable.
    """
    others = [c for c in batch.columns if c != "customerId"]
    order = F.struct(F.col("created"), *[F.col(c) for c in others if c != "created"])
    best = batch.where(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.max_by(F.struct(*others), order).alias("_r")
    )
    return best.select("customerId", *[F.col(f"_r.{c}").alias(c) for c in others])


def customer_dimension_upsert(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """The current customer dimension after upserting the profiles in ``batches`` deliveries."""
    checkpoint_root(spark)
    rows = profiles(spark, data_dir)
    table = f"{scratch_database(spark, 'dimension')}.customers"
    part = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(batches))
    for b in range(batches):
        upsert(spark, table, latest_profiles(rows.where(part == F.lit(b))), "customerId", pick=latest_profiles)
    return spark.table(table).drop(KEY_BUCKET)


def change_time():
    return F.coalesce(F.col("updated"), F.col("created"))


def refresh_snapshot(spark: SparkSession, source: DataFrame, table: str, marks_table: str, key: str = "id") -> None:
    """Copy rows changed since the stored mark (all rows on the first run) and upsert them by key.

    Rows with neither time are always copied. The mark advances to the
    largest change time seen and is stored only after the upsert succeeded.
    """
    mark = read_mark(spark, marks_table)
    changed = source
    if mark is not None:
        changed = source.where((change_time() > F.lit(mark).cast("timestamp_ntz")) | change_time().isNull())
    changed = changed.checkpoint()
    top = changed.agg(F.max(change_time())).first()[0]
    upsert(spark, table, changed, key)
    new_mark = max(m for m in (mark, top) if m is not None) if (mark or top) else None
    if new_mark is not None:
        record_mark(spark, marks_table, new_mark)


def incremental_crm_snapshot(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """The warehouse copy of the relational customers after a full and then incremental runs."""
    checkpoint_root(spark)
    db = scratch_database(spark, "crm")
    source = read_table(spark, data_dir, "crm_customers")
    for _ in range(runs):
        refresh_snapshot(spark, source, f"{db}.crm_customers", f"{db}.crm_marks")
    return spark.table(f"{db}.crm_customers").drop(KEY_BUCKET)


# Quarantine of malformed events.

QUARANTINE_COLUMNS = ("eventId", "ingestedAt", "created", "eventType", "reasons")


def quarantine_events(spark: SparkSession, events: DataFrame, validated: str, quarantined: str) -> None:
    """Write clean events to ``validated`` and events with reasons to ``quarantined``; both must be absent."""
    checked = event_quarantine_reasons(events).withColumn("clean", F.size("reasons") == 0)
    save_split(checked, "clean", validated, events.columns, quarantined, [*events.columns, "reasons"])


def bronze_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze event with the schema rules it breaks; clean and quarantined rows are stored apart."""
    db = scratch_database(spark, "quarantine")
    quarantine_events(spark, bronze(spark, data_dir), f"{db}.events_validated", f"{db}.events_quarantine")
    clean = spark.table(f"{db}.events_validated").withColumn("reasons", F.array().cast("array<string>"))
    return clean.select(*QUARANTINE_COLUMNS).unionByName(
        spark.table(f"{db}.events_quarantine").select(*QUARANTINE_COLUMNS)
    )


BRONZE_TO_SILVER_RATINGS_SQL = """
SELECT p.customerId, p.firstName, p.lastName, p.email, p.created AS joined,
       e.eventId, e.created, e.eventType, e.label, e.rating, e.ratingType,
       e.storeId, e.itemId, e.ingestedAt
FROM customer_profiles p
JOIN bronze_events e ON p.customerId = e.customerId
WHERE e.eventType = 'CustomerRatingEventType'
"""

BACKFILL_SILVER_DAYS_SQL = """
SELECT p.customerId, p.firstName, p.lastName, p.email, p.created AS joined,
       e.eventId, e.created, e.eventType, e.label, e.rating, e.ratingType,
       e.storeId, e.itemId, e.ingestedAt, CAST(e.created AS DATE) AS day
FROM customer_profiles p
JOIN bronze_events e ON p.customerId = e.customerId
WHERE e.eventType = 'CustomerRatingEventType'
"""

INCREMENTAL_CRM_SNAPSHOT_SQL = """
SELECT id, created, updated, first_name, last_name, email FROM crm_customers
"""

BRONZE_EVENT_QUARANTINE_SQL = """
SELECT eventId, ingestedAt, created, eventType, list_filter([
  CASE WHEN eventType IS NULL OR eventType NOT IN ('CustomerRatingEventType', 'RatingEvent', 'CustomerEvent', 'BasicEvent')
       THEN 'tag_unknown' END,
  CASE WHEN eventType IN ('CustomerEvent', 'CustomerRatingEventType') AND customerId IS NULL THEN 'customer_missing' END,
  CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType') AND (rating IS NULL OR ratingType IS NULL)
       THEN 'rating_missing' END,
  CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType') AND rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
  CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType')
            AND (ratingType IS NULL OR ratingType NOT IN ('rating.store', 'rating.item')) THEN 'rating_type_unknown' END,
  CASE WHEN eventType IN ('RatingEvent', 'CustomerRatingEventType')
            AND ((ratingType = 'rating.store' AND storeId IS NULL) OR (ratingType = 'rating.item' AND itemId IS NULL))
       THEN 'target_missing' END], lambda x: x IS NOT NULL) AS reasons
FROM bronze_events
"""


# Silver to gold.

def gold_tables(silver: DataFrame, stores: DataFrame) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The gold tables derived from silver ratings, with their partition columns."""
    return {
        "store_rating_summary": (G.summarize_ratings(silver, "storeId"), None),
        "item_rating_summary": (G.summarize_ratings(silver, "itemId"), None),
        "customer_rating_summary": (G.customer_rating_summary(silver), None),
        "daily_store_ratings": (G.daily_store_ratings(silver), ["day"]),
        "weekly_store_rating_trend": (G.weekly_store_rating_trend(silver), None),
        "store_rating_histogram": (G.store_rating_histogram(silver), None),
        "state_city_rating_rollup": (G.state_city_rollup(silver, stores), None),
        "join_cohort_activity": (G.join_cohort_activity(silver), None),
    }


def silver_to_gold(spark: SparkSession, silver_table: str, stores_table: str, database: str,
                   mode: str = "overwrite", concurrent_jobs: int = 4) -> list[str]:
    """Publish every gold table of ``database`` from the stored silver table.

    Silver is read from its table, so each gold aggregate is a scan of the
    columns it needs plus one hash aggregation; nothing is recomputed from
    bronze. The tables are independent, so up to ``concurrent_jobs`` of them
    are written at once and small jobs share the cluster instead of queueing.
    Returns the qualified names written.
    """
    silver = require_table(spark, silver_table)
    stores = require_table(spark, stores_table)
    log.info("silver_to_gold start: %s -> %s", silver_table, database)
    tables = gold_tables(silver, stores)

    def write(item):
        name, (df, partition_by) = item
        target = f"{database}.{name}"
        save_table(df, target, mode, partition_by)
        return target

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        written = list(pool.map(write, tables.items()))
    log.info("silver_to_gold end: %d tables", len(written))
    return written


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze to silver to gold in one run; one row per gold table with its row count."""
    db = catalog_raw_tables(spark, data_dir, ("bronze_events", "customer_profiles", "stores"), "gold")
    silver = bronze_to_silver(spark, f"{db}.bronze_events", f"{db}.customer_profiles", f"{db}.silver_ratings")
    tables = silver_to_gold(spark, silver, f"{db}.stores", db)
    counts = None
    for t in tables:
        one = spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t.split(".")[-1]).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
