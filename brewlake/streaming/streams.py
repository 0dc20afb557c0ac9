"""Streaming jobs over the bronze event log and the JSON feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brewlake.operators import enrich as E
from brewlake.operators.events import CUSTOMER_RATING_TAG, EVENT_SCHEMA, RATING_KINDS, filter_event_type
from brewlake.plans.jobs import KEY_BUCKET, upsert
from brewlake.sinks import replace_partitions
from brewlake.sources import json_feed as J

JSON_LINE_SCHEMA = T.StructType([
    T.StructField("lineId", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_to_silver_stream(spark: SparkSession, landing: str, customers: DataFrame, silver_path: str,
                            checkpoint: str, available_now: bool = True,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Append flagship rows for every arriving bronze event to the silver folder.

    The customer dimension is a static table joined to each micro-batch. The
    file sink records each batch's files in its own log, committed with the
    checkpoint, so a batch redone after a restart replaces rather than repeats
    its output, and readers only see committed files.
    """
    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch)
    silver = E.extract_customer_ratings(events, customers)
    writer = silver.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", silver_path)
    return _start(writer.outputMode("append"), available_now)


def customer_rating_counts_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep running rating counts and means per customer as rating events arrive.

    The aggregation state lives in the checkpoint. Each micro-batch gives the new
    totals of the customers it changed, which replace their rows in ``table``. A batch
    redone after a restart gives the same totals again.
    """
    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch)
    counted = filter_event_type(events, CUSTOMER_RATING_TAG).where(F.col("customerId").isNotNull())
    totals = counted.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("rating").alias("ratings"),
        F.try_divide(F.sum("rating"), F.count("rating")).alias("avg_rating"),
        F.max("created").alias("last_created"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            upsert(batch.sparkSession, table, changed, "customerId")
        finally:
            changed.unpersist()

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, available_now)


def current_rating_counts(spark: SparkSession, table: str) -> DataFrame:
    """The totals per customer that the counts stream keeps, one row each."""
    return spark.table(table).drop(KEY_BUCKET)


def store_rating_windows_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                                lateness_hours: int = 2, available_now: bool = True,
                                files_per_batch: int | None = None) -> StreamingQuery:
    """Keep hourly rating counts per store, of rows arriving at most ``lateness_hours`` after their event.

    Each micro-batch adds its own counts in a folder of its own, so neither files out of order
    nor misdated events close a window too early. ``store_rating_windows`` sums them up.
    """
    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch)
    on_time = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("ingestedAt")) <= F.lit(lateness_hours * 3_600_000_000)
    counted = events.where(F.col("eventType").isin(list(RATING_KINDS)) & F.col("storeId").isNotNull()
                           & F.col("rating").isNotNull() & on_time)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "created").cast("timestamp_ntz").alias("window_start")
        batch.groupBy("storeId", hour).agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")).write.mode(
            "overwrite").parquet(f"{out_path}/batch={batch_id}")

    return _start(counted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), available_now)


def store_rating_windows(spark: SparkSession, out_path: str, arrived_until: dt.datetime | None = None,
                         lateness_hours: int = 2) -> DataFrame:
    """Hourly rating counts and means per store from the windows stream.

    With ``arrived_until``, the arrival time up to which all events are in, only windows
    that can no longer change are returned: those that ended ``lateness_hours`` before it.
    """
    parts = spark.read.parquet(out_path)
    if arrived_until is not None:
        last_start = arrived_until - dt.timedelta(hours=lateness_hours + 1)
        parts = parts.where(F.col("window_start") <= F.lit(last_start).cast("timestamp_ntz"))
    return parts.groupBy("storeId", "window_start").agg(
        F.sum("ratings").alias("ratings"), (F.sum("rating_sum") / F.sum("ratings")).alias("avg_rating"))


OPEN_WINDOWS_SCHEMA = "storeId string, window_start timestamp_ntz, ratings long, rating_sum long"


def final_store_windows_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                               lateness_hours: int = 2, disorder_hours: int = 1, available_now: bool = True,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Emit each hourly window of store ratings once, when it can no longer change: ``storeId, window_start, ratings, avg_rating``.

    Rows count that arrive at most ``lateness_hours`` after their event. The latest arrival of any event is the clock, so a
    quiet source can close its windows by a heartbeat. A window is final once the clock is ``lateness_hours`` past its
    end, and ``disorder_hours`` more for files that land out of order. Rows for a window that is out already are
    summed up in ``{out_path}_late`` instead.

    Between micro-batches only the open windows and the clock are kept, beside the checkpoint's own files, one folder a
    batch. A batch redone after a restart starts from the same windows and replaces its own output.
    """
    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch)
    on_time = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("ingestedAt")) <= F.lit(lateness_hours * 3_600_000_000)
    counts = F.col("eventType").isin(list(RATING_KINDS)) & F.col("storeId").isNotNull() & F.col("rating").isNotNull() & on_time
    # The last start of a window that is final at a given time.
    final_at = lambda clock: clock - dt.timedelta(hours=1 + lateness_hours + disorder_hours)
    until = lambda time: F.col("window_start") <= F.lit(time).cast("timestamp_ntz")
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{checkpoint}/open_windows"
        before = (session.read.schema(OPEN_WINDOWS_SCHEMA).parquet(f"{folder}/{batch_id - 1}") if batch_id
                  else session.createDataFrame([], OPEN_WINDOWS_SCHEMA))
        # The row without a store holds the clock.
        last = before.where("storeId is null").agg(F.max("window_start")).first()[0]
        clock = max((t for t in (last, batch.agg(F.max("ingestedAt")).first()[0]) if t), default=dt.datetime(1970, 1, 1))
        hour = F.date_trunc("hour", "created").cast("timestamp_ntz").alias("window_start")
        fresh = batch.where(counts).groupBy("storeId", hour).agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
        late = until(final_at(last)) if last else F.lit(False)
        sums = before.where("storeId is not null").unionByName(fresh.where(~late)).groupBy("storeId", "window_start").agg(
            F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum")).persist()
        try:
            done = until(final_at(clock))
            mean = (F.col("rating_sum") / F.col("ratings")).alias("avg_rating")
            sums.where(done).select("storeId", "window_start", "ratings", mean).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
            if last:
                fresh.where(late).write.mode("overwrite").parquet(f"{out_path}_late/batch={batch_id}")
            now = session.createDataFrame([(None, clock, 0, 0)], OPEN_WINDOWS_SCHEMA)
            sums.where(~done).unionByName(now).write.mode("overwrite").parquet(f"{folder}/{batch_id}")
        finally:
            sums.unpersist()
        _forget(session, written, f"{folder}/{batch_id}")

    return _start(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), available_now)


def _forget(session: SparkSession, written: list[str], folder: str) -> None:
    """Note a folder that this run wrote, and delete the one that no redone batch can need any more."""
    written.append(folder)
    if len(written) > 2:
        path = session.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
        path.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


OPEN_SERIES_SCHEMA = "customerId string, eventId string, ingestedAt timestamp_ntz, created timestamp_ntz, rating int, judged boolean"
LOW_RATING, SERIES = 2, 3


def judge_series(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts of third low ratings in a row, and what is left of each customer's open series.

    ``ratings`` holds new ratings and, marked ``judged``, the first low ones of series that were open before.
    """
    order = ["ingestedAt", "eventId"]
    by_customer = Window.partitionBy("customerId").orderBy(*order)
    whole = Window.partitionBy("customerId")
    high = (F.col("rating") > LOW_RATING).cast("int")
    lows = ratings.withColumn("_series", F.sum(high).over(by_customer)).withColumn("_last", F.sum(high).over(whole)).where(
        F.col("rating") <= LOW_RATING).withColumn("_n", F.row_number().over(Window.partitionBy("customerId", "_series").orderBy(*order)))
    first = lows.where(F.col("_n") <= SERIES)
    alerts = first.groupBy("customerId", "_series").agg(
        F.max_by("eventId", "_n").alias("eventId"), F.max("ingestedAt").alias("alerted"), F.min("ingestedAt").alias("since"),
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("_lows"), F.bool_and("judged").alias("_old"),
    ).where((F.col("_lows") == SERIES) & ~F.col("_old")).select("customerId", "eventId", "alerted", "since", "avg_rating")
    still_open = first.where(F.col("_series") == F.col("_last")).withColumn("judged", F.lit(True)).select(*ratings.columns)
    return alerts, still_open


def unhappy_customers_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str, disorder_hours: int = 1,
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Alert when a customer has given three low ratings in a row: ``customerId, eventId, alerted, since, avg_rating``.

    Further low ratings raise no alert until a better one has ended the series. Ratings count in order of arrival
    (``ingestedAt``), then of event id. The latest arrival of any event is the clock, which a heartbeat can move on;
    a rating is judged once the clock is more than ``disorder_hours`` past it, so files may land out of order by that much.
    Of a rating delivered again, only the first copy counts, however much later the others come.

    Beside the checkpoint's own files lie the ids of judged ratings, to which every micro-batch adds a folder, and the
    ratings that wait or belong to an open series, one folder a batch. A batch redone after a restart starts from
    the same state and replaces its own output.
    """
    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch)
    written: list[str] = []
    same_rating = ["customerId", "eventId"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, folder, ids = batch.sparkSession, f"{checkpoint}/open_series", f"{checkpoint}/judged_ratings"
        before = (session.read.schema(OPEN_SERIES_SCHEMA).parquet(f"{folder}/{batch_id - 1}") if batch_id
                  else session.createDataFrame([], OPEN_SERIES_SCHEMA))
        # The row without a customer holds the clock.
        last = before.where("customerId is null").agg(F.max("ingestedAt")).first()[0]
        clock = max((t for t in (last, batch.agg(F.max("ingestedAt")).first()[0]) if t), default=dt.datetime(1970, 1, 1))
        fresh = batch.where((F.col("eventType") == CUSTOMER_RATING_TAG) & F.col("customerId").isNotNull() & F.col("rating").isNotNull())
        fresh = fresh.select(*same_rating, "ingestedAt", "created", F.col("rating").cast("int").alias("rating"), F.lit(False).alias("judged"))
        if batch_id:
            known = session.read.schema("customerId string, eventId string, batch int").parquet(ids).where(F.col("batch") < batch_id)
            fresh = fresh.join(known, same_rating, "left_anti")
        copy = F.struct("ingestedAt", "created", "rating")
        waiting = before.where("customerId is not null and not judged").unionByName(fresh).groupBy(*same_rating).agg(
            F.min(copy).alias("_first")).select(*same_rating, "_first.*", F.lit(False).alias("judged")).persist()
        try:
            due = F.col("ingestedAt") < F.lit(clock - dt.timedelta(hours=disorder_hours)).cast("timestamp_ntz")
            alerts, still_open = judge_series(before.where("judged").unionByName(waiting.where(due)))
            alerts.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
            waiting.where(due).select(*same_rating).write.mode("overwrite").parquet(f"{ids}/batch={batch_id}")
            now = session.createDataFrame([(None, None, clock, None, None, None)], OPEN_SERIES_SCHEMA)
            still_open.unionByName(waiting.where(~due)).unionByName(now).write.mode("overwrite").parquet(f"{folder}/{batch_id}")
        finally:
            waiting.unpersist()
        _forget(session, written, f"{folder}/{batch_id}")

    return _start(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), available_now)


LAST_KEPT_SCHEMA = "eventId string, last timestamp_ntz"


def first_copies(events: DataFrame, last_kept: DataFrame, memory_hours: int) -> DataFrame:
    """Per event id, the copies to keep and when the last kept one arrived: ``eventId, kept, last``.

    A copy is kept unless a kept one arrived at most ``memory_hours`` before it. ``last_kept``
    (``eventId, last``) tells of earlier events; its ids come back too.
    """
    copy = F.struct("ingestedAt", *[c for c in events.columns if c != "ingestedAt"])
    arrived = events.groupBy("eventId").agg(F.sort_array(F.collect_set(copy)).alias("_copies"))
    known = last_kept.select(F.col("eventId").alias("_id"), F.col("last").alias("_last"))

    def step(done: Column, copy: Column) -> Column:
        free = done["last"].isNull() | (copy["ingestedAt"] > done["last"] + F.make_dt_interval(hours=F.lit(memory_hours)))
        return F.struct(F.when(free, copy["ingestedAt"]).otherwise(done["last"]).alias("last"),
                        F.when(free, F.array_append(done["kept"], copy)).otherwise(done["kept"]).alias("kept"))

    none = F.filter("_copies", lambda _: F.lit(False))
    judged = F.aggregate("_copies", F.struct(F.col("_last").alias("last"), none.alias("kept")), step)
    return arrived.join(known, F.col("eventId").eqNullSafe(F.col("_id")), "full").withColumn("_judged", judged).select(
        F.coalesce("eventId", "_id").alias("eventId"), F.col("_judged.kept").alias("kept"),
        F.coalesce("_judged.last", "_last").alias("last"))


def dedup_events_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                        memory_hours: int = 24, disorder_hours: int = 24, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Drop events whose id was emitted at most ``memory_hours`` of arrival time before.

    The last kept arrival of each event id lies beside the checkpoint's own files, one folder a
    micro-batch, so a batch redone after a restart starts from the same memory and replaces its own
    output. An id is forgotten ``memory_hours`` and ``disorder_hours`` before the earliest arrival of
    a batch. No event is dropped for being out of order, and a misdated one makes no other forgotten.
    """
    events = read_landing(spark, landing, EVENT_SCHEMA, files_per_batch)
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{checkpoint}/last_kept"
        before = (session.read.schema(LAST_KEPT_SCHEMA).parquet(f"{folder}/{batch_id - 1}") if batch_id
                  else session.createDataFrame([], LAST_KEPT_SCHEMA))
        judged = first_copies(batch, before, memory_hours).persist()
        try:
            judged.select(F.explode("kept").alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in batch.columns]).write.mode(
                "overwrite").parquet(f"{out_path}/batch={batch_id}")
            earliest = batch.agg(F.min("ingestedAt")).first()[0]
            recent = F.lit(True)
            if earliest is not None:
                horizon = earliest - dt.timedelta(hours=memory_hours + disorder_hours)
                recent = F.col("last") >= F.lit(horizon).cast("timestamp_ntz")
            judged.where(recent).select("eventId", "last").write.mode("overwrite").parquet(f"{folder}/{batch_id}")
        finally:
            judged.unpersist()
        _forget(session, written, f"{folder}/{batch_id}")

    return _start(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch), available_now)


def json_ingest_stream(spark: SparkSession, landing: str, database: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Parse arriving JSON feed lines into customer, rating and quarantine tables.

    Every micro-batch writes one partition per table, keyed by the batch id,
    and replaces that partition if the batch is redone after a restart, so
    each line lands exactly once.
    """
    lines = read_landing(spark, landing, JSON_LINE_SCHEMA, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            outputs = {
                "customers": J.customer_records(J.feed_lines(batch, J.CUSTOMER_FEED)),
                "ratings": J.rating_records(J.feed_lines(batch, J.RATING_FEED)),
                "quarantine": J.quarantine(batch),
            }
            for name, rows in outputs.items():
                table = f"{database}.{name}"
                rows = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
                if batch.sparkSession.catalog.tableExists(table):
                    replace_partitions(rows, table, ["batch"])
                else:
                    rows.write.partitionBy("batch").saveAsTable(table)
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, available_now)


def json_ingest_counts(spark: SparkSession, database: str) -> DataFrame:
    """Lines per feed and outcome (parsed or quarantined) across the ingest tables."""
    parsed = spark.table(f"{database}.customers").select(F.lit(J.CUSTOMER_FEED).alias("feed")).unionByName(
        spark.table(f"{database}.ratings").select(F.lit(J.RATING_FEED).alias("feed"))
    ).withColumn("outcome", F.lit("parsed"))
    bad = spark.table(f"{database}.quarantine").select("feed", F.lit("quarantined").alias("outcome"))
    return parsed.unionByName(bad).groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("lines"))
