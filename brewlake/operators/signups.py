"""Constrained loading of signup batches into the relational customer table.

Rules: first name, last name and email present; names at most 100
characters, emails at most 255; an email may not equal, ignoring case and
accents, another email of the same batch or of the table so far. Batches are
taken in ascending id and a batch breaking any rule is rejected whole, so
whether a batch is accepted can depend on earlier accepted batches.

Valid batches that share no email key with another valid batch are
accepted at once. The rest depend on each other, and that dependency is
resolved in rounds over their (batch, email key) pairs rather than batch by
batch. In each round, among batches not yet rejected, every
email key names the earliest batch holding it. A batch that is the earliest
holder of all its keys is accepted (no earlier live batch shares an email);
a batch sharing a key with an earlier accepted batch is rejected. The
earliest undecided batch is always decided, and in practice almost all
batches are decided in the first round. Every round is a pair of joins and
aggregations, and the batch states are checkpointed between rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.emails import email_key
from brewlake.operators.ids import assign_ids
from brewlake.operators.quality import EMAIL_LIMIT, NAME_LIMIT, broken_rules

UNDECIDED, ACCEPTED, REJECTED = 0, 1, -1

CRM_COLUMNS = ("id", "created", "updated", "first_name", "last_name", "email")


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add the columns the sender omitted. A column that was sent stays as it is, NULLs included."""
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})


def apply_signup_defaults(signups: DataFrame, load_time: Column) -> DataFrame:
    """created = the row's value or the load time; updated = the load time."""
    return signups.select(
        "batchId", "lineNo", "first_name", "last_name", "email",
        F.coalesce(F.col("created"), load_time).alias("created"),
        load_time.alias("updated"),
    )


def _row_rules() -> list[tuple[str, Column]]:
    return [
        ("name_null", F.col("first_name").isNull() | F.col("last_name").isNull()),
        ("email_null", F.col("email").isNull()),
        ("name_too_long", (F.char_length("first_name") > NAME_LIMIT) | (F.char_length("last_name") > NAME_LIMIT)),
        ("email_too_long", F.char_length("email") > EMAIL_LIMIT),
    ]


def _batch_facts(stored: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per batch: row count and rules broken without looking at other batches; and
    the distinct (batchId, key) pairs."""
    keyed = signups.withColumn("_key", email_key("email")).withColumn("_rules", broken_rules(_row_rules()))
    stored_keys = stored.where(F.col("email").isNotNull()).select(email_key("email").alias("_key")).distinct()
    in_batch = keyed.where(F.col("_key").isNotNull()).groupBy("batchId", "_key").agg(F.count(F.lit(1)).alias("_n"))
    pair_flags = in_batch.join(stored_keys.withColumn("_stored", F.lit(True)), "_key", "left").select(
        "batchId", "_key", (F.col("_n") > 1).alias("_dup_in_batch"), F.coalesce("_stored", F.lit(False)).alias("_stored")
    )
    per_batch_keys = pair_flags.groupBy("batchId").agg(
        F.bool_or(F.col("_dup_in_batch") | F.col("_stored")).alias("_dup_local")
    )
    per_batch = keyed.groupBy("batchId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_distinct(F.flatten(F.collect_set("_rules"))).alias("_local_rules"),
    ).join(per_batch_keys, "batchId", "left")
    return per_batch, pair_flags


def batch_verdicts(stored: DataFrame, signups: DataFrame) -> DataFrame:
    """Per batch: rows, accepted, and the sorted rules broken (ids are added by the caller)."""
    per_batch, pairs = _batch_facts(stored, signups)
    locally_bad = (F.size("_local_rules") > 0) | F.coalesce(F.col("_dup_local"), F.lit(False))
    keys = pairs.select("batchId", "_key").checkpoint()
    candidates = per_batch.where(~locally_bad).select("batchId")
    held = keys.join(candidates, "batchId", "left_semi")
    # Only batches sharing an email key with another valid batch depend on
    # each other; every other valid batch is accepted at once.
    shared = held.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
    contested = held.join(shared, "_key", "left_semi").select("batchId").distinct().withColumn("_contested", F.lit(True))
    status = per_batch.join(contested, "batchId", "left").select(
        "batchId",
        F.when(locally_bad, F.lit(REJECTED))
        .when(F.coalesce("_contested", F.lit(False)), F.lit(UNDECIDED))
        .otherwise(F.lit(ACCEPTED)).alias("_status"),
    ).checkpoint()
    rival_keys = held.join(contested, "batchId", "left_semi").checkpoint()
    # Every round decides at least the earliest undecided batch, so the loop ends.
    while status.where(F.col("_status") == UNDECIDED).limit(1).count() > 0:
        live = rival_keys.join(status.where(F.col("_status") != REJECTED), "batchId")
        first = live.groupBy("_key").agg(F.min("batchId").alias("_first"))
        # Accept: undecided batches that are the earliest live holder of every key.
        own = live.join(first, "_key").groupBy("batchId").agg(
            F.bool_and(F.col("_first") == F.col("batchId")).alias("_earliest")
        )
        status = status.join(own, "batchId", "left").select(
            "batchId",
            F.when((F.col("_status") == UNDECIDED) & F.coalesce("_earliest", F.lit(True)), F.lit(ACCEPTED))
            .otherwise(F.col("_status")).alias("_status"),
        )
        # Reject: undecided batches sharing a key with an earlier accepted batch.
        accepted_first = rival_keys.join(status.where(F.col("_status") == ACCEPTED), "batchId").groupBy("_key").agg(
            F.min("batchId").alias("_acc")
        )
        clash = rival_keys.join(accepted_first, "_key").groupBy("batchId").agg(
            F.bool_or(F.col("_acc") < F.col("batchId")).alias("_clash")
        )
        status = status.join(clash, "batchId", "left").select(
            "batchId",
            F.when((F.col("_status") == UNDECIDED) & F.coalesce("_clash", F.lit(False)), F.lit(REJECTED))
            .otherwise(F.col("_status")).alias("_status"),
        ).checkpoint()
    # email_duplicate: a key shared within the batch, with stored rows, or with
    # an earlier accepted batch.
    accepted_first = keys.join(status.where(F.col("_status") == ACCEPTED), "batchId").groupBy("_key").agg(
        F.min("batchId").alias("_acc")
    )
    dup_earlier = pairs.join(accepted_first, "_key", "left").groupBy("batchId").agg(
        F.bool_or(F.col("_dup_in_batch") | F.col("_stored") | (F.col("_acc") < F.col("batchId"))).alias("_dup")
    )
    verdicts = per_batch.join(status, "batchId").join(dup_earlier, "batchId", "left")
    accepted = F.col("_status") == ACCEPTED
    rules = F.when(F.coalesce("_dup", F.lit(False)), F.array_union(F.col("_local_rules"), F.array(F.lit("email_duplicate")))) \
        .otherwise(F.col("_local_rules"))
    return verdicts.select(
        "batchId", "rows", accepted.alias("accepted"),
        F.when(accepted, F.array().cast("array<string>")).otherwise(F.array_sort(rules)).alias("broken"),
    )


def accepted_signups(stored: DataFrame, signups: DataFrame, load_time: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that loading ``signups`` adds to ``stored``, and per-batch verdicts.

    Accepted rows get ids continuing from the stored maximum, in (batchId,
    lineNo) order; created defaults to the load time, updated is the load time.
    Verdicts carry first_id and last_id of accepted batches.
    """
    verdicts = batch_verdicts(stored, signups).checkpoint()
    # The next id, as a scalar subquery evaluated inside the id assignment.
    start = stored.agg((F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).alias("next")).scalar()
    accepted_rows = signups.join(verdicts.where("accepted").select("batchId"), "batchId", "left_semi")
    with_ids = assign_ids(apply_signup_defaults(accepted_rows, load_time), ["batchId", "lineNo"], start)
    spans = with_ids.groupBy("batchId").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    report = verdicts.join(spans, "batchId", "left").select(
        "batchId", "rows", "accepted", "first_id", "last_id", "broken"
    )
    return with_ids.select(*CRM_COLUMNS), report


def load_constrained(stored: DataFrame, signups: DataFrame, load_time: Column) -> tuple[DataFrame, DataFrame]:
    """Final table rows and per-batch verdicts of loading ``signups`` after ``stored``."""
    added, report = accepted_signups(stored, signups, load_time)
    return stored.select(*CRM_COLUMNS).unionByName(added), report


def load_constrained_table(spark, table: str, signups: DataFrame, load_time: Column, truncate: bool = False) -> DataFrame:
    """Load signup batches into the catalog table ``table`` under its rules.

    Every batch is judged against the stored rows and earlier accepted
    batches before anything is written; accepted rows are then added with
    consecutive ids in one append (or, with ``truncate``, replace the rows while
    the table keeps its definition). Returns the per-batch report. Rejected
    batches leave the table untouched: with none accepted, ``truncate`` removes nothing.
    """
    from brewlake.sinks import truncate_and_load

    stored = spark.table(table)
    if truncate:
        stored = stored.limit(0)
    added, report = accepted_signups(stored, signups, load_time)
    report = report.checkpoint()
    if report.where("accepted").limit(1).count() == 0:
        return report
    added = added.select(*spark.table(table).columns).checkpoint()
    if truncate:
        truncate_and_load(added, table)
    else:
        added.write.insertInto(table)
    return report
