"""Writing tables: the four save modes, and new contents published in one step.

Rows are never written over. A table that gets new contents is filled beside the old
one, and a single catalog call switches its name to the finished files, so a run that stops at any
point leaves the old rows readable. What was replaced stays for a while, for queries still
reading it, and is then dropped through the catalog. One job at a time may write a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.catalog import qualified_name, quote_ident, quote_literal

SAVE_MODES = ("errorifexists", "append", "overwrite", "ignore")

#: How long replaced rows stay stored, for queries that still read them.
KEEP = dt.timedelta(days=1)


def normalize_mode(mode: str | None) -> str:
    """Save mode in canonical spelling; case is ignored and unknown modes fail."""
    m = (mode or "errorifexists").strip().lower().replace("_", "")
    if m == "error":
        m = "errorifexists"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {mode!r}; use one of {', '.join(SAVE_MODES)}")
    return m


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: list[str] | None = None,
               fmt: str = "parquet", keep: dt.timedelta = KEEP) -> None:
    """Write ``df`` as the catalog table ``name`` under the given save mode.

    errorifexists fails when the table exists; append adds rows (matched by
    name, no deduplication); overwrite replaces rows and schema, and leaves the
    old table as it was if writing fails; ignore writes only when the table is absent.
    """
    spark, mode = df.sparkSession, normalize_mode(mode)
    target = qualified_name(spark, name)
    finish_replacement(spark, target)
    if mode == "overwrite" and spark.catalog.tableExists(target):
        version = _version_name(target)
        _create(df, version, partition_by, fmt)
        _replace(spark, target, version, keep)
    elif mode == "overwrite" and partition_by:
        _create(df, target, partition_by, fmt)
    else:
        writer = (rebalanced(df, partition_by) if partition_by else df).write.mode(mode).format(fmt)
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(target)


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution merge small groups and split
    large ones, so each partition gets a few well-sized files rather than one
    file per task, and a huge partition is still written by many tasks.
    """
    return df.hint("rebalance", *partition_by)


def save_error_if_exists(df: DataFrame, name: str) -> None:
    save_table(df, name, "errorifexists")


def save_append(df: DataFrame, name: str) -> None:
    save_table(df, name, "append")


def save_overwrite(df: DataFrame, name: str) -> None:
    save_table(df, name, "overwrite")


def save_ignore(df: DataFrame, name: str) -> None:
    save_table(df, name, "ignore")


def truncate_and_load(df: DataFrame, name: str, keep: dt.timedelta = KEEP) -> None:
    """Replace the rows of an existing table while keeping its definition: comments, lengths and defaults.

    The new rows are checked against that definition and complete before the table changes.
    ``df`` may read the table itself.
    """
    spark = df.sparkSession
    target = qualified_name(spark, name)
    finish_replacement(spark, target)
    version = _version_name(target)
    _plain_session(spark).sql(f"CREATE TABLE {quote_ident(version)} LIKE {quote_ident(target)}")
    _fill(df, version)
    _replace(spark, target, version, keep)


# Versions of a table. A version is a table of its own, named after the one it belongs to. It holds new
# rows while they are written; the switch leaves it with the old ones.

REPLACED_AT, REPLACED_FILES = "replaced_at", "replaced_files"


def _version_name(target: str) -> str:
    return f"{target}__version_{uuid.uuid4().hex[:12]}"


def _plain_session(spark: SparkSession) -> SparkSession:
    """A session whose partitioned tables find their partitions in their folder, not in the catalog.

    Such a table changes all its partitions with its location. The caller's session stays as it is.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    return session


def _create(df: DataFrame, name: str, partition_by: list[str] | None, fmt: str) -> None:
    if not partition_by:
        df.write.format(fmt).saveAsTable(name)
        return
    columns = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
    by = ", ".join(map(quote_ident, partition_by))
    _plain_session(df.sparkSession).sql(
        f"CREATE TABLE {quote_ident(name)} ({columns.schema.toDDL()}) USING {fmt} PARTITIONED BY ({by})")
    _fill(rebalanced(columns, partition_by), name)


def _fill(df: DataFrame, name: str) -> None:
    """Fill a table that was just created, or drop it again."""
    spark = df.sparkSession
    try:
        # Columns go in by position, so they are put in the table's order.
        df.select(*spark.table(name).columns).write.insertInto(name)
    except BaseException:
        spark.sql(f"DROP TABLE {quote_ident(name)}")
        raise


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {quote_ident(name)}").collect()}


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()}


def _set_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {quote_literal(location)}")


def _movable(details: dict[str, str]) -> bool:
    """Whether a table's location alone says where its rows are, and its files are the catalog's to drop."""
    return details.get("Type") == "MANAGED" and details.get("Partition Provider") != "Catalog"


def _replace(spark: SparkSession, target: str, version: str, keep: dt.timedelta) -> None:
    """Exchange the rows of ``target`` and ``version``, then drop versions replaced longer than ``keep`` ago.

    Tables of one definition exchange their locations: readers see the old rows or the new ones, and no
    file is copied. Otherwise the tables exchange their names, which takes two calls.
    """
    old, new = _details(spark, target), _details(spark, version)
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    marks = {REPLACED_AT: now, REPLACED_FILES: old["Location"]}
    listed = ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in marks.items())
    if _movable(old) and _movable(new) and _definition(spark, target) == _definition(spark, version):
        spark.sql(f"ALTER TABLE {quote_ident(version)} SET TBLPROPERTIES ({listed})")
        _set_location(spark, target, new["Location"])
    else:
        # A table takes the folder of its name when it is renamed, and an older version may still lie there.
        drop_old_versions(spark, target, dt.timedelta(0), spared=version)
        spark.sql(f"ALTER TABLE {quote_ident(target)} SET TBLPROPERTIES ({listed})")
        spark.sql(f"ALTER TABLE {quote_ident(target)} RENAME TO {quote_ident(_version_name(target))}")
        spark.sql(f"ALTER TABLE {quote_ident(version)} RENAME TO {quote_ident(target)}")
    finish_replacement(spark, target)
    drop_old_versions(spark, target, keep)


def _definition(spark: SparkSession, name: str):
    details = _details(spark, name)
    by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return spark.table(name).schema, by, details["Provider"].lower()


def versions(spark: SparkSession, name: str) -> list[str]:
    """Tables that hold earlier rows of ``name``, or unpublished ones of a run that stopped."""
    database, table = qualified_name(spark, name).split(".")
    found = spark.sql(f"SHOW TABLES IN {quote_ident(database)} LIKE {quote_literal(table + '__version_*')}").collect()
    return sorted(f"{database}.{r.tableName}" for r in found)


def finish_replacement(spark: SparkSession, name: str) -> None:
    """Bring a replacement that stopped between two catalog calls to its end."""
    target = qualified_name(spark, name)
    replaced = {v: _properties(spark, v) for v in versions(spark, target)}
    replaced = {v: p for v, p in replaced.items() if REPLACED_AT in p}
    if not spark.catalog.tableExists(target):
        if replaced:  # names were being exchanged: the newest version has the rows that were current
            last = max(replaced, key=lambda v: replaced[v][REPLACED_AT])
            spark.sql(f"ALTER TABLE {quote_ident(last)} RENAME TO {quote_ident(target)}")
        return
    folder = lambda location: location.rstrip("/").rsplit("/", 1)[-1]
    current = folder(_details(spark, target)["Location"]) if replaced else None
    for version, marks in replaced.items():
        if folder(_details(spark, version)["Location"]) == current:
            _set_location(spark, version, marks[REPLACED_FILES])


def drop_old_versions(spark: SparkSession, name: str, keep: dt.timedelta = KEEP, spared: str | None = None) -> None:
    """Drop the rows that ``name`` held until longer than ``keep`` ago, and what stopped runs left, but for ``spared``."""
    finish_replacement(spark, name)
    limit = (dt.datetime.now(dt.timezone.utc) - keep).isoformat()
    for version in versions(spark, name):
        if version != spared and _properties(spark, version).get(REPLACED_AT, "") <= limit:
            spark.sql(f"DROP TABLE {quote_ident(version)}")


def replace_partitions(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Creates the table, partitioned, when it is absent.
    """
    spark: SparkSession = df.sparkSession
    if not spark.catalog.tableExists(name):
        save_table(df, name, "errorifexists", partition_by)
        return
    # The overwrite mode is a session setting, so the rows are handed to a session of their own.
    target, rows = qualified_name(spark, name), f"rows_{uuid.uuid4().hex}"
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rebalanced(df.select(*spark.table(name).columns), partition_by).createGlobalTempView(rows)
    try:
        session.table(f"global_temp.{rows}").write.insertInto(target, overwrite=True)
    finally:
        spark.catalog.dropGlobalTempView(rows)
    spark.catalog.refreshTable(target)


def save_split(checked: DataFrame, passed: str, good: str, good_columns: list[str], bad: str, bad_columns: list[str]) -> None:
    """Write rows that passed a check to table ``good`` and the others to ``bad``, reading the input once.

    The rows are written in one pass into a folder split by the flag ``passed``, and the two
    tables are catalogued over its halves, so no row is cached or written twice. Both must be absent.
    """
    spark = checked.sparkSession
    for name in (good, bad):
        if spark.catalog.tableExists(name):
            raise RuntimeError(f"table already exists: {name}")
    database = good.split(".")[0] if "." in good else spark.catalog.currentDatabase()
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/checked_{uuid.uuid4().hex[:12]}"
    checked.write.partitionBy(passed).parquet(folder)
    for name, columns, value in ((good, good_columns, "true"), (bad, bad_columns, "false")):
        spark.catalog.createTable(name, path=f"{folder}/{passed}={value}", source="parquet", schema=checked.select(*columns).schema)


# Tables that change a few partitions at a time: a view over the current ones among the stored partitions.

#: Partition column that names the run which wrote a partition.
RUN = "written_by"
#: How the catalog writes a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Start of the property that says since when a partition is out of use.
UNUSED = "unused_since:"


def stored_rows(name: str) -> str:
    """The table behind the view ``name`` that holds the rows of all its versions."""
    return f"{name}__rows"


def current_partitions(spark: SparkSession, name: str, column: str) -> list[tuple]:
    """Value and writing run of every partition that the view ``name`` shows."""
    current = f"{name}__current"
    if not spark.catalog.tableExists(current):
        return []
    return [tuple(r) for r in spark.table(current).select(column, RUN).distinct().collect()]


def publish_partitions(df: DataFrame, name: str, column: str, replaced: Iterable = (), keep: dt.timedelta = KEEP,
                       properties: Mapping[str, str] | None = None,
                       describe: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions of ``name`` that ``df`` has rows for, and those ``replaced`` lists, in one step.

    ``name`` is a view over the current ones among the stored partitions. New rows go to partitions of their
    own, so ``df`` may read ``name`` itself, and the view is switched to them once they are complete: readers
    see all of a run or nothing, and a run that fails can be repeated. Partitions that are no longer current
    stay for ``keep``, for queries still reading them.

    ``properties`` are stored with the table before its rows are shown. ``describe`` turns new rows into
    facts about their partitions, kept in ``partition_facts(name)`` as long as these partitions are.
    """
    spark, store, current, run = df.sparkSession, stored_rows(name), f"{name}__current", uuid.uuid4().hex[:12]
    # What a first run left before it showed anything doesn't count.
    before = current_partitions(spark, name, column) if spark.catalog.tableExists(name) else []
    save_table(df.withColumn(RUN, F.lit(run)), store, "append", [column, RUN])
    if properties:
        listed = ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {quote_ident(store)} SET TBLPROPERTIES ({listed})")
    rows = spark.table(store)
    added = rows.where(F.col(RUN) == run)
    if describe:
        save_table(describe(added), partition_facts(name), "append", [column, RUN])
    fresh = [r[0] for r in added.select(column).distinct().collect()]
    live, gone = {run: fresh}, {*fresh, *replaced}
    for value, writer in before:
        if value not in gone:
            live.setdefault(writer, []).append(value)
    listed = " OR ".join(_partitions_of(writer, column, values) for writer, values in live.items())
    spark.sql(f"CREATE OR REPLACE VIEW {quote_ident(current)} AS SELECT * FROM {quote_ident(store)} WHERE {listed}")
    if not spark.catalog.tableExists(name):
        columns = ", ".join(quote_ident(c) for c in rows.columns if c != RUN)
        spark.sql(f"CREATE VIEW {quote_ident(name)} AS SELECT {columns} FROM {quote_ident(current)}")
    _drop_unused(spark, name, column, {(v, w) for w, values in live.items() for v in values}, keep)


def partition_facts(name: str) -> str:
    """The table with facts about the stored partitions of ``name``."""
    return f"{name}__facts"


def drop_old_partitions(spark: SparkSession, name: str, column: str, keep: dt.timedelta = KEEP) -> None:
    """Drop the stored partitions of ``name`` that have not been current for ``keep``."""
    _drop_unused(spark, name, column, set(current_partitions(spark, name, column)), keep)


def _drop_unused(spark: SparkSession, name: str, column: str, live: set[tuple], keep: dt.timedelta) -> None:
    """Note since when partitions are out of use, and drop those for which that is longer than ``keep``.

    Partitions that a stopped run left are never current, so they go the same way.
    """
    store, now = stored_rows(name), dt.datetime.now(dt.timezone.utc)
    used = {f"{column}={NO_VALUE if v is None else v}/{RUN}={w}" for v, w in live}
    stored = [unquote(r[0]) for r in spark.sql(f"SHOW PARTITIONS {quote_ident(store)}").collect()]
    unused = {p for p in stored if p not in used}
    known = {k.removeprefix(UNUSED): v for k, v in _properties(spark, store).items() if k.startswith(UNUSED)}
    since = {p: known.get(p, now.isoformat()) for p in unused}
    due = {p for p, t in since.items() if t <= (now - keep).isoformat()}
    if due:
        parts = ", ".join(_partition_literal(p, column) for p in sorted(due))
        for table in (store, partition_facts(name)):
            if spark.catalog.tableExists(table):
                spark.sql(f"ALTER TABLE {quote_ident(table)} DROP IF EXISTS {parts}")
    if noted := {p: t for p, t in since.items() if p not in known and p not in due}:
        listed = ", ".join(f"{quote_literal(UNUSED + p)} = {quote_literal(t)}" for p, t in noted.items())
        spark.sql(f"ALTER TABLE {quote_ident(store)} SET TBLPROPERTIES ({listed})")
    if stale := [p for p in known if p in due or p not in unused]:
        listed = ", ".join(quote_literal(UNUSED + p) for p in stale)
        spark.sql(f"ALTER TABLE {quote_ident(store)} UNSET TBLPROPERTIES IF EXISTS ({listed})")


def _partition_literal(partition: str, column: str) -> str:
    value, run = partition.removeprefix(f"{column}=").rsplit(f"/{RUN}=", 1)
    return f"PARTITION ({quote_ident(column)} = {'null' if value == NO_VALUE else quote_literal(value)}, {RUN} = {quote_literal(run)})"


def _partitions_of(run: str, column: str, values: list) -> str:
    """SQL condition for partitions that one run wrote; the value of a partition may be NULL."""
    literal = lambda v: str(v) if isinstance(v, int) else f"DATE '{v}'" if isinstance(v, dt.date) else quote_literal(v)
    known = ", ".join(literal(v) for v in values if v is not None)
    tests = [f"{quote_ident(column)} IN ({known})"] * bool(known) + [f"{quote_ident(column)} IS NULL"] * (None in values)
    return f"({quote_ident(RUN)} = {quote_literal(run)} AND ({' OR '.join(tests) or 'false'}))"
