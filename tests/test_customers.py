"""Customer identity, signup rules and sessions against SQL or brute force."""

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brewlake.operators.ids import assign_ids
from brewlake.plans import customers as C
from brewlake.plans import signups as S
from tests.conftest import assert_same_rows

SQL_CASES = [
    (C.duplicate_customer_ids, C.DUPLICATE_CUSTOMER_IDS_SQL),
    (C.customer_profile_changes, C.CUSTOMER_PROFILE_CHANGES_SQL),
    (C.duplicate_emails, C.DUPLICATE_EMAILS_SQL),
    (C.reconcile_crm_profiles, C.RECONCILE_CRM_PROFILES_SQL),
    (C.crm_as_customer_dimension, C.CRM_AS_CUSTOMER_DIMENSION_SQL),
    (C.sessionize_customer_events, C.SESSIONIZE_CUSTOMER_EVENTS_SQL),
    (S.check_signup_rows, S.CHECK_SIGNUP_ROWS_SQL),
    (S.assign_signup_ids, S.ASSIGN_SIGNUP_IDS_SQL),
    (S.apply_signup_defaults, S.APPLY_SIGNUP_DEFAULTS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def fold(email):
    """Case- and accent-insensitive comparison key, for the brute-force checks."""
    decomposed = unicodedata.normalize("NFKD", email)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for cid, email in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        if email is not None:
            by_key[fold(email)].append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    out = {}
    for ids in members.values():
        for cid in ids:
            out[cid] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_identity_clusters_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.customerId, r.email) for r in spark.read.parquet(f"{data_dir}/customer_profiles.parquet").collect()]
    want = brute_clusters(rows)
    got = {r.customerId: (r.cluster_id, r.size) for r in C.customer_identity_clusters(spark, data_dir).collect()}
    assert got == want


def brute_load(stored, signups, load_time):
    keys = {fold(r["email"]) for r in stored}
    next_id = max((r["id"] for r in stored), default=0) + 1
    table = [dict(r) for r in stored]
    verdicts = {}
    batches = defaultdict(list)
    for r in signups:
        batches[r["batchId"]].append(r)
    for b in sorted(batches):
        rows = sorted(batches[b], key=lambda r: r["lineNo"])
        broken = set()
        seen = set()
        for r in rows:
            if r["first_name"] is None or r["last_name"] is None:
                broken.add("name_null")
            if r["email"] is None:
                broken.add("email_null")
            if (r["first_name"] and len(r["first_name"]) > 100) or (r["last_name"] and len(r["last_name"]) > 100):
                broken.add("name_too_long")
            if r["email"] is not None:
                if len(r["email"]) > 255:
                    broken.add("email_too_long")
                k = fold(r["email"])
                if k in keys or k in seen:
                    broken.add("email_duplicate")
                seen.add(k)
        if broken:
            verdicts[b] = (len(rows), False, None, None, tuple(sorted(broken)))
            continue
        first = next_id
        for r in rows:
            table.append({"id": next_id, "created": r["created"] or load_time, "updated": load_time,
                          "first_name": r["first_name"], "last_name": r["last_name"], "email": r["email"]})
            keys.add(fold(r["email"]))
            next_id += 1
        verdicts[b] = (len(rows), True, first, next_id - 1, ())
    return table, verdicts


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_constrained_load_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored = [r.asDict() for r in spark.read.parquet(f"{data_dir}/crm_customers.parquet").collect()]
    signups = [r.asDict() for r in spark.read.parquet(f"{data_dir}/crm_signups.parquet").collect()]
    table, verdicts = brute_load(stored, signups, S.DEFAULT_LOAD_TIME)
    got_table = sorted(tuple(r) for r in S.load_constrained_signups(spark, data_dir).collect())
    want_table = sorted(tuple(r[c] for c in ("id", "created", "updated", "first_name", "last_name", "email")) for r in table)
    assert got_table == want_table
    got = {r.batchId: (r.rows, r.accepted, r.first_id, r.last_id, tuple(r.broken))
           for r in S.signup_batch_verdicts(spark, data_dir).collect()}
    assert got == verdicts


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"))
    a = assign_ids(df.repartition(1), ["g", "k"], 10, ranges=1)
    b = assign_ids(df.repartition(13), ["g", "k"], 10, ranges=6)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = b.agg(F.min("id"), F.max("id"), F.count("*")).first()
    assert stats[0] == 10 and stats[1] - stats[0] + 1 == stats[2] == 5000


def test_many_ranges_give_same_ids(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).alias("k"), (F.col("id") % 3).alias("g"))
    few = assign_ids(df, ["g", "k"], 1, ranges=1)
    many = assign_ids(df.repartition(9), ["g", "k"], 1, ranges=300)
    assert sorted(few.collect()) == sorted(many.collect())
