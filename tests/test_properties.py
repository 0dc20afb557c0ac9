"""Property tests: sessionization and consecutive ids against plain Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brewlake.operators.ids import assign_ids
from brewlake.operators.sessions import sessionize

BASE = dt.datetime(2024, 1, 1, 10, 0)
# Offsets in minutes; multiples of 30 and values near hour edges are common on purpose.
offsets = st.one_of(st.integers(0, 600), st.sampled_from([0, 29, 30, 31, 59, 60, 61, 89, 90, 120, 150]))
events = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), offsets, st.one_of(st.none(), st.integers(1, 5))),
                  min_size=1, max_size=40)


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for cust in sorted({r[0] for r in rows}):
        times = sorted(((r[1], r[2]) for r in rows if r[0] == cust), key=lambda x: x[0])
        current = None
        for t, rating in times:
            if current is None or t - current["end"] > gap:
                current = {"start": t, "end": t, "events": 0, "ratings": 0}
                out.append((cust, current))
            current["end"] = t
            current["events"] += 1
            current["ratings"] += rating is not None
    return sorted((c, s["start"], s["end"], s["events"], s["ratings"]) for c, s in out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_sessions_match_sequential_scan(spark, rows):
    rows = [(c, BASE + dt.timedelta(minutes=m, seconds=7 * i % 3), r) for i, (c, m, r) in enumerate(rows)]
    df = spark.createDataFrame([(c, f"e{i}", t, r) for i, (c, t, r) in enumerate(rows)],
                               "customerId string, eventId string, created timestamp_ntz, rating int")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == brute_sessions(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=60, unique=True),
       st.integers(1, 6), st.integers(1, 5))
def test_ids_are_rank_in_order(spark, keys, ranges, parts):
    df = spark.createDataFrame(keys, "a int, b int").repartition(parts)
    got = {(r.a, r.b): r.id for r in assign_ids(df, ["a", "b"], 5, ranges=ranges).collect()}
    assert got == {k: 5 + i for i, k in enumerate(sorted(keys))}


# Made-up emails: a tiny pool with case and accent variants forces chains of conflicts.
EMAILS = ["ana@x.test", "ANA@x.test", "aña@x.test", "bo@x.test", "cy@x.test", "Cy@X.test", "dee@x.test", None]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(EMAILS), st.booleans()), min_size=1, max_size=18),
       st.lists(st.sampled_from(EMAILS[:-1]), max_size=2))
def test_constrained_load_matches_sequential_loader(spark, rows, stored_emails):
    from brewlake.operators.signups import load_constrained
    from pyspark.sql import functions as F
    from tests.test_customers import brute_load

    t0 = dt.datetime(2024, 1, 1)
    stored = [{"id": 10 + i, "created": t0, "updated": t0, "first_name": "S", "last_name": "T", "email": e}
              for i, e in enumerate(stored_emails)]
    line = {}
    signups = []
    for batch, email, long_name in rows:
        line[batch] = line.get(batch, 0) + 1
        signups.append({"batchId": batch, "lineNo": line[batch], "first_name": "x" * (101 if long_name and line[batch] == 3 else 3),
                        "last_name": "L", "email": email, "created": None})
    load = dt.datetime(2024, 6, 1)
    want_table, want_verdicts = brute_load(stored, signups, load)
    crm = "id bigint, created timestamp_ntz, updated timestamp_ntz, first_name string, last_name string, email string"
    sig = "batchId bigint, lineNo int, first_name string, last_name string, email string, created timestamp_ntz"
    stored_df = spark.createDataFrame([tuple(r.values()) for r in stored], crm)
    signup_df = spark.createDataFrame([tuple(r.values()) for r in signups], sig)
    table, report = load_constrained(stored_df, signup_df, F.lit(load).cast("timestamp_ntz"))
    got = {r.batchId: (r.rows, r.accepted, r.first_id, r.last_id, tuple(r.broken)) for r in report.collect()}
    assert got == want_verdicts
    cols = ("id", "created", "updated", "first_name", "last_name", "email")
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r[c] for c in cols) for r in want_table)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([f"C{i}" for i in range(9)]), st.sampled_from(EMAILS)), min_size=1, max_size=25))
def test_identity_clusters_match_union_find(spark, rows):
    from brewlake.operators.customers import identity_clusters
    from tests.test_customers import brute_clusters

    df = spark.createDataFrame(rows, "customerId string, email string")
    got = {r.customerId: (r.cluster_id, r.size) for r in identity_clusters(df).collect()}
    assert got == brute_clusters(rows)
