"""Streaming jobs on small made-up event files, restarted between files."""

import datetime as dt
import tempfile


from brewlake.catalog import scratch_database
from brewlake.operators.events import EVENT_SCHEMA
from brewlake.streaming import streams as St

T0 = dt.datetime(2024, 1, 1, 8, 0)


def event(eid, minutes, kind="CustomerRatingEventType", cust="C1", rating=4, store="S1", arrive_after=5):
    created = T0 + dt.timedelta(minutes=minutes)
    return (eid, created, kind, "x", cust, rating, "rating.store", store, None,
            created + dt.timedelta(minutes=arrive_after))


# Made-up events: repeats, a copy more than a day later, a late row, an early row and a NULL tag.
FIRST = [event("e1", 0), event("e1", 0), event("e2", 10, rating=2), event("e3", 70, cust="C2"),
         event("e4", 20, kind="RatingEvent", cust=None, rating=5, arrive_after=200)]
SECOND = [event("e1", 0, arrive_after=60 * 26), event("e5", 125, rating=None), event("e6", 130, kind=None),
          event("e7", 140, store="S2", arrive_after=-30), event("e2", 10, rating=2, arrive_after=30)]


def run_twice(spark, start):
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(FIRST, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start(folder).awaitTermination()
    spark.createDataFrame(SECOND, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start(folder).awaitTermination()
    return folder


def test_silver_stream_equals_batch_join(spark):
    customers = spark.createDataFrame([("C1", "A", "B", "a@x.test", T0), ("C1", "A", "B", "A@x.test", T0)],
                                      "customerId string, firstName string, lastName string, email string, created timestamp_ntz")
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_twice(spark, lambda f: St.bronze_to_silver_stream(spark, f, customers, out + "/s", ckpt, files_per_batch=1))
    got = sorted((r.eventId, r.email) for r in spark.read.parquet(out + "/s").collect())
    tagged = [e for e in FIRST + SECOND if e[2] == "CustomerRatingEventType" and e[4] == "C1"]
    assert got == sorted((e[0], m) for e in tagged for m in ("a@x.test", "A@x.test"))


def test_dedup_stream_keeps_copies_a_day_apart(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run_twice(spark, lambda f: St.dedup_events_stream(spark, f, out + "/d", ckpt, files_per_batch=1))
    got = sorted((r.eventId, r.ingestedAt) for r in spark.read.parquet(out + "/d").collect())
    ids = [g[0] for g in got]
    assert ids.count("e1") == 2 and ids.count("e2") == 1 and sorted(set(ids)) == [f"e{i}" for i in range(1, 8)]
    assert len(ids) == 8


def test_counts_stream_matches_totals(spark):
    table = f"{scratch_database(spark, 'st')}.counts"
    ckpt = tempfile.mkdtemp()
    run_twice(spark, lambda f: St.customer_rating_counts_stream(spark, f, table, ckpt, files_per_batch=1))
    got = {r.customerId: (r.events, r.ratings) for r in St.current_rating_counts(spark, table).collect()}
    rows = [e for e in FIRST + SECOND if e[2] == "CustomerRatingEventType" and e[4] is not None]
    want = {}
    for e in rows:
        n, k = want.get(e[4], (0, 0))
        want[e[4]] = (n + 1, k + (e[5] is not None))
    assert got == want


def test_window_stream_counts_on_time_rows(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    folder = run_twice(spark, lambda f: St.store_rating_windows_stream(spark, f, out + "/w", ckpt, files_per_batch=1))
    # Made-up event dated years ahead, and one that lands after everything that arrived later.
    ahead, behind = event("far", 60 * 24 * 3000, arrive_after=-60 * 24 * 2900), event("behind", 1)
    for e in (ahead, behind):
        spark.createDataFrame([e], EVENT_SCHEMA).write.mode("append").parquet(folder)
        St.store_rating_windows_stream(spark, folder, out + "/w", ckpt).awaitTermination()
    got = sorted((r.storeId, r.window_start, r.ratings) for r in St.store_rating_windows(spark, out + "/w").collect())
    final = St.store_rating_windows(spark, out + "/w", arrived_until=T0 + dt.timedelta(hours=4))
    assert {r.window_start.hour for r in final.collect()} == {8, 9}
    counted = [e for e in [*FIRST, *SECOND, ahead, behind] if e[2] in ("CustomerRatingEventType", "RatingEvent") and e[7]
               and e[5] is not None and e[9] - e[1] <= dt.timedelta(hours=2)]
    want = {}
    for e in counted:
        key = (e[7], e[1].replace(minute=0, second=0))
        want[key] = want.get(key, 0) + 1
    assert got == sorted((k[0], k[1], v) for k, v in want.items())


def test_json_ingest_stream_counts_each_line_once(spark):
    from brewlake.streaming.streams import JSON_LINE_SCHEMA

    # Made-up feed lines, including a truncated object and a JSON array.
    first = [(1, "customers", '{"customerId": "C1", "created": "2024-01-01T00:00:00.000Z"}'),
             (2, "customer_ratings", '{"customerId": "C1", "rating": 4, "eventType": "CustomerRatingEventType"}'),
             (3, "customers", '{"customerId": "C2", "created": ')]
    second = [(4, "customer_ratings", '  {"customerId": "C2", "rating": "x"}  '), (5, "customers", "[1, 2]")]
    folder, ckpt = tempfile.mkdtemp(prefix="json-"), tempfile.mkdtemp()
    db = scratch_database(spark, "jst")

    def start():
        return St.json_ingest_stream(spark, folder, db, ckpt, files_per_batch=1)

    spark.createDataFrame(first, JSON_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start().awaitTermination()
    spark.createDataFrame(second, JSON_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start().awaitTermination()
    start().awaitTermination()
    got = {(r.feed, r.outcome): r.lines for r in St.json_ingest_counts(spark, db).collect()}
    assert got == {("customers", "parsed"): 1, ("customers", "quarantined"): 2,
                   ("customer_ratings", "parsed"): 2}
    assert spark.table(f"{db}.ratings").where("lineId = 4").first().rating is None


def test_dedup_loses_no_event_to_disorder(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up files out of order, the first with an arrival years ahead.
    batches = [[event("far", 0, arrive_after=60 * 24 * 3000), event("a", 0)], [event("a", 30)], [event("old", -60 * 24 * 90)],
               [event("a", 60 * 25), event("b", 60 * 25)], [event("b", 60 * 26), event("old", -60 * 24 * 80)]]
    folder = tempfile.mkdtemp(prefix="landing-")
    for rows in batches:
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        St.dedup_events_stream(spark, folder, out + "/d", ckpt).awaitTermination()
    got = sorted((r.eventId, r.created) for r in spark.read.parquet(out + "/d").collect())
    hours = lambda n: T0 + dt.timedelta(hours=n)
    assert got == [("a", hours(0)), ("a", hours(25)), ("b", hours(25)), ("far", hours(0)), ("old", hours(-24 * 90)), ("old", hours(-24 * 80))]


def test_each_window_comes_out_once_when_it_is_final(spark):
    out, ckpt = tempfile.mkdtemp() + "/w", tempfile.mkdtemp()
    folder = tempfile.mkdtemp(prefix="landing-")
    emitted = lambda: sorted((r.storeId, r.window_start.hour, r.ratings, r.avg_rating) for r in spark.read.parquet(out).collect())

    def land(*rows):  # made-up events; each file is a run of its own, so every batch follows a restart
        spark.createDataFrame(list(rows), EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        St.final_store_windows_stream(spark, folder, out, ckpt).awaitTermination()

    land(event("a", 0, rating=2), event("b", 30), event("too late", 0, arrive_after=121), event("c", 70))
    assert emitted() == []
    land(event("d", 10, arrive_after=120, rating=3), event("e", 235))  # the clock stands at 12:00, the end of the first window's time
    assert emitted() == [("S1", 8, 3, 3.0)]
    land(event("straggler", 5), event("f", 75, store="S2"))
    assert emitted() == [("S1", 8, 3, 3.0)]
    assert [r.ratings for r in spark.read.parquet(out + "_late").collect()] == [1]
    land(event("heartbeat", 60 * 24, kind="BasicEvent"))
    assert emitted() == [("S1", 8, 3, 3.0), ("S1", 9, 1, 4.0), ("S1", 11, 1, 4.0), ("S2", 9, 1, 4.0)]


def test_alerts_do_not_depend_on_portions_or_repeated_deliveries(spark, tmp_path):
    at = lambda minute: dt.datetime(2024, 5, 1, 8) + dt.timedelta(minutes=minute)
    ratings = [("C1", 2), ("C1", 1), ("C2", 1), ("C1", 2), ("C1", 1), ("C2", 4), ("C1", 5), ("C2", 1), ("C1", 1), ("C1", 2), ("C2", 2), ("C1", 2), ("C2", 2)]
    rows = [(f"e{i:02}", c, r, at(10 * (i // 2))) for i, (c, r) in enumerate(ratings)]
    rows += [(e, c, 5, t + dt.timedelta(hours=h)) for h in (1, 30) for e, c, _, t in rows]  # delivered again
    rows.sort(key=lambda r: r[3])
    rows.append(("beat", None, None, at(10**5)))
    want = {("C1", "e03", at(10), at(0), 5 / 3), ("C1", "e11", at(50), at(40), 5 / 3), ("C2", "e12", at(60), at(30), 5 / 3)}
    for portion in (1000, 7):
        landing, out, checkpoint = (str(tmp_path / f"{name}{portion}") for name in ("landing", "alerts", "checkpoint"))
        for start in range(0, len(rows), portion):
            part = spark.createDataFrame(rows[start:start + portion], "eventId string, customerId string, rating int, ingestedAt timestamp_ntz")
            part.selectExpr("*", "ingestedAt as created", "'CustomerRatingEventType' as eventType").coalesce(1).write.mode("append").parquet(landing)
            St.unhappy_customers_stream(spark, landing, out, checkpoint).awaitTermination()
        got = spark.read.parquet(out).select("customerId", "eventId", "alerted", "since", "avg_rating").collect()
        assert len(got) == 3 and {tuple(r) for r in got} == want
