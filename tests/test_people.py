"""Queries about people: one view of each customer, answers to pickups, recovered and pseudonymous ratings."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import unicodedata
from collections import Counter, defaultdict

import pytest

from brewlake.catalog import scratch_database
from brewlake.operators import responses as R
from brewlake.operators.silence import silence_scores
from brewlake.plans import customers as P
from brewlake.plans import models as M
from brewlake.plans import silver
from tests.conftest import assert_same_rows

CASES = [(P.pickup_rating_response, P.PICKUP_RATING_RESPONSE_SQL), (P.repeat_raters, P.REPEAT_RATERS_SQL),
         (P.recover_dropped_ratings, P.RECOVER_DROPPED_RATINGS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_pickups_at_hour_edges(spark):
    """Made-up events: the answer may lie at the same instant, hours later or a moment too late."""
    acts = [("a", "09:59:59", "p"), ("a", "10:00:00", "p"), ("a", "10:00:00", "r"), ("a", "10:00:01", "r"), ("b", "23:30:00", "p"),
            ("c", "08:00:00", "p"), ("c", "12:00:00", "p"), ("c", "12:30:00", "r")]
    rows = [(c, f"e{i}", f"2024-01-01 {t}", *(("CustomerEvent", "order.pickup", None) if k == "p" else ("CustomerRatingEventType", "", 5)))
            for i, (c, t, k) in enumerate(acts)]
    rows += [("b", "n1", "2024-01-02 23:30:00", "CustomerRatingEventType", "", 4), ("d", "n2", "2024-01-01 05:00:00", "CustomerEvent", "order.pickup", None),
             ("d", "n3", "2024-01-02 05:00:01", "CustomerRatingEventType", "", 4)]
    events = spark.createDataFrame(rows + rows, "customerId string, eventId string, created string, eventType string, label string, rating int")
    got = R.pickup_answers(events.selectExpr("* except (created)", "cast(created as timestamp_ntz) as created")).collect()
    assert sorted((r.customerId, str(r.created)[8:], str(r.answered)[8:] if r.answered else None) for r in got) == [
        ("a", "01 09:59:59", "01 10:00:00"), ("a", "01 10:00:00", "01 10:00:01"), ("b", "01 23:30:00", "02 23:30:00"),
        ("c", "01 08:00:00", "01 12:30:00"), ("c", "01 12:00:00", "01 12:30:00"), ("d", "01 05:00:00", None)]


def test_recovery_repeated_adds_nothing(spark, odd):
    table = f"{scratch_database(spark, 'twice')}.silver"
    events, people = silver.bronze(spark, odd), silver.profiles(spark, odd)
    P.publish_ratings(spark, events, people, table)
    before = spark.table(table).count()
    P.recover_ratings(spark, events, people, table)
    after = spark.table(table).count()
    P.recover_ratings(spark, events, people, table)
    assert spark.table(table).count() == after > before


def email(text):
    """Emails compare without case, accents and outer spaces."""
    bare = "".join(c for c in unicodedata.normalize("NFD", (text or "").strip(" ")) if not unicodedata.combining(c))
    return bare.casefold()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_people_match_a_plain_search(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = [(("p", r.customerId), r) for r in silver.profiles(spark, d).collect()]
    rows += [(("c", r.id), r) for r in spark.read.parquet(f"{d}/crm_customers.parquet").collect()]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for i, r in rows:
        if email(r.email):
            root[find(i)] = find(seen.setdefault(email(r.email), i))
    people = defaultdict(lambda: (set(), [], []))
    for i, r in rows:
        ids, joined, member = people[find(i)]
        ids.add(i), joined.append(r.created), member.append(bool(i[0] == "p" and r.membership))
    events = defaultdict(list)
    for e in silver.bronze(spark, d).collect():
        events[e.customerId].append(e)
    want = Counter()
    for ids, joined, member in people.values():
        own = [e for k, i in ids if k == "p" for e in events.get(i, [])]
        rated = {(e.eventId, e.rating) for e in own if e.eventType == "CustomerRatingEventType" and e.rating is not None}
        kinds = [sorted(i for k, i in ids if k == kind) for kind in "pc"]
        want[(min(kinds[0], default=None), min(kinds[1], default=None), len(kinds[0]), len(kinds[1]), min((j for j in joined if j), default=None),
              any(member), len({e.eventId for e in own}), max((e.created for e in own), default=None), len(rated),
              round(sum(r for _, r in rated) / len(rated), 6) if rated else None)] += 1
    got = Counter((*r[:9], None if r[9] is None else round(r[9], 6)) for r in P.customer_360(spark, d).collect())
    assert got == want


def test_pseudonyms_need_the_key(spark, odd, capfd):
    key = b"made up for this test only"
    out = P.pseudonymised_ratings(spark, odd, key)
    rows = silver.extract_customer_ratings(spark, odd).collect()
    name = lambda c: hmac.new(key, c.encode(), hashlib.sha256).hexdigest()
    want = Counter((name(r.customerId), r.joined.date().replace(day=1), r.created.date(), r.rating, r.ratingType, r.storeId, r.itemId) for r in rows)
    assert Counter(map(tuple, out.collect())) == want
    other = P.pseudonymised_ratings(spark, odd, b"another made up key")
    assert not {r.person for r in other.select("person").distinct().collect()} & {k[0] for k in want}
    planned = silver.profiles(spark, odd).select(P.pseudonym("customerId", key))
    texts = planned._jdf.queryExecution().toString() + str(planned) + "".join(capfd.readouterr())
    assert key.decode() not in texts and key.hex() not in texts.lower()
    with pytest.raises(ValueError) as refused:
        P.pseudonymised_ratings(spark, odd, b"short key")
    assert "short key" not in str(refused.value)


def chance_of_right_order(scores, silent):
    """How often a silent customer scores above an active one; ties count half."""
    order = sorted(scores.values())
    rank = {v: (order.index(v) + len(order) - order[::-1].index(v) + 1) / 2 for v in set(order)}
    n = len(silent)
    return (sum(rank[scores[c]] for c in silent) - n * (n + 1) / 2) / (n * (len(scores) - n))


def test_silence_is_foreseen(spark, sf01):
    cutoff, end = M.DEFAULT_CUTOFF, M.DEFAULT_CUTOFF + dt.timedelta(14)
    events = [e for e in silver.bronze(spark, sf01).collect() if e.customerId is not None]
    known = Counter(e.customerId for e in events if e.created < cutoff and e.ingestedAt < cutoff)
    silent = known.keys() - {e.customerId for e in events if cutoff <= e.created < end}
    scores = {r.customerId: r.silence_score for r in M.customer_silence_scores(spark, sf01).collect()}
    assert scores.keys() == known.keys() and all(0 <= s <= 1 for s in scores.values())
    assert chance_of_right_order(scores, silent) >= chance_of_right_order({c: -n for c, n in known.items()}, silent) - 0.05
    assert abs(sum(scores.values()) / len(scores) - len(silent) / len(scores)) < 0.1


def test_later_rows_change_no_score(spark, odd):
    events, cutoff = silver.bronze(spark, odd), M.DEFAULT_CUTOFF
    score = lambda rows: {r.customerId: round(r.silence_score, 9) for r in silence_scores(rows, cutoff).collect()}
    limit = f"timestamp_ntz'{cutoff}'"
    assert score(events) == score(events.where(f"created < {limit} and ingestedAt < {limit}"))
    # Nobody was silent, nobody is known, nothing at all.
    one = events.where("customerId is not null").limit(1).selectExpr("* except (created, ingestedAt)", f"{limit} - interval 1 day as created", f"{limit} - interval 1 day as ingestedAt")
    assert set(score(one).values()) == {0.5} and score(events.limit(0)) == {}
