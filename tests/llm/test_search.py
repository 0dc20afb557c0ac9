from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from brewlake.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, queries, k=10):
    """Score every document for every query."""
    counts = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = {}
    for q, text in queries:
        points = []
        for i, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in terms(text) if w in c)
            if score > 0:
                points.append((-score, i))
        out[q] = [(i, -s) for s, i in sorted(points)[:k]]
    return out


@pytest.mark.parametrize("sent_terms", [0, 1_000_000])
def test_results_match_scoring_every_document(spark, documents, monkeypatch, sent_terms):
    monkeypatch.setattr(S, "SENT_TERMS", sent_terms)
    monkeypatch.setattr(S, "SHARD_POSTINGS", 4000)
    monkeypatch.setattr(S, "LEAF", 4)
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("Tea", "çay", "7", "x") for b in range(40)]
    line = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(vocabulary, range(160, 0, -1), k=n))
    texts = [None, "", " .,", "x1", "word " * 3000] + [line(rng.randrange(1, 120)) for _ in range(500)]
    texts += [texts[50]] * 40  # copies: equal scores rank by id
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    asked = [("a", texts[50]), ("b", "TEA0 tea0 Çay3 unknown"), ("c", None), ("d", "?"), ("e", "word"), ("f", "nothing")]
    asked += [(str(i), line(30)) for i in range(8)]
    queries = spark.createDataFrame(asked + asked[:3], "item_id string, text string").selectExpr("*", "1 as rank", "2 as score")
    got = {}
    for r in sorted(S.search(documents(rows), queries).collect(), key=lambda r: (r.item_id, r["rank"])):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    want = ranked(rows, asked)
    assert {q: got.get(q, []) for q in want} == want and want["a"][0][1] == want["a"][9][1]


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "green tea"), (None, "black")], "item_id long, text string")
    rows = S.search(documents([(None, "green tea"), (5, "green tea"), (5, "green tea"), (2, "black coffee"), (3, "water")]), queries).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in rows) == [(0, 1, 2), (1, 1, 5), (1, 2, 5), (1, 3, None)]
    assert S.search(documents([]), queries).collect() == []
    assert S.search(documents(["green tea"]), queries.limit(0)).collect() == []
