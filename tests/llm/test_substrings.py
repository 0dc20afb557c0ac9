from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from brewlake.llm import substrings
from brewlake.llm.substrings import copied_passages, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """Kept words per document, window by window."""
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if seen.setdefault(key, (i, s)) < (i, s):
                gone.update(range(s, s + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_matches_window_by_window_removal(documents):
    rng = random.Random(3)
    pool = [" ".join(rng.choice("ab cé d ee".split(" ")) for _ in range(30)) for _ in range(8)]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(rng.choices(pool, k=rng.randrange(6)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \n "), (63, "x " * 500), (64, "x"), (-5, pool[0] + " tail")]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text, r.kept_sha256) for r in remove_repeats(documents(rows), 20).collect()}
    assert got == brute_force(rows, 20)


def test_passages_are_whole_copies_of_their_sources(documents):
    rng = random.Random(5)
    pool = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(60)] for _ in range(6)]
    texts = {i: [w for part in rng.choices(pool, k=3) for w in part[rng.randrange(30):]] for i in range(50)}
    got = copied_passages(documents([(i, " ".join(words)) for i, words in texts.items()]), 20).collect()
    covered = {i: set() for i in texts}
    for r in got:
        assert (r.source_id, r.source_first) < (r.doc_id, r.first) and r.words >= 20
        own, source = texts[r.doc_id][r.first:], texts[r.source_id][r.source_first:]
        assert own[:r.words] == source[:r.words] and len(own) >= r.words <= len(source)
        covered[r.doc_id].update(range(r.first, r.first + r.words))
    want = brute_force([(i, " ".join(words)) for i, words in texts.items()], 20)
    assert {i: len(words) for i, words in covered.items()} == {i: n for i, (_, n, _, _) in want.items()}


def test_a_copied_document_is_one_passage(documents):
    text = " ".join(f"w{i}" for i in range(900))
    got = copied_passages(documents([(1, text), (4, "lead " + text), (9, text + " tail")])).collect()
    assert sorted(tuple(r) for r in got) == [(4, 1, 900, 1, 0), (9, 0, 900, 1, 0)]


def test_a_factor_follows_its_source_past_older_copies():
    texts = [[5, 6], [1, 2, 3, 4, 5, 6, 7], [9, 1, 2, 3, 4, 5, 6, 7, 8], [5, 6, 7]]
    keys = np.array([k for text in texts for k in text], np.uint64)
    doc = np.array([i for i, text in enumerate(texts) for _ in text])
    position = np.array([k for text in texts for k in range(len(text))])
    start, size, source = substrings._parse(keys, doc, position)
    assert list(zip(start.tolist(), size.tolist(), source.tolist())) == [(6, 2, 0), (10, 7, 2), (18, 2, 0), (20, 1, 8)]


def test_repeated_rows_and_missing_ids_stay_whole(documents):
    text = " ".join(f"w{i}" for i in range(40))
    got = remove_repeats(documents([(None, text), (7, text), (7, text), (8, text)]), 20).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (7, 0), (7, 0), (8, 40)]


def test_a_stock_phrase_in_changing_text_is_dealt_out(documents, monkeypatch):
    rng = random.Random(6)
    phrase = "all rights reserved by the owner of this page"
    rows = [(i, " ".join([*(f"w{rng.randrange(10**6)}" for _ in range(20)), phrase, *(f"w{rng.randrange(10**6)}" for _ in range(20))]))
            for i in range(600)]
    rows += [(1000 + i, text) for i, text in rows[:50]]
    monkeypatch.setattr(substrings, "GROUP_WINDOWS", 500)
    monkeypatch.setattr(substrings, "SAMPLED", 4)
    blocks = substrings.named_blocks(documents(rows), 20).selectExpr("anchor", "length(hashes) / 6 as n")
    assert blocks.groupBy("anchor").sum("n").toDF("anchor", "n").agg({"n": "max"}).first()[0] <= 500
    got = {r.doc_id: (r.n_words, r.n_removed, r.text, r.kept_sha256) for r in remove_repeats(documents(rows), 20).collect()}
    assert got == brute_force(rows, 20)


def test_no_documents(documents):
    assert remove_repeats(documents([]), 20).collect() == []
