from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from brewlake.llm.simhash import PARTS, _pairs_by_blocks, agreeing_blocks, block_cost, fingerprint_links, near_duplicates
from brewlake.operators.components import connected_components


def simhash(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(marks, bits):
    label = dict(enumerate(range(len(marks))))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(5)
    base = [[f"{rng.choice('aàBc')}{rng.randrange(99)}" for _ in range(300)] for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "TWO\twords", "É x y z", "x " * 700]
    for words in base:
        for _ in range(5):
            copy = list(words)
            copy[rng.randrange(300)] = "changed"
            texts.append(rng.choice(["  ", "\n"]).join(copy))
    marks = [simhash(t, 4) for t in texts]
    rows = near_duplicates(documents(texts), 4, 4).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(marks))
    assert {r.doc_id: r.component_id for r in rows} == components(marks, 4)
    assert near_duplicates(documents([]), 4, 4).collect() == []


def test_anchors_bring_all_near_fingerprints_together(spark):
    rng = random.Random(1)
    marks = [rng.getrandbits(64) for _ in range(60)]
    for m in marks[:60]:
        for n in range(1, 7):
            marks.append(m ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    for bits in (0, 2, 4, 6):
        table, want = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"), components(marks, bits)
        for links in (fingerprint_links(table, bits), fingerprint_links(table, bits, cell_rows=2)):  # whole cells, and shares of them
            got = {r.node: r.component for r in connected_components(links).collect()}
            assert {i: got.get(i, i) for i in range(len(marks))} == want


def test_blocks_of_bits_find_every_near_pair():
    rng = random.Random(2)
    marks = [rng.getrandbits(64) for _ in range(100)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(64), n)) for m in marks for n in range(7)]
    array = np.array(marks, np.uint64)
    for bits in (0, 3, 4, 6):
        want = {(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= bits}
        for (shift, width), agreeing in zip(PARTS, (1, 2, 3)):
            found = _pairs_by_blocks(array, shift, width, bits, agreeing)
            assert {(max(p), min(p)) for a, b in found for p in zip(a.tolist(), b.tolist())} == want


def test_comparisons_grow_slower_than_the_square():
    cost = [block_cost(n, 4, agreeing_blocks(n, 4)) for n in (10_000, 100_000, 1_000_000, 10_000_000)]
    assert all(b < 25 * a for a, b in zip(cost, cost[1:]))


def test_repeated_rows_and_missing_ids(documents):
    rows = near_duplicates(documents([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "q r s")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]
