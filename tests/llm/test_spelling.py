from __future__ import annotations

import random
from collections import Counter

import pytest

from brewlake.llm import spelling as S


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_length=7, min_count=2, times=10):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_length and c >= min_count}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= times * n[w] else None for w, v in near.items()}
    root = lambda w: root(form[w]) if form[w] else w
    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def check(spark, words):
    rows = spark.createDataFrame([(w, 1, "clash") for w in words], "word string, n int, root string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in S.variant_forms(rows).collect()}
    assert got == expected(words)
    return got


def test_forms_match_comparing_all_words(spark, monkeypatch):
    rng = random.Random(9)
    words = [None, None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "x" * 5000, "x" * 5000, "x" * 5001, "x" * 5001]
    for _ in range(60):
        word = "".join(rng.choices("abcdeéß漢", k=rng.randrange(6, 11)))
        words += [word] * rng.choice([2, 30, 900])
        for _ in range(12):  # made-up misspellings, some of them of one another
            i = rng.randrange(len(word))
            word = rng.choice([word, word[:i] + word[i + 1:], word[:i] + rng.choice("abcé") + word[i + 1:], word[:i] + "b" + word[i:]])
            words += [word] * rng.choice([1, 2, 2, 40])
    words += ["lettering"] * 300 + ["lettering"] * 2 + ["letterin"] * 25 + ["lettrin"] * 2
    got = check(spark, words)
    assert got["lettrin"][4] == "lettering" and any(v[2] for v in got.values())


@pytest.mark.parametrize("words_a_class", [1_000_000, 20])
def test_large_blocks_are_compared_tile_by_tile(spark, monkeypatch, words_a_class):
    monkeypatch.setattr(S, "WORDS", words_a_class)
    monkeypatch.setattr(S, "TILE_WORDS", 5)
    monkeypatch.setattr(S, "PAIRS", 7)
    rng = random.Random(2)
    check(spark, ["".join(rng.choices("abe", k=rng.choice([7, 8]))) for _ in range(1500)])


def test_no_words(spark):
    check(spark, [])
    check(spark, [None, "once only"])
