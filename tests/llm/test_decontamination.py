from __future__ import annotations

import random
import tracemalloc

import numpy as np

from brewlake.llm import decontamination
from brewlake.llm.decontamination import benchmark_leaks, drop_leaking


def passages(rng, n, words):
    """Invented sentences."""
    return [" ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(3000)}" for _ in range(words)) for _ in range(n)]


def test_copies_and_rewordings_are_found_and_others_left(spark, documents):
    rng = random.Random(8)
    items = passages(rng, 12, 20) + passages(rng, 6, 60) + [None, "", "short one"]
    texts, want = [None, "", " . "], set()
    for i, item in enumerate(items[:18]):
        reworded = item.split()
        for k in range(0, len(reworded), 6):
            reworded[k] = "other"
        half = " ".join(item.split()[:len(item.split()) // 2])
        for copy in (item, item.upper().replace(" ", " ** "), " ".join(reworded), half):
            if copy != half:
                want.add((len(texts), i))
            texts.append(" ".join([*passages(rng, 1, rng.randrange(150)), copy, *passages(rng, 1, 80)]))
    texts += passages(rng, 40, 300)
    benchmark = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(items)] + [(None, "x y z", "")], "item_id long, text string, doc_id string")
    table = documents(texts)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(table, benchmark).collect()} == want
    kept = drop_leaking(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_long_passages_are_found_whole_and_reworded(spark, documents):
    rng = random.Random(5)
    items = [passages(rng, 1, n)[0] for n in (70, 100, 150, 200, 400, 1000) for _ in range(3)]
    texts, want = [], set()
    for i, item in enumerate(items):
        reworded = " ".join("other" if k % 3 == 0 else w for k, w in enumerate(item.split()))
        third = " ".join(item.split()[:len(item.split()) // 3])
        for copy in (item, reworded, third):
            if copy != third:
                want.add((len(texts), i))
            texts.append(" ".join([*passages(rng, 1, rng.randrange(150)), copy, *passages(rng, 1, 80)]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents(texts), benchmark).collect()} == want


def test_a_given_answer_must_be_there(spark, documents):
    question = " ".join(f"q{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, question, "forty two")], "item_id long, text string, answer string")
    rows = benchmark_leaks(documents([question + " forty two", question + " seven"]), benchmark).collect()
    assert [r.doc_id for r in rows] == [0]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert benchmark_leaks(documents(["a b c d e"]), none).collect() == []
    assert benchmark_leaks(documents([]), some).collect() == []


def test_texts_full_of_known_words_take_little_memory():
    rng = np.random.default_rng(3)
    latent, number = rng.normal(size=(500, 256)).astype(np.float32), rng.integers(0, 500, 100_000)
    head = np.flatnonzero(np.append(True, rng.random(len(number) - 1) < 0.1))
    want = np.add.reduceat(latent[number], head, axis=0)
    tracemalloc.start()
    got = decontamination._sums(latent, number, head)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got == want).all() and peak < want.nbytes + latent[number].nbytes / 3
