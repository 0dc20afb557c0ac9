from __future__ import annotations

import numpy as np
import pytest

from brewlake.llm import vectors
from brewlake.llm.vectors import near_vectors


def brute_force(rows, threshold):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    near = {i: {j for j, w in usable.items() if i in usable and j != i
                and usable[i] @ w / np.linalg.norm(usable[i]) / np.linalg.norm(w) >= threshold} for i, _ in rows}
    low = {i: i for i, _ in rows}
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in low}
    return {i: (len(near[i]), low[i], low[i] == i) for i in low}


@pytest.mark.parametrize("block", [4096, 16])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 16))
    rows = [(i, (centres[i % 9] * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.25).tolist()) for i in range(250)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    rows += [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [1.0, None]), (405, [float("inf")] * 16)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, node string")
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame, 0.95).collect()}
    want = brute_force(rows, 0.95)
    assert sum(n for n, _, _ in want.values()) > 500
    assert got == want


def test_vectors_without_an_id_take_no_name_from_their_group(spark):
    rng = np.random.default_rng(4)
    rows = []
    for group in range(8):
        centre = rng.normal(size=16)
        near = [(centre + rng.normal(size=16) * 0.01).tolist() for _ in range(6)]
        rows += [(None if k < 3 else 10 * group + k, v) for k, v in enumerate(near)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).collect()
    assert sorted(r.vec_id for r in got if r.kept) == [10 * group + 3 for group in range(8)]
    assert {(r.n_links, r.component_id % 10) for r in got} == {(5, 3)} and len(got) == 48


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors(empty).collect() == []
