from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from brewlake.llm.packing import pack, token_pieces, training_sequences


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_and_sequences_rebuild_every_text(documents, tokenizer_file):
    rng = random.Random(4)
    texts = [None, "", "  ", "don't STOP<|endoftext|>now", "é ́x\x85y\xa0z ΑΣ", "A\x1cb İ 12345", "a\x01b \x01 ā", "x " * 300]
    texts += [" ".join(rng.choices(["lorem", "Ipsum's", "dolör,", "7%", "\n"], k=rng.randrange(90))) for _ in range(80)]
    encode = Tokenizer.from_file(tokenizer_file).encode
    want = {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    packed = pack(token_pieces(documents(texts), tokenizer_file, 64, with_ids=True), 64).checkpoint()
    rows, ids = packed.collect(), {r.sequence_id: r.ids for r in training_sequences(packed).collect()}
    found, taken = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.sequence_id][r.offset:r.offset + r.length]
        assert r.start == len(found[r.doc_id]) == 64 * r.piece and part == r.ids
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        found[r.doc_id] += part
        taken[r.sequence_id] += r.length
    assert dict(found) == want
    assert all(taken[s] == len(x) <= 64 for s, x in ids.items())
    assert len(ids) <= 1.05 * sum(map(len, want.values())) / 64 + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(spark, rule):
    rows = [(i, 0, 0, 1 + i * 37 % 90, i, "x") for i in range(400)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long, text string")
    bins = defaultdict(list)
    for r in pack(pieces, 100, max_documents=3, max_attention=8100, rule=rule).collect():
        bins[r.sequence_id].append(r.length)
    assert sum(map(len, bins.values())) == 400
    assert all(sum(b) <= 100 and len(b) <= 3 and sum(x * x for x in b) <= 8100 for b in bins.values())


def test_token_ids_stay_out_of_python_while_packing(spark):
    rows = [(i, 0, 0, 1 + i * 37 % 90, i, [i] * (1 + i * 37 % 90)) for i in range(400)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    packed = pack(pieces, 100)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and re.search(r"ArrowEvalPython \[place\(_group#\d+, length#\d+L\)", plan)
    places = {r.doc_id: (r.sequence_id, r.offset, r.ids) for r in packed.collect()}
    assert {i: x[2] for i, x in places.items()} == {r[0]: r[5] for r in rows}
    taken = defaultdict(list)
    for r in packed.where("doc_id % 2 = 0 and length > 9").collect():  # a later filter must not move any piece
        taken[r.sequence_id] += range(r.offset, r.offset + r.length)
    for sequence, offset, ids in places.values():
        taken[sequence] += [] if ids[0] % 2 == 0 and len(ids) > 9 else range(offset, offset + len(ids))
    assert all(sorted(x) == list(range(len(x))) for x in taken.values())


def test_no_documents(documents, tokenizer_file):
    assert pack(token_pieces(documents([]), tokenizer_file, 64), 64).collect() == []
