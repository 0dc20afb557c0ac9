from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from brewlake.llm import bpe


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_match_the_library_and_texts_come_back(documents, tokenizer_file, monkeypatch):
    rng = random.Random(3)
    letters = "aeinrst  \n\t'd,.0159éßжд漢字🙂‍́  \x00\x1c"
    texts = [None, "", "   ", "it's I'LL  we've\r\n\r\n x", "a<|endoftext|><|endoftext|> b <|endoftext", "�", "ab" * 5000, " " * 999 + "x"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]
    library = Tokenizer.from_file(tokenizer_file)
    encoded = bpe.encode(documents(texts), tokenizer_file)
    rows = {r.doc_id: r for r in bpe.decode(encoded, tokenizer_file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == struct.pack(f"<{len(ids)}I", *ids) and rows[i].n_tokens == len(ids)
        assert rows[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_long_texts_are_cut_without_changing_ids(tokenizer_file, monkeypatch):
    rng = random.Random(8)
    text = "".join(rng.choices(["word", "'s", " ", "\n", "  \t", "12", "?!", "é", "<|endoftext|>"], k=4000))
    known = bpe.Vocabulary(tokenizer_file)
    whole = known.encode(text)
    monkeypatch.setattr(bpe, "BLOCK", 7)
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 5)
    assert bpe.Vocabulary(tokenizer_file).encode(text) == whole and known.decode(whole) == text


def test_bytes_that_are_not_text(spark, documents, tokenizer_file):
    part = Tokenizer.from_file(tokenizer_file).encode("漢").ids[:1]
    rows = spark.createDataFrame([(1, bytearray(struct.pack("<I", *part))), (None, bytearray()), (2, None)], "doc_id long, ids binary")
    got = {r.doc_id: r.text for r in bpe.decode(rows, tokenizer_file).collect()}
    assert got == {1: Tokenizer.from_file(tokenizer_file).decode(part), None: "", 2: None}
    assert bpe.encode(documents([]), tokenizer_file).collect() == []
    assert bpe.encode(documents([(None, "a"), (1, "a"), (1, "a")]), tokenizer_file).count() == 3
