from __future__ import annotations

import os
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline


def test_every_stage_takes_what_the_last_one_kept(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        if name != "packing":
            assert docs.columns == columns
            kept = docs.count()
            assert rows * 0.5 < kept <= rows and (kept < rows or name in ("personal_data", "toxicity"))
            rows = kept
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == docs.count() and result.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_packing_gives_the_tokens_of_every_document(spark, data_root, documents):
    texts = ["", None, "a b c " * 3000, *(f"made up text number {i}" for i in range(30))]
    encode = Tokenizer.from_file(corpus_pipeline.tokenizer_file()).encode
    found = defaultdict(dict)
    for row in corpus_pipeline.pack_sequences(spark, documents(texts), data_root).collect():
        assert len(row.ids) == sum(row.length) <= 4096
        at = 0
        for doc, piece, length in zip(row.doc_id, row.piece, row.length):
            found[doc][piece] = row.ids[at:at + length]
            at += length
    assert {d: sum((p[i] for i in range(len(p))), []) for d, p in found.items()} == {
        i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
