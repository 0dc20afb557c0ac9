from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brewlake.llm.languages import GRAMS, UNKNOWN, LanguageModel, _blocks, _identified, _presence, identify, train
from brewlake.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    seen = document_languages(spark, folder).join(documents, "doc_id").where("lang is not null and lang_pred <> 'und'")
    right = seen.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert seen.where("score < 0 or score > 1").count() == 0
    assert right > 0.98


def test_odd_texts(spark, documents):
    table = documents([None, "", "12 — !", "ça va", "Ж", "hello there " * 2000]).withColumn("lang", F.lit("xx"))
    model = train(table, F.lit(True))
    rows = {r.doc_id: r.lang_pred for r in identify(table, model).collect()}
    assert rows == {0: UNKNOWN, 1: UNKNOWN, 2: UNKNOWN, 3: "xx", 4: "xx", 5: "xx"}
    nothing = train(table, F.lit(False))
    assert {(r.lang_pred, r.score) for r in identify(table, nothing).collect()} == {(UNKNOWN, 0.0)}
    assert identify(documents([]), model).collect() == []


def test_rare_languages_and_repeated_rows(spark):
    """Made-up languages: one has a hundredth of the rows, and the sample holds a tenth."""
    rows = [(i, f"the {i} dogs and the cats", "common") for i in range(2000)] + [(9000 + i, f"zwölf {i} Öxte über", "rare") for i in range(20)]
    table = spark.createDataFrame(rows + rows[-5:], "doc_id long, text string, lang string")
    model = train(table, F.lit(True), training_rows=200, rare_rows=15)
    assert model.languages == ["common", "rare"]
    got = identify(table, model).collect()
    assert len(got) == len(rows) + 5 and all(r.lang_pred == ("rare" if r.doc_id >= 9000 else "common") for r in got)


def test_kernel_counts_common_grams():
    texts = ["The cat sat.", "the dog sat!", "ÉTÉ été"]
    grams = [{t.encode()[i:i + n] for n in (1, 2, 3) for i in range(len(t.encode()) - n + 1)} for t in ("the cat sat ", "the dog sat ", "été été")]
    want = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in grams] for a in grams]
    marks = np.vstack([_presence(data, starts) for data, starts, _ in _blocks(pa.array(texts))])
    assert np.abs(marks @ marks.T - want).max() < 0.05  # grams may share a column


@pytest.mark.parametrize("texts", [["A short line of text."] * 10_000, ["Very long \u00c9t\u00e9. " * 2_000_000]], ids=["many", "long"])
def test_memory_is_bounded(texts):
    rng = np.random.default_rng(1)
    model = LanguageModel(["a", "b"], rng.random((GRAMS, 128), np.float32), rng.random((128, 2), np.float32))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    assert sum(b.num_rows for b in _identified(iter([batch]), model)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
