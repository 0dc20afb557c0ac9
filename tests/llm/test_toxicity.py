from __future__ import annotations

import os

from pyspark.sql import functions as F

from brewlake.llm.queries import toxicity_scores
from brewlake.llm.toxicity import score, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null")
    counts = {(r.toxic, r.predicted): r["count"] for r in seen.groupBy("toxic", "predicted").count().collect()}
    # About 360 toxic documents to learn from, spread over four languages.
    assert counts[1, 1] >= 0.75 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_odd_rows(spark, documents):
    bad = "you gloomp person"  # invented insult
    texts = [None, "", "!!", *[f"{bad} {i}" if i % 3 == 0 else f"a kind{i} word" for i in range(600)], "x " * 5000]
    table = documents(texts).withColumn("_raw", F.lit(1)).withColumn("prediction", F.lit("clash"))
    rows = [(i, int(bool(t) and "gloomp" in t)) for i, t in enumerate(texts)] + [(None, 1), (5, None), (9999, 1), (4, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    model = train(table, labels)
    scored = score(table, model, "score")
    assert sorted(scored.columns) == sorted(table.columns)
    got = {r.doc_id: r.score >= 0.5 for r in scored.collect()}
    assert got == {i: bool(t) and "gloomp" in t for i, t in enumerate(texts)}
    assert score(documents([]), model).collect() == []
    unlearned = train(table, labels.where("toxic = 0"))
    assert {r.toxicity for r in score(table, unlearned).collect()} == {0.0}
