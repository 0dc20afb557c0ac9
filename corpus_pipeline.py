"""Cleaning and packing of a text corpus for training, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``, where ``docs``
is what the stage before it kept, in the columns of the ``documents`` table, and
``data_dir`` the folder with the other tables. ``run`` applies them all.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import decontamination, packing, personal, simhash, toxicity
from brewlake.llm.queries import FINGERPRINT_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, tokenizer_file
from brewlake.session import checkpoint_root
from brewlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't call toxic."""
    checkpoint_root(spark)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Rows that share an id stay or go together; those without an id stay.
    """
    checkpoint_root(spark)
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_BITS)
    copies = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    checkpoint_root(spark)
    return decontamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, with personal data replaced by marks."""
    checkpoint_root(spark)
    return personal.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: token ids of all documents, and which pieces of documents each sequence holds."""
    checkpoint_root(spark)
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS, with_ids=True)
    return packing.training_sequences(packing.pack(pieces, SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives.

    Each stage's result is written to a new folder under ``spark.checkpoint.dir`` and read
    again, so a lost executor never sets the run back further than one stage. A folder is
    deleted once the next stage is done; the last one stays for the caller.
    """
    root = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs, before = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        folder = f"{root}/{name}"
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        before = folder
    return docs
