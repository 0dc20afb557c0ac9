"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import (
    bpe,
    decontamination,
    languages,
    licenses,
    packing,
    pages,
    personal,
    search,
    simhash,
    substrings,
    toxicity,
    vectors,
)
from brewlake.llm.samples import held_out
from brewlake.session import checkpoint_root
from brewlake.sources.tables import read_table

#: Tokens of one training sequence.
SEQUENCE_TOKENS = 4096
#: Words of a SimHash shingle, and bits in which near-duplicates may differ.
SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # fails early where the cluster names no shared folder
    return read_table(spark, data_dir, name)


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and how much of it."""
    return decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the tokenised documents and their places in sequences of ``SEQUENCE_TOKENS`` tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once 20-word passages that stood earlier are cut out."""
    return substrings.remove_repeats(_table(spark, data_dir, "documents"), 20).drop("text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.95, and the one of each group to keep."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), 0.95)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in a few bits at most."""
    marks = simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return marks.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    documents = _table(spark, data_dir, "documents")
    model = languages.train(documents, ~held_out(4, 2))
    return languages.identify(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.train(documents, _table(spark, data_dir, "labels").where(~held_out(5, 0)))
    return toxicity.score(documents.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(_table(spark, data_dir, "pages"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licenses.license_matches(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the well-formed spans, and all spans.

    Spans read ``kind:start:end``, joined by commas in the order of kinds, then of starts.
    """
    found = personal.personal_data(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.FORMS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.concat("base", "found")).alias("spans"))


def documents_for_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark passage."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-pair tokens and back: the number of tokens, and digests of ids and decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
