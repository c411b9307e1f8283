"""One report per operator over the tables of a data folder.

Every function takes (spark, data_dir) and returns a DataFrame with a row for
each document, query vector or piece. Vocabulary files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import credentials, language, licences, mixing, neighbours, ngrams, packing, quality, search, similar, toxicity
from ledgerline.llm.tables import fold


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known one."""
    docs = _documents(spark, data_dir)
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out), vocabulary_file("byte_bpe_50k.tiktoken"))
    found = language.identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = _documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet"))
    found = toxicity.score_toxicity(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    mixed, _ = mixing.mix_sources(_documents(spark, data_dir))
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, and a checksum of its ids."""
    pieces = packing.token_pieces(_documents(spark, data_dir), vocabulary_file("word_bpe_49k.json"))
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar.similar_documents(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, repetition and stop-word measures of every document, and whether it keeps to the rules."""
    return quality.judge_quality(_documents(spark, data_dir), ["doc_id"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a trigram model of six sevenths of them."""
    return ngrams.score_texts(_documents(spark, data_dir), fold("doc_id", 7) == 2)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(_documents(spark, data_dir), ["doc_id"]).drop("spans")


def document_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and parts of credentials in every document: how many, and where."""
    found = credentials.scan_credentials(_documents(spark, data_dir), ["doc_id"])
    counts = [credentials.count_part(F.col("strong"), name).alias(f"n_{name}") for name in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, F.sha2(credentials.spans_text(F.col("strong")), 256).alias("base_sha256"), credentials.spans_text(F.col("spans")).alias("spans")
    )
