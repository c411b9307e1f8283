"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept and writes its result
to the shared work folder, where the next one reads it. Run it with
``run(spark, data_dir)``; ``data_dir`` holds the tables documents and labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import language, mixing, packing, similar, toxicity
from ledgerline.llm.queries import vocabulary_file
from ledgerline.llm.tables import kept


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, doesn't call toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    own = docs.select(F.struct(*docs.columns).alias("own"), "text")
    return toxicity.score_toxicity(own, model, ["own"]).where("predicted = 0").select("own.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters in which one of the corpus' languages is likelier than all others together."""
    model = language.fit_languages(docs, vocabulary_file("byte_bpe_50k.tiktoken"))
    own = docs.select(F.struct(*docs.columns).alias("own"), "text")
    found = language.identify_languages(own, model, ["own"])
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select("own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word sequences agree to 80 percent or more."""
    return similar.one_of_each(docs, percent=80, words=5)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of each source up to its share of the mix, some of them repeatedly."""
    _, cuts = mixing.mix_sources(docs)
    return mixing.take(docs, cuts)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 4096 tokens that hold every document."""
    return packing.sequences(packing.pack(packing.token_pieces(docs, vocabulary_file("word_bpe_49k.json"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
