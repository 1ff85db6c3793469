"""Prepare a text corpus for training: identify languages, delete repeated passages,
keep one of each group of similar documents, and pack what is left into sequences.

Each stage is a function of (spark, docs, data_dir).  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language, line_dedup, packing, similar_texts
from tidepool.llm.jobs import tokenizer_file
from tidepool.llm.storage import stored

# Texts whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with it as their ``lang``.

    Texts that are null or have no letter go, and those that fit several languages
    alike.  Where nothing is labelled, there is nothing to learn from, and only texts
    without letters go.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY))
    told = found.select("doc_id", F.col("lang_pred").alias("told lang")).dropDuplicates(["doc_id"])
    return docs.join(told, "doc_id").withColumn("lang", F.col("told lang")).select(docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that were nothing else go."""
    cleaned = line_dedup.delete_repeated_lines(docs)
    left = (F.col("deleted") == 0) | F.col("text").rlike(r"\S")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones.

    Rows that repeat an id are one document and stay or go together.
    """
    kept = similar_texts.similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_identified),
    ("line dedup", delete_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
