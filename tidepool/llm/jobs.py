"""Runs the operators over exported tables: functions of (spark, data_dir).

Tokenizer files are looked for in the folder that the environment variable
TOKENIZER_DIR names unless one is passed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, chat, embedding_dedup, language, line_dedup, lm_scoring, packing, piece_bpe, similar_texts, vector_search, warc, whitening
from tidepool.llm.storage import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, by default, in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int):
    """The fold of a document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back, one row of sizes and digests each.

    Equal digests of turns and of what the loss mask covers show that formatting
    lost nothing and marks every assistant turn once.
    """
    windows = chat.read_windows(chat.format_conversations(turns))
    whole = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("tokens_before", "turns", "targets"))).alias("w"),
        F.sum(F.length("text")).alias("formatted_chars"), F.count("*").alias("n_windows"))
    turns_read = F.flatten(F.col("w.turns"))
    as_text = F.array_join(F.transform(turns_read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join(F.flatten(F.col("w.targets")), "")
    return whole.select(
        "conv_id", F.size(turns_read).cast("long").alias("n_turns"),
        F.sha2(as_text.cast("binary"), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "n_windows")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of the fit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(id_remainder(3) != 1))
    return (language.identify_languages(docs, model)
            .select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents"), vocabulary)
    return _token_digests(bpe.decode_ids(encoded, vocabulary))


def _token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_bpe.encode_texts(_table(spark, data_dir, "documents"), model)
    return _token_digests(piece_bpe.decode_ids(encoded, model))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list what is read back from them."""
    folder = shared_folder(spark, "warc")
    archives = warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/written")
    index = warc.normalise_archives(archives, f"{folder}/normalised")
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are near duplicates of each other."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return similar_texts.similar_documents(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of the model."""
    return lm_scoring.score_texts(_table(spark, data_dir, "documents"), id_remainder(7) == 2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each."""
    vectors = whitening.whole_numbers(_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(vectors, components=16)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("*", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
            .select(columns))
