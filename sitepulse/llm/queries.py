"""The corpus operators applied to whole tables of a folder.

Every function takes a session and the folder that holds the tables. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import (
    fingerprints,
    html_text,
    language_id,
    language_model,
    lines,
    mixing,
    near_dedup,
    nearest,
    packing,
    passages,
    quality,
    ranked_search,
    vector_codes,
)
from sitepulse.llm.storage import read_table


def _remainder(divisor: int) -> Column:
    """Fixed folds of the documents: CRC-32 of the id's digits, by remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    scores = quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                   _remainder(3) != 1)
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return passages.passage_report(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return mixing.mix(read_table(spark, folder, "documents"), cut_last=True).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return lines.without_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of training."""
    scores = language_model.score_texts(read_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"),
                                        _remainder(7) != 2)
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    found = language_id.identify(read_table(spark, folder, "documents"), _remainder(5) != 0)
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codebook entries, with the error that this leaves."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"))
