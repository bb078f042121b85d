"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All but the last return the
columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import lines, mixing, near_dedup, packing, quality
from sitepulse.llm.storage import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from all labels."""
    scores = quality.score_quality(docs, read_table(spark, folder, "labels"), F.lit(True))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of lines that repeat, exactly or nearly."""
    kept = lines.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs, percent=80)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources towards their target weights; documents may repeat."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_lines),
    ("near dedup", one_of_each),
    ("source mixing", weighted_sources),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
