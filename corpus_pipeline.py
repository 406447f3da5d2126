"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the stage before it kept. `run` applies all of
them, writing each stage's result to the cluster's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.llm import contamination, language, near_duplicates, repeated_passages, unigram_pieces
from roamcart.llm.tables import read_table, stored
from roamcart.llm.word_encoding import tokenizer_folder

NEAR_COPY_PERCENT = 80  # documents that share so much of their shingles count as copies


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in one of the labelled languages."""
    return language.keep_identified(docs, language.train(docs), language.letter_pairs(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_COPY_PERCENT)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from their documents."""
    left = repeated_passages.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts into pieces and check that they decode to the same texts."""
    return unigram_pieces.encode_pieces(docs, os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark items", remove_benchmark_items),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
