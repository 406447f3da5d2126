"""Exact token counts for every context limit, from a histogram of document lengths.

Documents are counted by their encoded length. Running sums over that histogram,
which has a row for each length that occurs, answer what a training run would see
at any limit without encoding anything again.

A null text has length 0.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.llm.tables import read_table
from roamcart.llm.token_files import PART_BYTES, encoder_of
from roamcart.llm.word_encoding import tokenizer_folder
from roamcart.llm.words import sliced


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`length` in tokens and `documents` of that length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            for part in sliced(batch, "text", PART_BYTES):
                lengths, n = np.unique(np.diff(encoder.encode(part.column("text"))[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(n)], ["length", "documents"])

    return (docs.select("text").mapInArrow(count, "length bigint, documents bigint")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """What each length would give as a context limit.

    For every `length` that occurs: its `documents`; `longer_documents` and
    `longer_tokens` of the documents beyond it; `total_tokens` of all documents;
    `truncated_tokens`, the total if every document were cut to `length`; and
    `quantile`, the share of documents that are not longer. Between two lengths
    the truncated total grows by the longer documents for each further token.
    """
    # One row a length: the histogram is small however many documents there are.
    after = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    sums = histogram.select(
        "length", "documents",
        F.coalesce(F.sum("documents").over(after), F.lit(0)).alias("longer_documents"),
        F.coalesce(F.sum(tokens).over(after), F.lit(0)).alias("longer_tokens"),
        F.sum(tokens).over(every).alias("total_tokens"),
        F.sum("documents").over(every).alias("all_documents"))
    return sums.select(
        "length", "documents", "longer_documents", "longer_tokens", "total_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("length"))
        .alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"))


def token_totals(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return totals_by_limit(length_histogram(read_table(spark, source_dir, "documents"),
                                            tokenizer or os.path.join(tokenizer_folder(), "byte_bpe_50k.json")))
