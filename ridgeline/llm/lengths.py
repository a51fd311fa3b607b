"""Exact histogram of encoded document lengths and the totals it answers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.encoding import byte_level_encoding, share_vocabulary
from ridgeline.session import ship_package

BUCKET_LENGTHS = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of documents of each encoded length: ``length``, ``documents``.

    Every row counts as a document; a null or empty text has length 0.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        for batch in batches:
            lengths = [len(encoding.encode_to_numpy(t.as_py() or "", allowed_special="all")) for t in batch["text"]]
            length, documents = np.unique(np.array(lengths, dtype=np.int64), return_counts=True)
            yield pa.record_batch({"length": length, "documents": documents.astype(np.int64)})

    counted = docs.select("text").mapInArrow(count, "length bigint, documents bigint")
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps of the corpus, one row per length that occurs.

    For a limit of ``length`` tokens: ``documents_over`` is the number of longer
    documents, ``share_within`` the share of documents that fit (so the
    smallest length with a share of q is the q-quantile), ``tokens_within``
    the tokens of the documents that fit, and ``truncated_tokens`` all tokens
    left when each document is cut at the limit.  ``documents`` counts the
    documents of exactly this length.

    Suffix sums run inside buckets of neighbouring lengths; a small table of
    bucket totals adds what lies in the longer buckets.
    """
    cells = (histogram.withColumn("tokens", F.col("length") * F.col("documents"))
             .withColumn("bucket", F.floor(F.col("length") / BUCKET_LENGTHS)))
    later = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    buckets = (cells.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
               .select("bucket",
                       F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                       F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                       F.sum("d").over(everything).alias("all_documents"),
                       F.sum("t").over(everything).alias("all_tokens")))
    longer = Window.partitionBy("bucket").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)

    def over(column: str, rest: str) -> Column:
        return F.coalesce(F.sum(column).over(longer), F.lit(0)) + F.col(rest)

    sums = (cells.join(buckets, "bucket")
            .withColumn("documents_over", over("documents", "later_documents"))
            .withColumn("tokens_within", F.col("all_tokens") - over("tokens", "later_tokens")))
    return sums.select(
        "length", "documents", "documents_over",
        ((F.col("all_documents") - F.col("documents_over")) / F.col("all_documents")).alias("share_within"),
        "tokens_within",
        (F.col("tokens_within") + F.col("length") * F.col("documents_over")).alias("truncated_tokens"))


def truncated_total(totals: DataFrame, limit: int) -> DataFrame:
    """Tokens left of the corpus when each document is cut at ``limit``, for any limit.

    ``totals`` comes from ``totals_by_limit``.  One row, ``truncated_tokens``; 0 for an empty corpus.
    """
    below = F.max(F.when(F.col("length") <= limit, F.struct("length", "tokens_within", "documents_over")))
    shortest = F.min_by(F.col("documents") + F.col("documents_over"), "length")
    return (totals.agg(below.alias("b"), shortest.alias("all_documents"))
            .select(F.coalesce(F.col("b.tokens_within") + F.lit(limit) * F.col("b.documents_over"),
                               F.lit(limit) * F.col("all_documents"), F.lit(0)).alias("truncated_tokens")))
