"""Importance resampling: draws documents that look like a target collection.

Every run of one or two words falls into a bucket by its checksum.  A
bucket's gain says how much commoner it is in the target than in the
documents, and a document's weight is the mean gain of its runs.  Adding
Gumbel noise to the weights and keeping the highest sums draws documents
without replacement, in proportion to their importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.storage import stored
from ridgeline.llm.words import split_words, sums_between, text_slices
from ridgeline.operators.numbering import dense_index
from ridgeline.session import ship_package

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7


def _checksums(texts: pa.Array, buckets: int) -> np.ndarray:
    return np.array([zlib.crc32(t) for t in texts.cast(pa.large_binary()).to_pylist()], dtype=np.int64) % buckets


def word_buckets(words: pa.Array, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, bucket of each word with the next one, and whether both are in one text.

    Words become dictionary indices.  An index and the one shifted by a place
    form a pair, and only distinct words and pairs are hashed.
    """
    coded = words.dictionary_encode()
    index = coded.indices.to_numpy().astype(np.int64)
    known = len(coded.dictionary)
    pairs = pa.array(index[:-1] * known + index[1:]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(known, 1))
    joined = pc.binary_join_element_wise(coded.dictionary.take(pa.array(first)), coded.dictionary.take(pa.array(second)),
                                         pa.scalar(" ", coded.dictionary.type))
    inside = np.ones(max(len(words) - 1, 0), dtype=bool)
    edges = offsets[1:-1]
    inside[edges[(edges > 0) & (edges < len(words))] - 1] = False
    return (_checksums(coded.dictionary, buckets)[index],
            _checksums(joined, buckets)[pairs.indices.to_numpy()], inside)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.

    Tasks add up their own rows first, so at most ``buckets`` rows leave a
    task and reach the driver.
    """
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in text_slices(batches):
            single, double, inside = word_buckets(*split_words(batch["text"]), buckets)
            total += np.bincount(single, minlength=buckets) + np.bincount(double[inside], minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of one or two words) and ``weight`` of every document."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            single, double, inside = word_buckets(words, offsets, len(gain))
            values = gain[single]
            values[:-1] += np.where(inside, gain[double], 0)
            n_words = np.diff(offsets)
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = sums_between(values, offsets) // np.maximum(n_features, 1)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def with_noise(weights: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``score``: the weight plus Gumbel noise that only ``seed`` and ``doc_id`` decide (a null id is an empty text)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draws ``percent`` of the documents that have ``min_words`` words, preferring those that resemble ``target``.

    Returns every row of ``docs`` as ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1 for the highest score, ties to the
    smaller ``doc_id``, null where the document is not drawn.  A null text has
    no words and weight 0, repeated rows are documents of their own, and an
    empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scores = stored(with_noise(importance_weights(docs, gains), seed))
    able = F.col("n_words") >= min_words
    drawn = scores.where(able).count() * percent // 100
    ordered = dense_index(scores.withColumn("_short", ~able).withColumn("_from_top", -F.col("score")),
                          ["_short", "_from_top", "doc_id"], "_place")
    return ordered.select("doc_id", "n_words", "n_features", "weight", "score",
                          F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))
