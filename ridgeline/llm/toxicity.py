"""Toxicity scores from a linear classifier over character n-grams.

Features are the character n-grams present in a text, scaled by their naive
Bayes log-count ratio: how much likelier an n-gram occurs in toxic documents
than in others.  A logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.shingles import slices
from ridgeline.llm.storage import stored
from ridgeline.session import ship_package

ORDERS = (3, 4, 5)
SAMPLE_DOCUMENTS = 20_000
FEATURES = 4096
SLICE_CHARACTERS = 1 << 19
SCORED_CHARACTERS = 1 << 17
_KEY_BITS = 44
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted features (sorted n-gram keys), their weights, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of a toxic text, from 0 to 1; the prior for a text without features."""
        document, feature = present_features(texts, self.keys)
        total = np.bincount(document, self.weights[feature], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def ngram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 44-bit key of every character n-gram, letters in lower case.

    Texts are padded, so n-grams at their edges count as such.
    """
    gap = "\0" * max(ORDERS)
    joined = gap.join([*(t.lower().replace("\0", " ") for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    # Number of the text: each run of padding ends one.
    ends = np.flatnonzero((codes[:-1] != 0) & (codes[1:] == 0)) if len(codes) else codes
    filled = np.array([i for i, t in enumerate(texts) if t], dtype=np.int64)
    hashed, documents, keys = codes, [], []
    for order in range(2, max(ORDERS) + 1):
        size = len(codes) - order + 1
        if size <= 0:
            break
        hashed = (hashed[:size] + np.uint64(order)) * _MULTIPLIER + codes[order - 1:]
        if order in ORDERS:
            mixed = (hashed ^ (hashed >> np.uint64(29))) * _MULTIPLIER
            inside = np.flatnonzero(codes[:size] != 0)
            documents.append(filled[np.searchsorted(ends, inside)])
            keys.append(mixed[inside] >> np.uint64(64 - _KEY_BITS))
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(documents), np.concatenate(keys)


def text_slices(texts: list[str], characters: int = SLICE_CHARACTERS) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``characters`` characters together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def present_features(texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, feature) pair once, for the sorted feature ``keys`` present in a text."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # A table over the keys' low bits rules out nearly all other n-grams.
    possible = np.zeros(1 << 20, dtype=bool)
    possible[keys & np.uint64(0xFFFFF)] = True
    pairs = [np.empty(0, np.int64)]
    for start, end in text_slices(texts, SCORED_CHARACTERS):
        document, key = ngram_keys(texts[start:end])
        near = possible[key & np.uint64(0xFFFFF)]
        document, key = document[near], key[near]
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = keys[place] == key
        pairs.append(np.unique((document[found] + start) * len(keys) + place[found]))
    return np.divmod(np.concatenate(pairs), len(keys))


def count_ngrams(sample: DataFrame) -> DataFrame:
    """Toxic and other documents that hold each n-gram: ``key``, ``toxic``, ``other``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch["text"].to_pylist(), np.array(batch["toxic"].to_pylist(), dtype=bool)
            for start, end in text_slices(texts):
                document, key = ngram_keys(texts[start:end])
                once = np.unique((key << np.uint64(64 - _KEY_BITS)) | document.astype(np.uint64))
                key = once >> np.uint64(64 - _KEY_BITS)
                flag = toxic[start:end][(once & np.uint64((1 << (64 - _KEY_BITS)) - 1)).astype(np.int64)]
                first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
                total = np.diff(np.r_[first, len(key)])
                hits = np.add.reduceat(flag.astype(np.int64), first) if len(first) else total
                yield pa.record_batch({"key": key[first].view(np.int64), "toxic": hits, "other": total - hits})

    counted = sample.select("text", "toxic").mapInArrow(count, "key bigint, toxic bigint, other bigint")
    return counted.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit_logistic(document: np.ndarray, feature: np.ndarray, ratio: np.ndarray, toxic: np.ndarray,
                 penalty: float = 1e-2, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights per feature and intercept of an L2-regularised logistic regression.

    Feature values are the log-count ratios.  Accelerated gradient descent on
    the average loss; the step comes from the largest curvature, found by
    power iteration.
    """
    rows, size = len(toxic), len(ratio)
    value = ratio[feature]
    direction, curvature = np.full(size, size ** -0.5), 1.0
    for _ in range(15):
        image = np.bincount(document, direction[feature] * value, minlength=rows)
        direction = np.bincount(feature, image[document] * value, minlength=size) / rows
        curvature = max(float(np.linalg.norm(direction)), 1e-9)
        direction = direction / curvature
    weights = ahead = np.zeros(size)
    intercept = ahead_intercept = float(np.log((toxic.sum() + 1) / (rows - toxic.sum() + 1)))
    step = 4 / (1.2 * curvature + 1)
    for i in range(steps):
        total = np.bincount(document, ahead[feature] * value, minlength=rows) + ahead_intercept
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) / rows
        slope = np.bincount(feature, error[document] * value, minlength=size) + penalty / rows * ahead
        new, new_intercept = ahead - step * slope, ahead_intercept - step * error.sum()
        momentum = i / (i + 3)
        ahead, ahead_intercept = new + momentum * (new - weights), new_intercept + momentum * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return weights * ratio, float(intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column, sample_documents: int = SAMPLE_DOCUMENTS,
                 features: int = FEATURES) -> ToxicityModel:
    """Fits the classifier on labelled documents for which ``train`` (over ``doc_id``) holds.

    At most about ``sample_documents`` labelled documents are used, picked by a
    hash of their id; this bounds the fit whatever the corpus.  An id labelled
    more than once counts as toxic if any label says so; null labels and null
    texts are left out.  The ``features`` n-grams that tell the classes apart
    best enter the regression.  Without labelled documents of both classes the
    model scores every text with the smoothed share of toxic labels.
    """
    ship_package(docs.sparkSession)
    known = (labels.where(F.col("toxic").isNotNull() & train).groupBy("doc_id")
             .agg(F.max("toxic").cast("boolean").alias("toxic")))
    share = sample_documents / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    # Sent to all tasks: there are about ``sample_documents`` of these ids, whatever the corpus.
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not other:
        prior = float(np.log((toxic + 1) / (other + 1)))
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior)
    log_ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    told = F.abs(log_ratio) * F.abs(F.col("toxic") / toxic - F.col("other") / other)
    chosen = (count_ngrams(sample).where(F.col("toxic") + F.col("other") >= 3)
              .select("key", log_ratio.alias("ratio"), told.alias("told"))
              .orderBy(F.desc("told"), "key").limit(features).select("key", "ratio").toPandas().sort_values("key"))
    keys, ratio = chosen["key"].to_numpy().astype(np.uint64), chosen["ratio"].to_numpy()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, feature = present_features(batch["text"].to_pylist(), keys)
            ends = np.cumsum(np.bincount(document, minlength=len(batch)))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(feature, pa.int32()))
            yield pa.record_batch([batch["toxic"], lists], names=["toxic", "features"])

    rows = sample.mapInArrow(extract, "toxic boolean, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    feature = np.asarray(lists.flatten())
    document = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    weights, intercept = fit_logistic(document, feature, ratio, np.asarray(rows["toxic"]).astype(float))
    return ToxicityModel(keys, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, to every row; null and empty texts get the score of an empty text.

    All input columns are kept; one called ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            scores = [model.score(texts.slice(start, end - start).to_pylist()) for start, end in slices(texts)]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))], names=[*batch.schema.names, "toxicity"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{fields}toxicity double")
