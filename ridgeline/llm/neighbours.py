"""Approximate nearest neighbours through learned partitions.

A sample's neighbour graph is cut into parts of equal size with few neighbours
apart, a small classifier learns which part a vector belongs to, and each
query searches only the parts the classifier finds most probable.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ridgeline.session import checkpoint_root, ship_package

SAMPLE_VECTORS = 8_192
LEVELS = 5
GRAPH_NEIGHBOURS = 16
RECALL = 0.95
CHECKED_VECTORS = 512
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


@dataclass(frozen=True)
class PartitionClassifier:
    """Two-layer network that gives each part a logit for a vector; ``probes`` is how many parts a query searches."""

    mean: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    probes: int = 1

    def ranked(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` most probable parts of each vector, best first."""
        unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        logits = np.maximum((unit - self.mean) @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias
        return np.argsort(-logits, axis=1, kind="stable")[:, :probes]


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Row numbers of each vector's nearest others by inner product."""
    found = np.empty((len(vectors), neighbours), dtype=np.int64)
    for start in range(0, len(vectors), 1024):
        score = vectors[start:start + 1024] @ vectors.T
        score[np.arange(len(score)), np.arange(start, start + len(score))] = -np.inf
        found[start:start + len(score)] = np.argpartition(-score, neighbours - 1, axis=1)[:, :neighbours]
    return found


def balanced_parts(graph: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """Cuts a neighbour graph into ``2 ** levels`` parts of equal size with few edges between them.

    Each part is halved at the median of a vector that varies slowly along
    its edges, found by averaging random values over neighbours.
    """
    random = np.random.default_rng(seed)
    parts = np.zeros(len(graph), dtype=np.int64)
    for _ in range(levels):
        same = parts[graph] == parts[:, None]
        degree = np.maximum(same.sum(axis=1), 1)
        sizes = np.maximum(np.bincount(parts), 1)
        slow = random.standard_normal(len(graph))
        for _ in range(60):
            spread = (slow[graph] * same).sum(axis=1) / degree
            back = np.bincount(graph.ravel(), (slow[:, None] * same / degree[:, None]).ravel(), minlength=len(graph))
            slow = slow + spread + back
            slow -= (np.bincount(parts, slow, minlength=len(sizes)) / sizes)[parts]
            slow /= max(np.abs(slow).max(), 1e-300)
        order = np.lexsort((slow, parts))
        rank = np.empty(len(graph), dtype=np.int64)
        rank[order] = np.arange(len(graph)) - np.r_[0, np.cumsum(sizes)[:-1]][parts[order]]
        parts = 2 * parts + (rank >= (sizes[parts] + 1) // 2)
    return parts


def fit_classifier(vectors: np.ndarray, parts: np.ndarray, width: int = 128, steps: int = 400,
                   seed: int = 0) -> PartitionClassifier:
    """Trains the network on unit vectors and their parts (cross-entropy, Adam, full batches)."""
    random = np.random.default_rng(seed)
    mean, count = vectors.mean(axis=0), int(parts.max(initial=0)) + 1
    x = (vectors - mean).astype(np.float32)
    shapes = [(x.shape[1], width), (width,), (width, count), (count,)]
    weights = [(random.standard_normal(s) * (2 / s[0]) ** 0.5 * (len(s) > 1)).astype(np.float32) for s in shapes]
    weights[0] *= 1 / max(float(x.std()) * x.shape[1] ** 0.5, 1e-9)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        hidden = np.maximum(x @ weights[0] + weights[1], 0)
        logits = hidden @ weights[2] + weights[3]
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(x)), parts] -= 1
        error /= len(x)
        below = (error @ weights[2].T) * (hidden > 0)
        slopes = [x.T @ below, below.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for w, m, v, g in zip(weights, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return PartitionClassifier(mean, *(w.astype(np.float64) for w in weights))


def probes_for_recall(classifier: PartitionClassifier, sample: np.ndarray, graph: np.ndarray, recall: float) -> int:
    """Fewest parts to search so that a ``recall`` share of neighbours lies in them, measured on the rows of ``graph``.

    ``graph`` holds the true neighbours, in ``sample``, of its last rows.
    """
    home = classifier.ranked(sample, 1)[:, 0]
    ranked = classifier.ranked(sample[-len(graph):], len(classifier.out_bias))
    place = np.argsort(ranked, axis=1)  # place of each part in a query's ranking
    needed = np.sort(np.take_along_axis(place, home[graph], axis=1).ravel())
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]) + 1


def fit_partitions(vectors: DataFrame, recall: float = RECALL, sample_vectors: int = SAMPLE_VECTORS,
                   levels: int = LEVELS) -> PartitionClassifier:
    """Learns the partition from at most about ``sample_vectors`` distinct vectors, picked by a hash.

    The bound keeps the fit small whatever the table; every vector is then
    placed by the classifier.  Some sampled vectors are kept out of the
    classifier's training and tell how many parts a query has to search for
    the wanted ``recall``: few where vectors form clusters, most parts where
    they point in all directions evenly.  Small tables get fewer parts, so
    that a part holds at least 64 sampled vectors.
    """
    total = vectors.count()
    picked = F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < F.lit(int(1_000_000 * sample_vectors / max(total, 1)))
    rows = vectors.where(picked).select("embedding").distinct().limit(4 * sample_vectors).toPandas()["embedding"]
    sample = np.array(sorted(map(tuple, rows)), dtype=np.float64)
    levels = max(0, min(levels, int(np.log2(max(len(sample) / 64, 1)))))
    if not levels:
        width = len(vectors.first()["embedding"]) if total else 0
        return PartitionClassifier(np.zeros(width), np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1))
    sample = np.random.default_rng(0).permutation(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    checked = min(CHECKED_VECTORS, len(sample) // 4)
    classifier = fit_classifier(sample[:-checked], balanced_parts(graph, levels)[:-checked])
    return replace(classifier, probes=probes_for_recall(classifier, sample, graph[-checked:], recall))


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows that can be compared: an id, and a vector of the usual length, finite and not zero.

    The usual length is the commonest one (the longest, if several are).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
                   & F.exists("embedding", lambda x: x != 0)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query, by exact inner product.

    Equal vectors are scored once and stand for their smallest ids, so ties
    go to the smaller ``vec_id`` however often a vector occurs.
    """
    rows = rows.drop_duplicates("vec_id") if rows["vec_id"].is_unique else rows.loc[
        ~pd.DataFrame({"i": rows["vec_id"], "v": rows["embedding"].map(lambda v: v.tobytes())}).duplicated().to_numpy()]
    rows = rows.sort_values("vec_id", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
    _, first, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[order], np.arange(len(first) + 1))
    distinct, wanted = vectors[first], min(k + 5, len(first))
    asked = np.stack(queries["embedding"].to_numpy())
    found = []
    for begin in range(0, len(asked), 256):
        score = asked[begin:begin + 256] @ distinct.T
        best = np.argpartition(-score, wanted - 1, axis=1)[:, :wanted]
        for query, vector, groups in zip(queries["vec_id"].iloc[begin:begin + 256], asked[begin:begin + 256], best, strict=True):
            exact = (distinct[groups] * vector).sum(axis=1)
            members = [order[starts[g]:min(starts[g] + k + 1, starts[g + 1])] for g in groups]
            near = ids[np.concatenate(members)]
            exact = np.repeat(exact, [len(m) for m in members])
            near, exact = near[near != query], exact[near != query]
            top = np.lexsort((near, -exact))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": near[top], "score": exact[top]}))
    return pd.concat(found)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision.  A query's own id is left out; ties go to the smaller id.
    Vectors that are null, zero, of unusual length or hold null or non-finite
    components take no part.  Rows that repeat an id and vector count once; of
    a query id with several vectors, the smallest vector is searched.

    Every vector is indexed.  About a ``recall`` share of the true neighbours
    is found.  Parts are searched in blocks of about
    ``BLOCK_VECTORS`` vectors and ``BLOCK_QUERIES`` queries, so a part that
    holds much of the table is spread over many tasks.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    usable = usable_vectors(table)
    classifier = fit_partitions(usable, recall)

    @F.pandas_udf(ArrayType(IntegerType()))
    def most_probable(vectors: pd.Series, count: pd.Series) -> pd.Series:
        ranked = classifier.ranked(np.stack(vectors.to_numpy()), int(count.iloc[0])) if len(vectors) else []
        return pd.Series(list(ranked))

    placed = usable.withColumn("part", most_probable("embedding", F.lit(1))[0]).checkpoint()
    asked = (usable_vectors(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .withColumn("part", F.explode(most_probable("embedding", F.lit(classifier.probes)))).checkpoint())

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row for each of the classifier's parts.
    counts = F.broadcast(blocks(placed, BLOCK_VECTORS, "rows").join(blocks(asked, BLOCK_QUERIES, "queries"), "part"))

    keys = ["part", "rows_block", "queries_block"]

    def deal(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(counts, "part")
                .withColumn(f"{own}_block", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*(F.col(c).alias(c) for c in [*keys, "vec_id", "embedding"])))  # queries may stem from the table

    def search(asked_here: pd.DataFrame, rows_here: pd.DataFrame) -> pd.DataFrame:
        if not len(asked_here) or not len(rows_here):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(asked_here, rows_here, k)

    near = (deal(asked, "queries", "rows").groupBy(*keys).cogroup(deal(placed, "rows", "queries").groupBy(*keys))
            .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
