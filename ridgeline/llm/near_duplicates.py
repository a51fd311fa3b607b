"""Groups of near-duplicate documents by weighted similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.blocks import links_between
from ridgeline.llm.hashing import mix
from ridgeline.llm.shingles import SIGNATURE_SIZE, bag_signatures, slices, weighted_overlap, weighted_shingles
from ridgeline.llm.storage import stored
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.session import ship_package

SIMILARITY = 0.8
BAND_ROWS = 4


def text_key() -> Column:
    """Key that equal texts share; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def text_bands(docs: DataFrame) -> DataFrame:
    """Band keys of each text's signature: ``doc_id``, ``node`` (the text's key), ``bands``.

    At the default similarity, two texts miss each other in all 32 bands of
    four places once in twenty million pairs.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                keys, weights = weighted_shingles(part["text"])
                rows = bag_signatures(keys, weights, len(part)).reshape(len(part), -1, BAND_ROWS).astype(np.uint64)
                bands = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
                for i in range(BAND_ROWS):
                    bands = mix(bands + rows[:, :, i])
                filled = (rows != 0).any(axis=(1, 2))
                offsets = np.r_[0, np.cumsum(filled * rows.shape[1])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands[filled].ravel().view(np.int64)))
                yield pa.record_batch([part["doc_id"], part["node"], lists], names=["doc_id", "node", "bands"])

    return docs.select("doc_id", text_key().alias("node"), "text").mapInArrow(
        sign, "doc_id bigint, node binary, bands array<bigint>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of text keys whose weighted shingle overlap reaches ``similarity``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text_a"]):
                part = batch.slice(start, end - start)
                near = weighted_overlap(part["text_a"], part["text_b"]) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(near))

    sides = [texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: each linked ``node`` with the smallest node of its ``component``.

    Every round, a node takes the smallest component among its neighbours' and
    then that component's own; this halves distances, so few rounds are needed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    now = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        near = (both.join(now, both["b"] == now["node"]).groupBy("a").agg(F.min("component").alias("near")))
        step = (now.join(near, now["node"] == near["a"])
                .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jump = now.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stored(step.join(jump, "next").select("node", "old", F.least("next", "further").alias("component")))
        now = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return now


def nearest_centre(links: DataFrame, central: DataFrame) -> DataFrame:
    """Most central pivot that each linked text leads to in two steps: ``node``, ``component``.

    Texts with the same pivot are connected.  Connected texts may have
    different ones, so this is no full search for components, but it takes one step.
    """
    best = F.max(F.struct("central", "a"))["a"]
    up = (links.join(central, links["a"] == central["node"]).select("central", "a", "b")
          .union(central.join(links.select("a").distinct(), central["node"] == F.col("a")).select("central", "a", "a"))
          .groupBy(F.col("b").alias("node")).agg(best.alias("component")))
    up = stored(up)
    further = up.select(F.col("node").alias("component"), F.col("component").alias("further"))
    return up.join(further, "component").select("node", F.col("further").alias("component"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near duplicates of every document: ``doc_id``, ``node``, ``component``, ``class_id``.

    Documents are linked when their texts are equal or the weighted Jaccard
    similarity of their five-word shingles is at least ``similarity``; a class
    is everything that links connect, named by its smallest ``doc_id``.  Null
    texts are empty.  Texts without words are linked only if they are equal.
    Every row of ``docs`` gives a row; ``node`` is the key of its text and
    ``component`` that of the class.

    Equal texts are compared once.  First, each band bucket checks its texts
    against one pivot: the text that is in the largest buckets, since it lies
    in the middle of its group and so reaches most of it.  That joins large
    groups of copies at a cost in proportion to their size.  Texts of a bucket
    that are in different classes after that are compared with each other in
    blocks, so no link that could join two classes is left out.
    """
    ship_package(docs.sparkSession)
    signed = stored(text_bands(docs))
    nodes = signed.groupBy("node").agg(F.first("bands").alias("bands"))
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    members = stored(buckets.join(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    central = stored(members.groupBy("node").agg(F.sum("n").alias("central")))
    texts = stored(docs.select(text_key().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
                   .join(bounded_broadcast(central.select("node")), "node").groupBy("node").agg(F.first("text").alias("text")))
    pivots = (members.join(central, "node").groupBy("band")
              .agg(F.max(F.struct("central", "node"))["node"].alias("pivot")))
    pairs = members.join(pivots, "band").where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    links = stored(similar_pairs(pairs.distinct(), texts, similarity))
    placed = members.join(nearest_centre(links, central), "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    rest = stored(links_between(placed, texts, similarity))
    found = components(links.union(rest))
    classes = signed.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", "node", F.coalesce("component", "node").alias("component"))
    names = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return classes.join(names, "component").select("doc_id", "node", "component", "class_id")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest id, a null id first.

    All columns are kept.  Of rows that repeat an id and text, one stays.
    """
    classes = near_duplicates(docs, similarity)
    kept = classes.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_key().alias("node"))
    return (rows.join(kept, "node").where(F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .dropDuplicates(["node"]).select("row.*"))
