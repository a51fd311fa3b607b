"""Comparison of many similar texts with each other, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.hashing import text_buffers
from ridgeline.llm.shingles import ranges, shingles_by_text, slices, weighted_shingles
from ridgeline.llm.storage import stored

BLOCK_BYTES = 1 << 20
# Counted for each text besides its length, so that a block of short texts stays below a thousand of them.
TEXT_BYTES = 1 << 10
_COLUMNS = 4096


def joined_groups(shared: np.ndarray, total: np.ndarray, group: np.ndarray, similarity: float) -> np.ndarray:
    """For each group number, the smallest group that similar texts connect it with."""
    near = shared / np.maximum(total[:, None] + total - shared, 1) >= similarity
    label = np.arange(group.max() + 1)
    while True:
        lowest = label.copy()
        np.minimum.at(lowest, group, np.where(near, label[group], len(label)).min(axis=1))
        if (lowest == label).all():
            return label
        label = lowest


def shared_weights(elements: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """How many elements each pair of texts has in common; a text holds an element once."""
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    common = count > 1
    column, text = (np.cumsum(common) - 1)[column][common[column]], text[common[column]]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    shared = np.zeros((texts, texts))
    for low in range(0, int(common.sum()), _COLUMNS):
        start, end = np.searchsorted(column, [low, low + _COLUMNS])
        holds = np.zeros((texts, column[end - 1] - low + 1), dtype=np.float32)
        holds[text[start:end], column[start:end] - low] = 1
        shared += holds @ holds.T
    return shared


def _cell_links(cells: pa.RecordBatch, bounds: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Row numbers of texts whose components belong together, for cells of rows between ``bounds``."""
    elements, text = shingles_by_text(*weighted_shingles(cells["text"]))
    total = np.bincount(text, minlength=len(cells))
    component = cells["component"].dictionary_encode().indices.to_numpy()
    edges = np.searchsorted(text, bounds)
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        _, first, group = np.unique(component[start:end], return_index=True, return_inverse=True)
        if len(first) > 1:
            inside = slice(edges[i], edges[i + 1])
            shared = shared_weights(elements[inside], text[inside] - start, end - start)
            label = joined_groups(shared, total[start:end], group, similarity)
            for joined in np.flatnonzero(label != np.arange(len(label))):
                yield start + first[joined], start + first[label[joined]]


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by cell, cut so that no cell is divided, with the row numbers between cells."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        bounds = _cell_bounds(held)
        if len(bounds) > 2:  # the last cell may go on in the next batch
            yield held.slice(0, bounds[-2]), bounds[:-1]
            held = held.slice(bounds[-2])
    if held is not None and len(held):
        yield held, _cell_bounds(held)


def _cell_bounds(rows: pa.RecordBatch) -> np.ndarray:
    a, b = rows["block_a"].to_numpy(), rows["block_b"].to_numpy()
    return np.r_[0, np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1, len(rows)]


def texts_without_partner(texts: DataFrame, similarity: float) -> DataFrame:
    """The texts, by ``id`` (hash of the ``node``), that cannot be as similar as ``similarity`` to any other of ``texts``.

    A text shares at least that part of its shingles with a similar one, so
    one with more shingles that no other text has is out.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                elements, text = shingles_by_text(*weighted_shingles(batch["text"].slice(start, end - start)))
                total = np.bincount(text, minlength=end - start)
                yield pa.record_batch([pa.array(elements.view(np.int64)), batch["id"].slice(start, end - start).take(pa.array(text)),
                                       pa.array(total[text])], names=["element", "id", "total"])

    ids = texts.select(F.xxhash64("node").alias("id"), "text")
    alone = (ids.mapInArrow(spread, "element bigint, id bigint, total bigint").groupBy("element")
             .agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("total").alias("total")).where("n = 1"))
    return alone.groupBy("id").agg(F.count("*").alias("own"), F.min("total").alias("total")).where(
        F.col("total") - F.col("own") < F.col("total") * similarity).select("id")


def links_between(placed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join all components with similar texts in a common band.

    ``placed`` has a row ``band``, ``node``, ``component`` for each band of a
    text, ``texts`` the ``text`` of each ``node``.  Texts that cannot have a
    partner are left out first.  Every other text belongs to one
    block: a part of the largest band it is in, of about ``BLOCK_BYTES``.  Two
    blocks that meet in a band are compared as a whole, in one cell.  A cell
    returns one link for each component it joins to another, so the result
    grows with the texts and not with the pairs.
    """
    bands = (placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band", "n"))
    near = stored(placed.join(bands, "band"))
    lonely = texts_without_partner(texts.join(near.select("node").distinct(), "node"), similarity)
    open_rows = stored(near.join(lonely, F.xxhash64("node") == lonely["id"], "left_anti"))
    homes = stored(open_rows.groupBy("node")
                   .agg(F.max(F.struct("n", "band"))["band"].alias("home"), F.first("component").alias("component"))
                   .join(texts, "node"))
    parts = homes.groupBy("home").agg(
        F.ceil(F.sum(F.octet_length("text") + TEXT_BYTES) / BLOCK_BYTES).alias("parts"))
    blocks = (homes.join(parts, "home")
              .withColumn("block", F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))).drop("home", "parts"))
    present = (open_rows.select("band", "node", "component").join(blocks.select("node", "block"), "node")
               .groupBy("band", "block").agg(F.min("component").alias("low"), F.max("component").alias("high")))
    sides = [present.select("band", *[F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high")]) for s in "ab"]
    cells = (sides[0].join(sides[1], "band")
             .where("block_a <= block_b and least(low_a, low_b) != greatest(high_a, high_b)")
             .select("block_a", "block_b").distinct())
    # A cell takes time in proportion to the square of its size, so small cells are not gathered in few tasks.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (cells.withColumn("block", F.explode(F.array_distinct(F.array("block_a", "block_b"))))
            .join(blocks, "block").select("block_a", "block_b", "node", "component", "text")
            .repartition(tasks, "block_a", "block_b").sortWithinPartitions("block_a", "block_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, bounds in whole_cells(batches):
            _, offsets = text_buffers(cells["text"])
            for start, end in ranges(offsets[bounds]):
                low, high = bounds[start], bounds[end]
                part = cells.slice(low, high - low)
                found = list(_cell_links(part, bounds[start:end + 1] - low, similarity))
                if found:
                    yield pa.record_batch([part["node"].take(pa.array(side)) for side in zip(*found)], names=["a", "b"])

    return rows.mapInArrow(compare, "a binary, b binary")
