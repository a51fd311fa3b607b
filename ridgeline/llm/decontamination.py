"""Finds passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of an item is a pattern.  A shift table
tells from a document's last two words how far the next pattern can at best
end, so most positions are never looked at.  Where the shift is zero, a hash
picks the patterns that can end there, and a comparison of all their words
confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.storage import stored
from ridgeline.llm.words import run_positions, split_words, text_slices
from ridgeline.session import ship_package

WINDOW_WORDS = 10
PART_BYTES = 8 << 20
STRETCH = 512
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Patterns(NamedTuple):
    """Distinct windows of one length: their words, search tables, and the items that hold each."""

    length: int
    shift: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray


class ItemTables(NamedTuple):
    """What a task needs to search for a part of the items; a word's number is its place in ``vocabulary`` plus 1."""

    ids: list[str]
    vocabulary: pa.Array
    patterns: list[Patterns]


def _mixed(value: np.ndarray) -> np.ndarray:
    value = value * _FACTOR
    return value ^ (value >> np.uint64(32))


def _block_slots(words: np.ndarray, last: np.ndarray, size: int, slots: int) -> np.ndarray:
    """Slot in the shift table of the ``size`` words that end at each place ``last``."""
    value = words[last].astype(np.uint64)
    if size == 2:
        value += _mixed(words[last - 1].astype(np.uint64))
    return (_mixed(value) >> np.uint64(20)) % np.uint64(slots)


def _window_hashes(windows: np.ndarray) -> np.ndarray:
    """Hash of each row, read from its last word; all words count, so common endings don't share a bucket."""
    value = np.zeros(len(windows), dtype=np.uint64)
    for place in range(windows.shape[1] - 1, -1, -1):
        value = _mixed(value + windows[:, place].astype(np.uint64))
    return value


def _patterns(words: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> Patterns:
    """Search tables for the windows of ``length`` words at ``starts``, which belong to the items ``owner``."""
    windows, number = np.unique(words[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
    hashes = _window_hashes(windows)
    order = np.argsort(hashes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    held = np.unique(np.stack([place[number.ravel()], owner], axis=1), axis=0)

    block = min(2, length)
    slots = 1 << max(16, (len(windows) * length * 8).bit_length())
    shift = np.full(slots, length - block + 1, dtype=np.int64)
    flat = windows.ravel()
    for end in range(block - 1, length):
        slot = _block_slots(flat, np.arange(len(windows)) * length + end, block, slots)
        shift[slot] = np.minimum(shift[slot], length - 1 - end)
    return Patterns(length, shift, hashes[order], windows[order],
                    np.searchsorted(held[:, 0], np.arange(len(windows) + 1)), held[:, 1])


def build_tables(item_ids: list, texts: pa.Array, window: int = WINDOW_WORDS) -> ItemTables:
    """Search tables for whole items; an item shorter than ``window`` words is one pattern, one without words none."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64) + 1
    ids = sorted({str(i) for i in item_ids if i is not None})
    rank = {i: n for n, i in enumerate(ids)}
    owners = np.array([rank.get(str(i), -1) if i is not None else -1 for i in item_ids], dtype=np.int64)
    sizes = np.diff(offsets)
    lengths = np.minimum(sizes, window)
    patterns = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        counts = sizes[rows] - length + 1
        patterns.append(_patterns(numbers, run_positions(offsets[rows], counts), np.repeat(owners[rows], counts), length))
    return ItemTables(ids, coded.dictionary, patterns)


def find_windows(words: np.ndarray, offsets: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern number of every occurrence in the texts between ``offsets``.

    Texts are cut into stretches that are searched side by side, each moving
    on by its own shifts.
    """
    length = patterns.length
    block = min(2, length)
    ends = np.maximum(np.diff(offsets) - length + 1, 0)
    stretches = -(-ends // STRETCH)
    place = run_positions(np.zeros_like(stretches), stretches) * STRETCH
    at = np.repeat(offsets[:-1] + length - 1, stretches) + place
    stop = at + np.minimum(np.repeat(ends, stretches) - place, STRETCH)
    candidates = [np.empty(0, np.int64)]
    while len(at):
        step = patterns.shift[_block_slots(words, at, block, len(patterns.shift))]
        candidates.append(at[step == 0])
        at = at + np.maximum(step, 1)
        inside = at < stop
        at, stop = at[inside], stop[inside]
    first = np.concatenate(candidates) - length + 1
    found = words[first[:, None] + np.arange(length)]
    hashes = _window_hashes(found)
    low = np.searchsorted(patterns.hashes, hashes, side="left")
    sizes = np.searchsorted(patterns.hashes, hashes, side="right") - low
    row, number = np.repeat(np.arange(len(first)), sizes), run_positions(low, sizes)
    same = (found[row] == patterns.words[number]).all(axis=1)
    return first[row[same]], number[same]


def _search(batch: pa.RecordBatch, tables: ItemTables) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word offsets of the texts, how many found windows start minus end at each word, and distinct (text, item) pairs."""
    words, offsets = split_words(batch["text"])
    numbers = pc.fill_null(pc.index_in(words, value_set=tables.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    pairs = [np.empty(0, np.int64)]
    for patterns in tables.patterns:
        first, number = find_windows(numbers, offsets, patterns)
        edges += np.bincount(first, minlength=len(edges)) - np.bincount(first + patterns.length, minlength=len(edges))
        known = len(patterns.words)
        text, number = np.divmod(np.unique((np.searchsorted(offsets, first, side="right") - 1) * known + number), known)
        low, high = patterns.item_starts[number], patterns.item_starts[number + 1]
        item = patterns.items[run_positions(low, high - low)]
        pairs.append(np.unique((np.repeat(text, high - low) * len(tables.ids) + item)[item >= 0]))
    text, item = np.divmod(np.unique(np.concatenate(pairs)), max(len(tables.ids), 1))
    return offsets, edges, text, item


def _passages(covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of covered words of each text, as the numbers of their first word and of the word after them."""
    rise = covered & ~np.r_[False, covered[:-1]]
    fall = covered & ~np.r_[covered[1:], False]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(covered))]
    rise[inner] |= covered[inner]
    fall[inner - 1] |= covered[inner - 1]
    start, end = np.flatnonzero(rise), np.flatnonzero(fall) + 1
    before = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(before))
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), spans)


_FOUND = "n_words bigint, passages array<struct<start: bigint, end: bigint>>, items array<string>"


def _search_part(docs: DataFrame, tables: ItemTables, last: bool) -> DataFrame:
    """Adds what one part of the items finds to the ``passages`` and ``items`` of the parts before."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    kept = ["doc_id"] if last else ["doc_id", "text"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array(shared.value.ids, pa.string())
        for batch in text_slices(batches):
            offsets, edges, text, item = _search(batch, shared.value)
            sizes = np.bincount(text, minlength=len(batch))
            items = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), ids.take(pa.array(item)))
            if "items" in batch.schema.names:
                items = pa.array([[*a, *b] for a, b in zip(batch["items"].to_pylist(), items.to_pylist(), strict=True)],
                                 pa.list_(pa.string()))
                base = np.repeat(offsets[:-1], pc.list_value_length(batch["passages"]).to_numpy())
                earlier = pc.list_flatten(batch["passages"])
                for field, sign in (("start", 1), ("end", -1)):
                    place = pc.struct_field(earlier, field).to_numpy() + base
                    edges += sign * np.bincount(place, minlength=len(edges))
            covered = np.cumsum(edges)[:-1] > 0
            columns = [batch[c].cast(pa.int64()) if c == "doc_id" else batch[c] for c in kept]
            yield pa.record_batch([*columns, pa.array(np.diff(offsets)), _passages(covered, offsets), items],
                                  names=[*kept, "n_words", "passages", "items"])

    return docs.mapInArrow(search, ("doc_id bigint, " if last else "doc_id bigint, text string, ") + _FOUND)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """The passages of ``items`` (``item_id``, ``text``) in every document.

    Returns ``doc_id``, ``n_words``, ``passages`` (runs of words inside any
    found window, by word number, end exclusive) and ``items`` (distinct ids
    of the items found, in text order).  Null texts have no words; repeated
    rows of ``docs`` are documents of their own; other columns are ignored.
    Items without an id count for passages only.

    The items are searched in parts of about ``part_bytes`` of text, which
    bounds what is broadcast.  There is one scan of the documents for each
    part, so a usual benchmark takes one.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.length("text") > 0).distinct()
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        tables = build_tables(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), window)
        found = _search_part(found, tables, part == parts - 1)
        if part < parts - 1:
            found = stored(found)
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))
