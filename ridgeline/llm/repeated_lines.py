"""Removal of passages that repeat across documents, found by winnowing over hashes of word runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix, powers, span_hashes, text_buffers, word_spans
from ridgeline.llm.near_duplicates import text_key
from ridgeline.llm.shingles import slices
from ridgeline.llm.storage import stored
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.session import checkpoint_root, ship_package

RUN_WORDS = 50
FILTER_BITS = 1 << 26
SLICE_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Stretches:
    """Neighbouring passages of several texts that have the same fingerprint, one element each.

    ``text`` is the text's number, ``start`` the first word of the first
    passage there, ``size`` the number of passages (each begins one word
    later), ``gram`` the fingerprint and ``whole`` a hash of all their words.
    ``passages`` has the hashes of all passages, and ``first`` tells where
    those of each stretch begin.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    gram: np.ndarray
    whole: np.ndarray
    first: np.ndarray
    passages: np.ndarray

    def where(self, kept: np.ndarray) -> Stretches:
        """The stretches that ``kept`` marks; ``passages`` has theirs only."""
        size = self.size[kept]
        first = np.cumsum(size) - size
        each = np.arange(size.sum()) + np.repeat(self.first[kept] - first, size)
        return Stretches(self.text[kept], self.start[kept], size, self.gram[kept], self.whole[kept], first, self.passages[each])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` neighbouring values, the first of equal ones."""
    place, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = values[:-step], values[step:]
        place = np.where(left <= right, place[:-step], place[step:])
        values, reach = np.minimum(left, right), reach + step
    return place


def stretches(texts: pa.Array, run_words: int = RUN_WORDS) -> Stretches:
    """All passages of ``run_words`` words, grouped by their fingerprints.

    The fingerprint of a passage is the smallest hash of the runs of half its
    length inside it.  It depends on the passage's words only, so equal
    passages have equal fingerprints, whatever stands around them.
    """
    data, offsets = text_buffers(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    begin = np.flatnonzero(np.arange(len(words)) + run_words <= first[1:][text])
    if not len(begin):
        none = np.empty(0, np.int64)
        return Stretches(none, none, none, none, none, none, none)
    power, inverse = powers(1 << len(words).bit_length())
    total = np.r_[np.uint64(0), np.cumsum(words * power[:len(words)], dtype=np.uint64)]

    def hashes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix((total[high] - total[low]) * inverse[low] + (high - low).astype(np.uint64))

    half = max(1, run_words // 2)
    at = np.arange(len(words) - half + 1)
    grams = hashes(at, at + half)
    chosen = smallest(grams, run_words - half + 1)[begin]
    new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    size, start = np.diff(np.r_[new, len(begin)]), begin[new]
    return Stretches(text[start], start - first[text[start]], size, grams[chosen[new]].view(np.int64),
                     hashes(start, start + size - 1 + run_words).view(np.int64), new, hashes(begin, begin + run_words).view(np.int64))


def repeated_within(found: Stretches) -> np.ndarray:
    """Whether each passage stands further up in its text; only fingerprints that return there are looked at."""
    text = found.text.astype(np.uint64) * _STEP
    _, kind, times = np.unique(mix(found.gram.view(np.uint64) + text), return_inverse=True, return_counts=True)
    likely = np.flatnonzero(np.repeat(times[kind] > 1, found.size))
    _, earliest = np.unique(mix(found.passages.view(np.uint64)[likely] + np.repeat(text, found.size)[likely]), return_index=True)
    again = np.zeros(len(found.passages), dtype=bool)
    again[likely] = True
    again[likely[earliest]] = False
    return again


def fingerprint_filter(grams: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every ``gram`` set: what it lacks is not in ``grams``."""
    bit = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))
    cells = (grams.groupBy(F.shiftright(bit, 5).alias("cell"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(31)).cast("int"))).alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return bitmap


def may_hold(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set in a bitmap of :func:`fingerprint_filter`."""
    bit = grams & (FILTER_BITS - 1)
    return (bitmap[bit >> 5] >> (bit & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def order_key() -> Column:
    """The ``doc_id`` to sort by; rows without one come first."""
    return F.coalesce("doc_id", F.lit(-(1 << 63)))


def flat_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every run in a column of ``[start, end]`` lists."""
    sizes = pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False)
    values = runs.flatten().flatten().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(runs)), sizes), values[::2], values[1::2]


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the overlapping and touching ``runs`` of each row; every row has one at least."""
    for batch in batches:
        if not len(batch):
            continue
        row, start, end = flat_runs(batch["runs"])
        # Rows follow each other on one scale, so that runs of two rows never touch.
        base = row * (int(end.max()) + 1)
        order = np.argsort(start + base, kind="stable")
        start, reach = (start + base)[order], np.maximum.accumulate((end + base)[order])
        new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
        joined = np.stack([start[new], reach[np.r_[new[1:], len(start)] - 1]], axis=1) - base[order][new, None]
        pairs = pa.ListArray.from_arrays(pa.array(np.arange(len(new) + 1, dtype=np.int32) * 2), pa.array(joined.ravel()))
        borders = np.searchsorted(row[order][new], np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch([batch["_order"], batch["_node"], pa.ListArray.from_arrays(pa.array(borders), pairs)],
                              names=["_order", "_node", "runs"])


def find_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Word ranges that repeat an earlier passage: ``_order`` (id), ``_node`` (text key) and ``runs`` (starts and ends).

    Earlier means a smaller ``doc_id``, or further up in the same text.

    Every passage of ``run_words`` words is compared with all others that have
    its fingerprint, by hash and without pairs of documents.  Where all places
    of a fingerprint have the same words around it, its passages are compared
    as one; elsewhere, such as at the borders of a repeat, one by one.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"], SLICE_BYTES):
                found = stretches(batch["text"].slice(start, end - start), run_words)
                yield pa.record_batch({"gram": found.gram, "whole": found.whole})

    shared = bounded_broadcast(
        docs.select("text").mapInArrow(mark, "gram bigint, whole bigint")
        .groupBy("gram").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1").select("gram", (F.col("low") != F.col("high")).alias("differs")).checkpoint())
    # Most fingerprints occur once; the bitmap keeps nearly all of those from leaving the Python tasks.
    bitmap = docs.sparkSession.sparkContext.broadcast(fingerprint_filter(shared))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"], SLICE_BYTES):
                found = stretches(batch["text"].slice(start, end - start), run_words)
                found = found.where(may_hold(bitmap.value, found.gram))
                rows = pa.array(found.text + start)
                borders = pa.array(np.r_[found.first, len(found.passages)].astype(np.int32))
                yield pa.record_batch({
                    "gram": found.gram, "_order": batch["_order"].take(rows), "_node": batch["_node"].take(rows), "start": found.start.astype(np.int32),
                    "size": found.size.astype(np.int32), "whole": found.whole, "passages": pa.ListArray.from_arrays(borders, pa.array(found.passages)),
                    "again": pa.ListArray.from_arrays(borders, pa.array(repeated_within(found)))})

    each = F.transform("passages", lambda key, i: F.struct(
        key.alias("key"), (F.col("start") + i).alias("start"), (F.col("start") + i + run_words).alias("end"), F.get("again", i).alias("again")))
    whole = F.array(F.struct(F.col("whole").alias("key"), F.col("start"), (F.col("start") + F.col("size") - 1 + run_words).alias("end"),
                             F.get("again", F.lit(0)).alias("again")))
    places = stored(
        docs.select(order_key().alias("_order"), text_key().alias("_node"), "text")
        .mapInArrow(place, "gram bigint, _order bigint, _node binary, start int, size int, whole bigint, passages array<bigint>, again array<boolean>")
        .join(shared, "gram").select("gram", "_order", "_node", F.inline(F.when(F.col("differs"), each).otherwise(whole))))
    sources = (places.groupBy("gram", "key").agg(F.min("_order").alias("source"), F.max("_order").alias("last"))
               .where("source < last").select("gram", "key", "source"))
    later = places.join(sources, ["gram", "key"]).where("source < _order and not again")
    run = F.array(F.col("start").cast("bigint"), F.col("end").cast("bigint"))
    return (later.select("_order", "_node", run.alias("run")).union(places.where("again").select("_order", "_node", run.alias("run")))
            .groupBy("_order", "_node").agg(F.collect_set("run").alias("runs"))
            .mapInArrow(merge_runs, "_order bigint, _node binary, runs array<array<bigint>>"))


def cut_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """``texts`` without the words in their ``runs`` and the white space after them; runs must not touch."""
    data, offsets = text_buffers(texts)
    starts, _, first = word_spans(data, offsets)
    row, start, end = flat_runs(runs)
    after = first[row] + end
    gone = np.zeros(len(data) + 1, dtype=np.int8)
    gone[starts[first[row] + start]] += 1
    gone[np.where(after < first[row + 1], np.r_[starts, 0][after], offsets[row + 1])] -= 1
    kept = np.cumsum(gone[:-1], dtype=np.int8) == 0
    borders = np.r_[0, np.cumsum(kept)][offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(borders), pa.py_buffer(data[kept])).cast(texts.type)


def remove_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without passages of ``run_words`` words or more that an earlier document, or the same one, has already.

    The first occurrence by ``doc_id`` stays.  A document whose whole text has
    occurred before is left with an empty text; shorter texts and passages are
    never touched.  Null texts stay null, and all columns and rows are kept.
    Documents without an id count as the first; documents that share an id
    are not compared with each other.  Adds ``removed_words``.
    """
    docs = docs.drop("removed_words")
    found = bounded_broadcast(find_repeats(docs, run_words).withColumnRenamed("runs", "_runs").checkpoint())
    keyed = (docs.withColumns({"_order": order_key(), "_node": text_key()}).join(found, ["_order", "_node"], "left")
             .select(*docs.columns, "_runs"))
    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, runs = batch.columns[:-1], batch["_runs"]
            row, start, end = flat_runs(runs)
            if len(row):
                texts, found = batch["text"].filter(runs.is_valid()), runs.drop_null()
                rest = [cut_runs(texts.slice(low, high - low), found.slice(low, high - low)) for low, high in slices(texts, SLICE_BYTES)]
                columns[place] = pc.replace_with_mask(batch["text"], runs.is_valid(), pa.concat_arrays(rest))
            removed = np.bincount(row, end - start, minlength=len(batch)).astype(np.int64)
            yield pa.record_batch([*columns, pa.array(removed)], names=[*batch.schema.names[:-1], "removed_words"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    return keyed.mapInArrow(cut, f"{fields}removed_words bigint")
