"""Weighted word shingles of texts and their BagMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ridgeline.llm.hashing import mix, span_hashes, text_buffers, word_spans

SHINGLE_WORDS = 5
SIGNATURE_SIZE = 128
SLICE_BYTES = 1 << 21
_KEY_BITS = 44
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ranges(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of items of about ``size`` bytes together (one item at least), from the bytes between them."""
    start, items = 0, len(offsets) - 1
    while start < items:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, min(end, items)
        start = end


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together (one text at least)."""
    return ranges(text_buffers(texts)[1], size)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and how often they occur.

    A shingle is five neighbouring words, without regard to the case of A to
    Z; a text of one to four words is one shingle.  It is returned as one
    integer: the text's number above a 44-bit hash.
    """
    data, offsets = text_buffers(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, ignore_case=True)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    position, stop = np.arange(len(words)), first[1:][text]
    total = np.zeros(len(words), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        at = position + i
        total = total * _STEP + np.where(at < stop, words[np.minimum(at, len(words) - 1)], np.uint64(0))
    kept = (position + SHINGLE_WORDS <= stop) | (position == first[:-1][text])
    keys = (text[kept].astype(np.uint64) << np.uint64(_KEY_BITS)) | (mix(total[kept]) >> np.uint64(64 - _KEY_BITS))
    return np.unique(keys, return_counts=True)


def shingles_by_text(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a shingle as an element of its own, and its text.

    The n-th occurrences of a shingle in two texts are equal elements, so the
    weighted overlap of two texts is the number of elements they share.
    """
    each = np.repeat(np.arange(len(keys)), weights)
    turn = np.arange(len(each)) - np.repeat(np.cumsum(weights) - weights, weights)
    shingle = keys[each] & np.uint64((1 << _KEY_BITS) - 1)
    return mix(shingle + turn.astype(np.uint64) * _STEP), (keys[each] >> np.uint64(_KEY_BITS)).astype(np.int64)


def bag_signatures(keys: np.ndarray, weights: np.ndarray, texts: int, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """BagMinHash signatures: two texts agree in a place with the probability of their weighted Jaccard similarity.

    Each shingle owns a Poisson process over time and weight.  Weights are
    counted in steps of one; the weight axis is cut into intervals that double
    in length, a process runs on each interval below the shingle's weight, and
    in the last one only points below the weight count.  So two texts share
    exactly the points below the smaller weight.  A point falls into one place
    of the signature, and each place keeps its earliest point.  Points are
    drawn in the order of time, up to a time by which all places are taken
    almost surely; texts with a place left go on for longer.

    Returns 32-bit values, one row per text; texts without shingles get zeros.
    """
    signature = np.zeros(texts * size, dtype=np.uint32)
    text = (keys >> np.uint64(_KEY_BITS)).astype(np.int64)
    intervals = np.where(weights > 1, np.ceil(np.log2(weights)).astype(np.int64), 0) + 1
    each = np.repeat(np.arange(len(keys)), intervals)
    level = np.arange(len(each)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    length = np.left_shift(1, np.maximum(level - 1, 0))
    low = np.where(level > 0, length, 0)
    seed = mix((keys[each] & np.uint64((1 << _KEY_BITS) - 1)) + level.astype(np.uint64) * _STEP)
    total = np.bincount(text, weights, minlength=texts)
    open_texts, patience = total > 0, 4.0
    while open_texts.any():
        until = size / np.maximum(total, 1) * (np.log(size) + patience)
        alive = np.flatnonzero(open_texts[text[each]])
        time, drawn, slots, times, points = np.zeros(len(alive)), 0, [], [], []
        while len(alive):
            drawn += 1
            chance = mix(seed[alive] + np.uint64(2 * drawn * int(_STEP) & (1 << 64) - 1))
            time = time - np.log(((chance >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / length[alive]
            soon = time <= until[text[each[alive]]]
            alive, time, chance = alive[soon], time[soon], chance[soon]
            point = mix(chance + _STEP)
            below = low[alive] + (point >> np.uint64(40)).astype(np.int64) % length[alive] < weights[each[alive]]
            place = (point & np.uint64(0xFFFFFF)).astype(np.int64) % size
            slots.append((text[each[alive]] * size + place)[below])
            times.append(time[below])
            points.append((mix(point) >> np.uint64(32)).astype(np.uint32)[below])
        slot, time, point = np.concatenate(slots), np.concatenate(times), np.concatenate(points)
        earliest = np.full(texts * size, np.inf)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        signature[slot[won]] = point[won]
        open_texts &= np.isinf(earliest).reshape(texts, size).any(axis=1)
        patience *= 3
    return signature.reshape(texts, size)


def weighted_overlap(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts; 0 where one has no words."""
    (keys_a, n_a), (keys_b, n_b) = weighted_shingles(a), weighted_shingles(b)
    _, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    text = [(k >> np.uint64(_KEY_BITS)).astype(np.int64) for k in (keys_a, keys_b)]
    shared = np.bincount(text[0][in_a], np.minimum(n_a[in_a], n_b[in_b]), minlength=len(a))
    both = np.bincount(text[0], n_a, minlength=len(a)) + np.bincount(text[1], n_b, minlength=len(a)) - shared
    return shared / np.maximum(both, 1)
