"""Vectorised 64-bit hashes of words and other byte spans, straight from Arrow's text buffers."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# Letters A to Z count as a to z.
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, from 0 to ``size``."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b & _MASK, dtype=np.uint64)], dtype=np.uint64)
                 for b in (_BASE, inverse))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignore_case: bool = False) -> np.ndarray:
    """Hash of each byte span; spans are sorted and do not overlap.

    A running polynomial sum over the bytes gives every span's hash at once.
    It runs in blocks, so memory follows the longest span, not the text.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    table, i = (_LOWER if ignore_case else _BYTES), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        size = int(ends[j - 1] - low)
        power, inverse = powers(max(BLOCK_BYTES, 1 << size.bit_length()))
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[low:low + size]] * power[:size], out=total[1:])
        first, last = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64))
        i = j
    return hashes


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, (offsets - offsets[0] if len(texts) else np.zeros(1, np.int64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text (plus the total).

    Words are runs of characters other than ASCII white space.
    """
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)
