"""Lower-case words of whole texts with Arrow's string kernels, and arithmetic on runs of different lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are runs of letters, digits and all characters beyond ASCII; only A-Z are lowered.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``limit`` bytes of ``text`` (or one longer text).

    A task's memory then follows its longest text, not the number of rows in an Arrow batch.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = total[start] - size[start]
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the number of words before each text (plus the total); a null text has none."""
    # Lowered before the cast: Arrow lowers the wrong bytes of a large string array that was cast from a slice.
    lowered = pc.ascii_lower(texts).cast(pa.large_string()).fill_null("")
    parts = pc.split_pattern_regex(lowered, SEPARATORS)
    words = pc.list_flatten(parts)
    real = pc.greater(pc.binary_length(words), 0)
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)]
    edges = np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)]
    return words.filter(real), before[edges]


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the integers in each run ``offsets[i]`` to ``offsets[i + 1]``; empty runs give 0."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def run_positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``sizes[i]`` values each, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
