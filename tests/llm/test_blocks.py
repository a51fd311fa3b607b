"""Block-wise comparison of texts against a comparison of every pair."""

from __future__ import annotations

import random

import pyarrow as pa

from ridgeline.llm import blocks
from ridgeline.llm.shingles import weighted_overlap


def _classes(nodes, links):
    name = {n: n for n in nodes}

    def root(n):
        while name[n] != n:
            n = name[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        name[high] = low
    return {n: root(n) for n in nodes}


def test_links_join_what_a_comparison_of_all_pairs_joins(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 14)  # a dozen texts in a block
    draw = random.Random(5)
    base = [f"w{i % 40}" for i in range(120)]
    texts = {b"0": "", b"1": "one two", b"2": "ONE two"}
    for i in range(60):  # invented near copies, 1 to 9 words changed
        words = list(base)
        for _ in range(draw.randint(1, 9)):
            words[draw.randrange(120)] = f"x{draw.random()}"
        texts[f"t{i:02}".encode()] = " ".join(words)
    pairs = [(a, b) for a in texts for b in texts if a < b]
    near = weighted_overlap(*[pa.array([texts[p[side]] for p in pairs]) for side in (0, 1)]) >= 0.8
    expected = _classes(texts, [p for p, is_near in zip(pairs, near) if is_near])
    placed = spark.createDataFrame([(band, bytearray(n), bytearray(n)) for n in texts for band in (1, 2)],
                                   "band bigint, node binary, component binary")
    rows = spark.createDataFrame([(bytearray(n), t) for n, t in texts.items()], "node binary, text string")
    links = [(bytes(r.a), bytes(r.b)) for r in blocks.links_between(placed, rows, 0.8).collect()]
    assert 1 < len(set(expected.values())) < len(texts)
    assert _classes(texts, links) == expected
