"""Near-duplicate classes against a comparison of every pair of texts."""

from __future__ import annotations

import random

import pyarrow as pa

from ridgeline.llm import near_duplicates
from ridgeline.llm.shingles import weighted_overlap


def _made_up_texts():
    """Loose and tight copies of two invented texts, and odd rows."""
    draw = random.Random(11)
    texts = [None, "", "  \n", "one two", "ONE two", "one two", "long " * 30_000, "long " * 29_000]
    for base in ([f"a{i}" for i in range(150)], [f"b{i % 60}" for i in range(150)]):
        for _ in range(60):
            words = list(base)
            for _ in range(draw.randint(0, 8)):
                words[draw.randrange(150)] = f"x{draw.randrange(30)}"
            texts.append(" ".join(words))
    return texts + texts[20:24]


def _expected_classes(texts):
    label = list(range(len(texts)))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    near = weighted_overlap(*[pa.array([texts[p[side]] or "" for p in pairs]) for side in (0, 1)]) >= 0.8
    for (i, j), is_near in zip(pairs, near):
        if (is_near or (texts[i] or "") == (texts[j] or "")) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return label


def test_classes_equal_a_comparison_of_all_pairs(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    expected = _expected_classes(texts)
    assert 10 < len(set(expected)) < len(texts) - 40
    assert found == dict(enumerate(expected))


def test_keep_one_keeps_own_columns_whatever_their_names(spark):
    rows = [(2, "same text", 1, 7, "a"), (1, "same text", 2, 8, "b"), (3, None, 3, 9, "c"), (None, "alone", 4, 9, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, node int, component string")
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == set(rows[1:])
    assert near_duplicates.keep_one(docs.limit(0)).count() == 0
