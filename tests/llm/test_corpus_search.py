"""Resampling, benchmark search and token alignment against direct computations on small made-up rows."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridgeline.llm import alignment, decontamination, encoding, resampling, words

PARTS = ["ka", "lo", "mi", "ne", "ru", "so", "É", "漢", "🙂", "x1"]
ODD = [(1, None), (2, ""), (3, "  Don't STOP, it's 12:30!\x00a "), (3, "  Don't STOP, it's 12:30!\x00a "), (None, "Éa 漢字 🙂\n\n x"),
       (5, "<|endoftext|> <s> a"), (6, "word " * 6000), (7, "solo"), (8, "a▁b  c\t"), (9, "ab" * 3000)]


def prose(seed: int, size: int, kinds: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(PARTS[i % 10] + PARTS[i // 7 % 10] + PARTS[i % 3] for i in rng.integers(0, kinds, size))


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def table(spark, rows, **more):
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", *[f"{v} AS {k}" for k, v in more.items()])


def test_words_and_slices():
    texts = pa.array([t for _, t in ODD])
    found, offsets = words.split_words(texts)
    assert [found[a:b].to_pylist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == [words_of(t) for _, t in ODD]
    batch = pa.record_batch([texts], names=["text"])
    slices = list(words.text_slices([batch], limit=40))
    assert [t for s in slices for t in s["text"].to_pylist()] == texts.to_pylist() and len(slices) > 3


def test_words_of_a_slice_are_those_of_its_texts():
    texts = [f"Text {i} {prose(i, 40)}" for i in range(2000)]
    batch = pa.record_batch([pa.array(texts)], names=["text"])
    slices = list(words.text_slices([batch], limit=100_000))
    found = [w for s in slices for w in words.split_words(s["text"])[0].cast(pa.large_binary()).to_pylist()]
    assert len(slices) > 3 and found == [w.encode() for t in texts for w in words_of(t)]


def direct_resampling(docs, target):
    def features(text):
        w = words_of(text)
        return w + [f"{a} {b}" for a, b in zip(w, w[1:])]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10000

    source, aimed = (collections.Counter(bucket(f) for t in texts for f in features(t)) for texts in ([t for _, t in docs], target))
    s_all, t_all = source.total(), aimed.total()
    rows = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((aimed[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
                 for b in map(bucket, features(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = [r for r, (_, t) in zip(rows, docs, strict=True) if len(words_of(t)) >= 20]
    for place, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:25 * len(able) // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows), key=str)


def test_resampling_equals_a_direct_computation(spark):
    docs = ODD + [(100 + i, prose(i, 10 + i, 20 + i)) for i in range(60)]
    target = [prose(1000 + i, 30, 25) for i in range(8)] + [None, ""]
    got = resampling.resample(table(spark, docs, score="'x'", n_words="1"), spark.createDataFrame([(t,) for t in target], "text string"))
    kept = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, kept), key=str) == direct_resampling(docs, target)
    assert resampling.resample(table(spark, []), table(spark, [])).count() == 0


def direct_search(docs, items):
    patterns = collections.defaultdict(set)
    for item_id, text in items:
        w = words_of(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            patterns[tuple(w[i:i + 10])].add(item_id)
    rows = []
    for doc_id, text in docs:
        w, hit, found = words_of(text), set(), set()
        for size in {len(p) for p in patterns}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in patterns:
                    hit |= set(range(i, i + size))
                    found |= patterns[tuple(w[i:i + size])]
        rows.append((doc_id, len(w), len(hit), sorted(str(f) for f in found if f is not None)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_benchmark_search_equals_a_direct_one(spark, part_bytes):
    items = [(i, prose(i, 4 + 3 * i)) for i in range(12)] + [(20, "Don't stop"), (21, "word"), (22, None), (23, ""), (None, prose(77, 15)),
                                                             (11, prose(78, 12)), (24, prose(3, 13)), (25, "word " * 30)]
    texts = [t for _, t in items if t]
    docs = ODD + [(100 + i, f"{prose(500 + i, 700 * (i % 3), 9)} {texts[i % len(texts)].upper()}, {texts[i * 7 % len(texts)][:90]} {prose(i, 5)}")
                  for i in range(40)] + [(200, "  ".join(texts)), (201, "ruru " * 4000)]
    found = decontamination.find_items(table(spark, docs, items="'x'"), spark.createDataFrame(items, "item_id bigint, text string"),
                                       part_bytes=part_bytes)
    rows = [(r["doc_id"], r["n_words"], sum(p["end"] - p["start"] for p in r["passages"]), r["items"]) for r in found.collect()]
    assert sorted(rows, key=str) == direct_search(docs, items)


def test_benchmark_search_finds_items_in_every_text_of_a_large_batch(spark):
    # Made-up texts of 300 KB, more in one partition than a task handles at once.
    item = prose(5, 20)
    docs = spark.range(60, numPartitions=1).selectExpr("id AS doc_id", f"concat('Text ', id, ' {item.upper()}', ' ', repeat('Zq', 150000)) AS text")
    found = decontamination.find_items(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert [[(p["start"], p["end"]) for p in r["passages"]] for r in found] == [[(2, 22)]] * 60 and all(r["items"] == ["1"] for r in found)


def test_benchmark_search_without_rows(spark):
    items = spark.createDataFrame([(1, prose(1, 20))], "item_id bigint, text string")
    assert decontamination.find_items(table(spark, []), items).count() == 0
    none = decontamination.find_items(table(spark, ODD), items.limit(0)).collect()
    assert len(none) == len(ODD) and not any(r["passages"] or r["items"] for r in none)


def direct_alignment(docs, a_path, b_path):
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    byte = encoding.byte_of_character()
    corpus, texts = collections.Counter(), []
    for _, text in docs:
        found = a_model.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(byte[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)] if text else []
        pieces = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            a, b = [], []
        groups, ends = [], [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        start = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(side, e_of, strict=True) if start < e <= end] for side, e_of in zip((a, b), ends, strict=True)])
            start = end
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        corpus.update(set(links))
        texts.append((len(a), len(b), groups, links))
    best = collections.Counter()
    for (x, _), n in corpus.items():
        best[x] = max(best[x], n)
    rows = []
    for (doc_id, _), (n_a, n_b, groups, links) in zip(docs, texts, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((doc_id, n_a, n_b, len(groups), len(links), sum(corpus[p] == best[p[0]] for p in links),
                     sum(corpus[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(rows, key=str)


@pytest.mark.parametrize("part_pairs", [500_000, 50])
def test_alignment_equals_a_direct_one(spark, part_pairs):
    paths = [encoding.vocabulary_path(name) for name in (encoding.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
    docs = ODD + [(100 + i, prose(i, 3 * i)) for i in range(40)]
    found = alignment.align_documents(table(spark, docs, run="1", n_a="'x'"), *paths, part_pairs=part_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == direct_alignment(docs, *paths)
    if part_pairs > 50:
        assert alignment.align_documents(table(spark, []), *paths).count() == 0
