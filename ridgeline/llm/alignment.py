"""Aligns the tokens of two tokenizers and counts which of them stand for the same text across a corpus.

Each text is encoded by a byte-level BPE vocabulary (side A) and a
SentencePiece model (side B).  Where tokens of both sides end at the same
byte, a group closes; all A and B tokens of a group are linked.  The count of
an (A, B) pair is the number of documents that link it.

Counting spills.  Tasks write what they found as sorted, compressed *runs*:
the pairs of some megabytes of text with their document counts, and each
document's links.  The runs' pairs are dealt into parts by a hash of the
pair, and each part merges its runs through a heap, which adds up equal pairs
in order of their A token.  The totals then go back to the runs they came
from, where every document adds up its own links.  A pair costs one entry per
run at most, however many documents have it.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.encoding import byte_level_encoding, byte_of_character, share_vocabulary
from ridgeline.llm.storage import stored
from ridgeline.llm.words import run_positions, sums_between, text_slices
from ridgeline.session import ship_package

PIECE_VOCABULARY = "piece_bpe_32k.model"
PART_PAIRS = 500_000
RUN_BYTES = 2 << 20  # text of a run; its tokens and links take about 100 times as much memory
_ID_BITS = 20  # a pair is one integer: the A id above the B id


class Vocabularies(NamedTuple):
    """Both encoders, and the bytes and the written id of every token."""

    a: object
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    written: pa.Array


@functools.lru_cache(maxsize=1)
def load_vocabularies(a: str, b: bytes) -> Vocabularies:
    """Encoders from the files' contents, built once per Python worker."""
    byte = byte_of_character()
    content = json.loads(a)
    a_bytes = [b""] * (1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])]))
    for token, i in content["model"]["vocab"].items():
        a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    model = sentencepiece.SentencePieceProcessor(model_proto=b)
    size = model.get_piece_size()
    b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
    # An id is written with the mark that follows it: a comma inside its side of a group, else "|" after A and ";" after B.
    written = [f"{i}{mark}" for side, marks in ((len(a_bytes), ",|"), (size, ",;")) for i in range(side) for mark in marks]
    return Vocabularies(byte_level_encoding(a), model, pa.array(a_bytes, pa.large_binary()),
                        pa.array(b_bytes, pa.large_binary()), pa.array(written, pa.large_string()))


class Alignment(NamedTuple):
    """Tokens of several texts in order, the group of each, and what stands before each text (plus the totals)."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_before: np.ndarray
    b_before: np.ndarray
    groups_before: np.ndarray


def _tokens(ids: np.ndarray, table: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The joined values of ``ids`` in ``table``, and where each ends."""
    values = table.take(pa.array(ids))
    if not len(ids):
        return memoryview(b""), np.empty(0, np.int64)
    ends = np.frombuffer(values.buffers()[1], np.int64)[1:len(ids) + 1]
    return memoryview(values.buffers()[2]).cast("B")[:ends[-1]], ends


def align_texts(texts: list, words: Vocabularies) -> Alignment:
    """Encodes each text, with a space in front, by both sides and groups the tokens.

    Null and empty texts have no tokens, nor have texts that a side does not
    give back byte for byte.
    """
    sides: tuple[list, list] = ([], [])
    for text in texts:
        found = [np.empty(0, np.int64)] * 2
        if text:
            whole = (" " + text).encode()
            ids = (words.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64),
                   np.array(words.b.encode(text), dtype=np.int64))
            if all(_tokens(i, table)[0] == whole for i, table in zip(ids, (words.a_bytes, words.b_bytes), strict=True)):
                found = ids
        for side, ids in zip(sides, found, strict=True):
            side.append(ids)
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in sides)
    a_before, b_before = (np.r_[0, np.cumsum([len(ids) for ids in side], dtype=np.int64)] for side in sides)
    a_ends, b_ends = _tokens(a, words.a_bytes)[1], _tokens(b, words.b_bytes)[1]
    a_marks, b_marks = (np.zeros((ends[-1] if len(ends) else 0) + 1, dtype=bool) for ends in (a_ends, b_ends))
    a_marks[a_ends], b_marks[b_ends] = True, True
    a_closed, b_closed = (np.r_[0, np.cumsum(marks[ends])] for marks, ends in ((b_marks, a_ends), (a_marks, b_ends)))
    return Alignment(a, b, a_closed[:-1], b_closed[:-1], a_before, b_before, a_closed[a_before])


def written_groups(found: Alignment, words: Vocabularies) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A and B by group, in order."""
    groups = found.groups_before[-1]
    a_last, b_last = (np.diff(np.r_[group, groups]) for group in (found.a_group, found.b_group))
    a_sizes, b_sizes = (np.bincount(group, minlength=groups) for group in (found.a_group, found.b_group))
    order = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    order[np.arange(len(found.a)) + (np.cumsum(b_sizes) - b_sizes)[found.a_group]] = 2 * found.a + a_last
    order[np.arange(len(found.b)) + np.cumsum(a_sizes)[found.b_group]] = 2 * (len(words.a_bytes) + found.b) + b_last
    text, ends = _tokens(order, words.written)
    ends = np.r_[0, ends][found.a_before + found.b_before].tolist()
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        yield bytes(text[start:max(start, end - 1)])


def _distinct(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of every group, how often each occurs there, and where each group starts."""
    keys, times = np.unique((group << _ID_BITS) | ids, return_counts=True)
    return keys & ((1 << _ID_BITS) - 1), times, np.searchsorted(keys >> _ID_BITS, np.arange(groups + 1))


def linked_pairs(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every text and pair linked in it: the text's number, the pair, and the number of links."""
    groups = int(found.groups_before[-1])
    a, a_times, a_start = _distinct(found.a_group, found.a, groups)
    b, b_times, b_start = _distinct(found.b_group, found.b, groups)
    group = np.repeat(np.arange(groups), np.diff(a_start))
    partners = np.diff(b_start)[group]
    partner = run_positions(b_start[:-1][group], partners)
    text = np.searchsorted(found.groups_before, np.arange(groups), side="right") - 1
    text, pair = np.repeat(text[group], partners), (np.repeat(a, partners) << _ID_BITS) | b[partner]
    times = np.repeat(a_times, partners) * b_times[partner]
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])][:len(text)])
    return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8" if len(values) and values.max() >> 31 else "<i4").tobytes(), 1)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    values = zstandard.decompress(data)
    return np.frombuffer(values, "<i8" if len(values) == 8 * size else "<i4").astype(np.int64)


_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                       ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_RUN = pa.schema([("documents", pa.list_(_DOCUMENT)), ("n_pairs", pa.int64()), ("pairs", pa.binary()), ("held", pa.binary()),
                  ("n_records", pa.int64()), ("sizes", pa.binary()), ("places", pa.binary()), ("links", pa.binary())])
_RUN_DDL = ("documents array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>>, "
            "n_pairs bigint, pairs binary, held binary, n_records bigint, sizes binary, places binary, links binary")


def _spill_runs(docs: DataFrame, a: Broadcast, b: Broadcast) -> DataFrame:
    """One row per run: its documents, its distinct pairs with their document counts, and each document's links."""

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_vocabularies(a.value, b.value)
        for batch in text_slices(batches, RUN_BYTES):
            found = align_texts(batch["text"].to_pylist(), words)
            text, pair, links = linked_pairs(found)
            pairs, place, held = np.unique(pair, return_inverse=True, return_counts=True)
            sizes = np.bincount(text, minlength=len(batch))
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in written_groups(found, words)]
            documents = pa.StructArray.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.diff(found.a_before)), pa.array(np.diff(found.b_before)),
                 pa.array(np.diff(found.groups_before)), pa.array(sums_between(links, np.r_[0, np.cumsum(sizes)])),
                 pa.array(digests, pa.string())], fields=list(_DOCUMENT))
            yield pa.record_batch(
                [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), documents), [len(pairs)], [_packed(pairs)],
                 [_packed(held)], [len(place)], [_packed(sizes)], [_packed(place)], [_packed(links)]], schema=_RUN)

    return docs.select("doc_id", "text").mapInArrow(spill, _RUN_DDL).withColumn("run", F.monotonically_increasing_id())


def _part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts


def _merge_runs(runs: DataFrame, parts: int) -> DataFrame:
    """Document counts of all pairs, sent back to each run in the order of its pairs (``run``, ``part``, ``counts``).

    Each part also returns a row without a run: the highest count of every A token among its pairs.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, held = _unpacked(row["pairs"], row["n_pairs"]), _unpacked(row["held"], row["n_pairs"])
                part = _part_of(pairs, parts)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                used = np.flatnonzero(np.diff(edges))
                cuts = [order[edges[p]:edges[p + 1]] for p in used]
                yield pa.record_batch([pa.array(used), pa.array([row["run"]] * len(used), pa.int64()),
                                       pa.array([len(c) for c in cuts], pa.int64()),
                                       pa.array([_packed(pairs[c]) for c in cuts], pa.binary()),
                                       pa.array([_packed(held[c]) for c in cuts], pa.binary())],
                                      names=["part", "run", "n_pairs", "pairs", "held"])

    def entries(pairs: np.ndarray, held: np.ndarray) -> Iterator[tuple[int, int]]:
        for start in range(0, len(pairs), 4096):
            yield from zip(pairs[start:start + 4096].tolist(), held[start:start + 4096].tolist(), strict=True)

    def merge(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        runs = [_unpacked(r["pairs"], r["n_pairs"]) for r in rows]
        merged = heapq.merge(*(entries(p, _unpacked(r["held"], r["n_pairs"])) for p, r in zip(runs, rows, strict=True)))
        every = np.fromiter(merged, dtype=np.dtype((np.int64, 2)), count=sum(map(len, runs)))
        first = np.flatnonzero(np.r_[True, every[1:, 0] != every[:-1, 0]])
        pairs, counts = every[first, 0], np.add.reduceat(every[:, 1], first)
        token = pairs >> _ID_BITS
        start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        back = [_packed(counts[np.searchsorted(pairs, p)]) for p in runs]
        return pa.table({
            "run": pa.array([*(r["run"] for r in rows), None], pa.int64()),
            "part": pa.array([rows[0]["part"]] * (len(rows) + 1), pa.int64()),
            "n_pairs": pa.array([*map(len, runs), len(start)], pa.int64()),
            "tokens": pa.array([None] * len(rows) + [_packed(token[start])], pa.binary()),
            "counts": pa.array([*back, _packed(np.maximum.reduceat(counts, start))], pa.binary())})

    dealt = runs.select("run", "n_pairs", "pairs", "held").mapInArrow(
        deal, "part bigint, run bigint, n_pairs bigint, pairs binary, held binary")
    return dealt.groupBy("part").applyInArrow(merge, "run bigint, part bigint, n_pairs bigint, tokens binary, counts binary")


def _highest_counts(merged: DataFrame) -> np.ndarray:
    """The highest count of every A token; at most one row per token reaches the driver."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(1 << _ID_BITS, dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                token = _unpacked(row["tokens"], row["n_pairs"])
                best[token] = np.maximum(best[token], _unpacked(row["counts"], row["n_pairs"]))
        known = np.flatnonzero(best)
        yield pa.record_batch([pa.array(known), pa.array(best[known])], names=["token", "best"])

    best = np.zeros(1 << _ID_BITS, dtype=np.int64)
    parts = merged.where(F.col("run").isNull()).select("n_pairs", "tokens", "counts")
    for token, count in parts.mapInArrow(highest, "token bigint, best bigint").groupBy("token").agg(F.max("best")).collect():
        best[token] = count
    return best


def align_documents(docs: DataFrame, a_path: str, b_path: str, part_pairs: int = PART_PAIRS) -> DataFrame:
    """Aligned tokens of every document, and how common its links are in the whole corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their A token, ties
    included), ``count_sum`` (over all links) and ``groups_sha256``, a
    checksum of ``written_groups``: that text is longer than the document
    itself, so it stays in the task.

    Texts without tokens (see ``align_texts``) have zeros and an empty
    checksum.  Repeated rows are documents of their own, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(b_path, "rb") as file:
        b = spark.sparkContext.broadcast(file.read())
    runs = stored(_spill_runs(docs, share_vocabulary(spark, a_path), b))
    parts = (runs.agg(F.sum("n_pairs")).first()[0] or 0) // part_pairs + 1
    merged = stored(_merge_runs(runs, parts))
    best = spark.sparkContext.broadcast(_highest_counts(merged))

    def credit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names if name != "documents"}
                pairs = _unpacked(row["pairs"], row["n_pairs"])
                counts = np.empty(len(pairs), dtype=np.int64)
                back = sorted(row["back"] or [], key=lambda r: r["part"])
                counts[np.argsort(_part_of(pairs, parts), kind="stable")] = np.concatenate(
                    [np.empty(0, np.int64), *(_unpacked(r["counts"], r["n_pairs"]) for r in back)])
                place, links = (_unpacked(row[name], row["n_records"]) for name in ("places", "links"))
                documents = batch["documents"][i].values
                edges = np.r_[0, np.cumsum(_unpacked(row["sizes"], len(documents)))]
                top = counts == best.value[pairs >> _ID_BITS]
                given = {name: documents.field(name) for name in _DOCUMENT.names}
                yield pa.record_batch({
                    **{name: given[name] for name in _DOCUMENT.names[:-1]},
                    "n_best": pa.array(sums_between(links * top[place], edges)),
                    "count_sum": pa.array(sums_between(links * counts[place], edges)),
                    "groups_sha256": given["groups_sha256"]})

    back = merged.where(F.col("run").isNotNull()).groupBy("run").agg(F.collect_list(F.struct("part", "n_pairs", "counts")).alias("back"))
    return runs.drop("held").join(back, "run", "left").mapInArrow(
        credit, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                "count_sum bigint, groups_sha256 string")
