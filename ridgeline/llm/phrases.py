"""Fingerprints of documents from their Lempel-Ziv phrases."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridgeline.llm.hashing import span_hashes
from ridgeline.session import ship_package

SIGNATURE_SIZE = 128
RANGE_DOCUMENTS = 10_000


def parse_phrases(data: bytes, known: set[bytes], start: int = 0) -> tuple[list[int], int]:
    """Cuts ``data`` from ``start`` on into dictionary phrases: each is the shortest one not yet ``known``.

    Returns the phrases' ends and where an unfinished last phrase begins.  All
    beginnings of a known phrase are known as well, so the search may start
    from the length of the phrase before.
    """
    ends, size, length, add = [], len(data), 1, known.add
    while start < size:
        phrase = data[start:start + length]
        if phrase in known:
            while phrase in known:
                if start + length >= size:
                    return ends, start
                length += 1
                phrase = data[start:start + length]
        else:
            length = len(phrase)
            while length > 1:
                shorter = data[start:start + length - 1]
                if shorter in known:
                    break
                length -= 1
                phrase = shorter
        add(phrase)
        start += length
        ends.append(start)
    return ends, start


def phrase_signature(data: bytes, ends: list[int]) -> np.ndarray:
    """The ``SIGNATURE_SIZE`` smallest hashes of the phrases that end at ``ends``, ascending."""
    stops = np.array(ends, dtype=np.int64)
    hashes = span_hashes(np.frombuffer(data, np.uint8), np.r_[0, stops[:-1]][:len(stops)], stops)
    hashes = (hashes >> np.uint64(32)).astype("<u4")
    if len(hashes) > 2 * SIGNATURE_SIZE:
        hashes = np.partition(hashes, 2 * SIGNATURE_SIZE)[:2 * SIGNATURE_SIZE]
    return np.unique(hashes)[:SIGNATURE_SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common, from 0 to 1: 1 for equal texts, two empty ones included.

    Of the smallest hashes of both signatures together, the share that both hold.
    """
    both = np.sort(np.concatenate([a, b]))
    shared = both[1:][both[1:] == both[:-1]]
    smallest = np.unique(both)[:SIGNATURE_SIZE]
    return 1.0 if not len(smallest) else float(np.count_nonzero(shared <= smallest[-1]) / len(smallest))


def with_next_range(docs: DataFrame, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Deals documents into ranges of ``doc_id``, each closed by the first document of the next range.

    Adds ``_range`` and ``_closing`` and sorts each partition, so a task that
    walks through its rows sees every document's successor.  The last range is
    closed by the very first document.  Null ids come first.  Range borders
    are quantiles of the ids, worked out once.
    """
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("_order"))
    ranges = max(1, -(-docs.count() // range_documents))
    shares = F.array([F.lit(i / ranges) for i in range(1, ranges)] or [F.lit(0.5)])
    found = docs.agg(F.percentile_approx("_order", shares, max(10_000, 10 * ranges))).first()[0]
    borders = np.unique(np.array(found or [], dtype=np.int64))

    @F.pandas_udf(LongType())
    def range_of(value: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, value.to_numpy(), side="right"))

    ranged = docs.withColumn("_range", range_of("_order"))
    by_range = Window.orderBy("_range")
    everything = Window.partitionBy()
    first = (docs.select("_order").withColumn("_range", range_of("_order"))
             .groupBy("_range").agg(F.min("_order").alias("_order"))
             .select("_order", F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(everything)).alias("_range")))
    closing = (docs.join(F.broadcast(first), "_order")  # one id for every range_documents documents
               .groupBy("_order", "_range").agg(F.min("text").alias("text"), F.first("doc_id").alias("doc_id")))
    rows = (ranged.withColumn("_closing", F.lit(False))
            .unionByName(closing.withColumn("_closing", F.lit(True))))
    return rows.repartition(ranges, "_range").sortWithinPartitions("_range", "_closing", "_order", "text")


def fingerprint_documents(docs: DataFrame, range_documents: int = RANGE_DOCUMENTS) -> DataFrame:
    """Fingerprint of every text and of an edited copy, and how alike they are.

    A text is parsed into Lempel-Ziv phrases, each the shortest string that is
    not a phrase yet; the fingerprint holds the smallest hashes of the set of
    phrases.  In the edited copy, the last half of the characters (rounded
    down) gives way to as many first characters of the next document by
    ascending ``doc_id``; the last document is followed by the first.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness of text and copy) and
    ``near_next`` (likeness of the text and the next one).  Null texts are
    empty.  Rows that share an id are ordered by their text.
    """
    ship_package(docs.sparkSession)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            done = []
            columns = [batch[c] for c in ("doc_id", "text", "_range", "_closing")]
            for doc_id, text, place, closing in zip(*columns, strict=True):
                text, place, closing = text.as_py(), place.as_py(), closing.as_py()
                data, half = text.encode(), len(text) // 2
                head = text[:len(text) - half]
                known: set[bytes] = set()
                if closing:
                    ends, rest = parse_phrases(data, known)
                    start = []
                else:
                    start, rest = parse_phrases(head.encode(), known)
                    ends = start + parse_phrases(data, known.copy(), rest)[0]
                signature = phrase_signature(data, ends)
                if before and before["place"] == place:
                    done.append(compare(before, text, signature))
                before = None if closing else {
                    "doc_id": doc_id.as_py(), "place": place, "n_chars": len(text), "half": half, "head": head,
                    "known": known, "start": start, "rest": rest, "signature": signature}
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=FINGERPRINT_SCHEMA)

    return with_next_range(docs, range_documents).mapInArrow(
        fingerprint, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")


FINGERPRINT_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare(document: dict, next_text: str, next_signature: np.ndarray) -> dict:
    """Result row of a parsed document once the next text is known.

    The edited copy begins like the document, so its parse goes on from there.
    """
    edited = (document["head"] + next_text[:document["half"]]).encode()
    more, _ = parse_phrases(edited, document["known"], document["rest"])
    signature = phrase_signature(edited, document["start"] + more)
    return {
        "doc_id": document["doc_id"], "n_chars": document["n_chars"],
        "edited_sha256": hashlib.sha256(edited).hexdigest(),
        "fingerprint": base64.b64encode(document["signature"].tobytes()).decode(),
        "edited_fingerprint": base64.b64encode(signature.tobytes()).decode(),
        "near_edited": likeness(document["signature"], signature),
        "near_next": likeness(document["signature"], next_signature)}
