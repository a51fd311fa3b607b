"""Sum-of-squares packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.encoding import byte_level_encoding, share_vocabulary
from ridgeline.session import checkpoint_root, ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BLOCK_PIECES = 50_000


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: only the first may fall short of ``capacity`` when it is cut."""
    whole, rest = divmod(tokens, capacity)
    return [rest] * (rest > 0) + [capacity] * whole


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of each encoded document: its place in the document, length and checksum.

    A document is its token ids followed by ``end_id``; a null text is empty.
    Documents longer than ``capacity`` are cut.  Every input row is a document
    of its own, repeated and null ``doc_id`` included; other columns are ignored.
    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit integers.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end)
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    checksum = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
                    rows.append((doc_id, piece, start, length, checksum))
                    start += length
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES, strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each item, placed in the given order.

    With ``open_[g]`` the number of sequences that have ``g`` tokens left, an
    item goes where the sum of the squares of ``open_`` becomes smallest: into
    an open sequence or a new one.  Ties go to the smallest gap.
    """
    open_ = np.zeros(capacity + 1, dtype=np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, size in enumerate(lengths.tolist()):
        gap = capacity
        if size < capacity:
            here, left = open_[size:], open_[:capacity + 1 - size]
            change = 2 * (left - here) + 2
            change[0] = 1 - 2 * here[0]  # a full sequence is no longer open
            change[here == 0] = np.iinfo(np.int64).max
            change[-1] = 2 * left[-1] + 1  # a new sequence
            gap = size + int(change.argmin())
        if gap == capacity:
            target, used = used, used + 1
        else:
            target = members[gap].pop()
            open_[gap] -= 1
        sequence[i], offset[i] = target, capacity - gap
        if gap > size:
            members[gap - size].append(target)
            open_[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Pieces are dealt evenly into blocks of about ``block_pieces``, and each
    block is packed by itself, so a task's memory does not depend on the
    corpus.  A block leaves a few sequences partly empty, which is below 0.1 %
    at this block size.  Long pieces are placed first, longest first; pieces
    under a fifth of the capacity then fill the gaps in mixed order.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    fixed = pieces.checkpoint()  # encoded once; row positions below stay the same in a retry
    blocks = max(1, round(fixed.count() / block_pieces))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        length = block["length"].to_numpy()
        mixed = (block["_row"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        small = length < capacity // 5
        block = block.iloc[np.lexsort((mixed, np.where(small, 0, -length), small))]
        sequence, offset = sum_of_squares(block["length"].to_numpy(), capacity)
        number = block["_block"].to_numpy() * (1 << 32) + sequence
        return block.assign(sequence_id=number, offset=offset).drop(columns=["_row", "_block"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (fixed.withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_block", F.pmod("_row", F.lit(blocks)))
            .groupBy("_block").applyInPandas(pack, f"{fields}, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens; one row per piece.

    An empty table gives an empty result.  See ``token_pieces`` for how
    documents are encoded and cut, and ``pack_pieces`` for the packing.
    """
    return pack_pieces(token_pieces(docs, vocabulary, capacity), capacity)
