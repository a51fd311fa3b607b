"""Byte-pair encoding of whole texts inside Spark tasks.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model.  Its
content travels to the executors with the job (a few megabytes, whatever the
corpus), so the file needs to be readable by the Spark driver only.
"""

from __future__ import annotations

import functools
import json
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

BYTE_VOCABULARY = "byte_bpe_50k.json"
# How a byte-level model splits text into words before merging.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file's text, for the tasks of a job."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_of_character() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written with the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_ranks(model: dict, word_end: str = "") -> dict[bytes, int]:
    """Token bytes and ids of a BPE model whose ids follow its merge order.

    ``word_end`` is the model's mark for the end of a word.  It becomes the
    byte 0xFF, which no UTF-8 text contains.
    """
    ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if ids != sorted(ids):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    byte = byte_of_character()
    ranks = {}
    for token, i in model["vocab"].items():
        ends = bool(word_end) and token.endswith(word_end)
        text = token[: -len(word_end)] if ends else token
        ranks[bytes(byte[c] for c in text) + b"\xff" * ends] = i
    return ranks


@functools.lru_cache(maxsize=2)
def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for the vocabulary, built once per Python worker."""
    content = json.loads(vocabulary)
    return tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=merge_ranks(content["model"]),
        special_tokens={t["content"]: t["id"] for t in content["added_tokens"]})
