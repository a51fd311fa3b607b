"""Byte-pair encoding over fragments that no vocabulary token can span."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from ridgeline.llm.encoding import merge_ranks, share_vocabulary
from ridgeline.session import ship_package

WORD_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 200_000


class WordCache(dict):
    """Results by word; words beyond the first ``limit`` are worked out anew each time."""

    def __init__(self, encode: Callable[[str], tuple], limit: int = CACHED_WORDS) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> tuple:
        value = self.encode(word)
        if len(self) < self.limit:
            self[word] = value
        return value


class FragmentEncoder:
    """Encodes and decodes with a BPE vocabulary that marks word ends and drops white space.

    Two neighbouring bytes that never stand side by side inside a token can
    never be merged, so the text is certain to be cut between them.  The
    fragments are encoded one by one and their ids concatenated.
    """

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        model, added = content["model"], content["added_tokens"]
        ranks = merge_ranks(model, model["end_of_word_suffix"])
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in ranks:
            codes = np.frombuffer(token, np.uint8)
            self.joined[codes[:-1], codes[1:]] = True
        self.bpe = tiktoken.Encoding("fragments", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.token = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in added}
        self.special = {t["content"]: t["id"] for t in added}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.splitter = Split(Regex(split["pattern"]["Regex"]), behavior="removed", invert=True)
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer
        self.cache = WordCache(self._word)

    def fragments(self, word: bytes) -> list[bytes]:
        """``word`` cut wherever two bytes cannot belong to one token."""
        codes = np.frombuffer(word, np.uint8)
        cuts = (np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1).tolist()
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _word(self, word: str) -> tuple[int, str, str]:
        ids = [i for part in self.fragments(word.encode() + b"\xff") for i in self.bpe._encode_single_piece(part)]
        return self._known(ids)

    def _known(self, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), " ".join(map(str, ids)), " ".join(self.token[i] for i in ids)

    def _words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")  # composed already, lower-cased letter by letter, and of settled letter classes
        except UnicodeEncodeError:
            return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return self.words.findall(text.lower())

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as decimal numbers, and the decoded text, each joined by spaces."""
        words: list[tuple[int, str, str]] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                words.append(self._known([self.special[part]]))
            else:
                words.extend(map(self.cache.__getitem__, self._words(part)))
        return sum(map(itemgetter(0), words)), " ".join(map(itemgetter(1), words)), " ".join(map(itemgetter(2), words))


@functools.lru_cache(maxsize=2)
def fragment_encoder(vocabulary: str) -> FragmentEncoder:
    """Encoder for the vocabulary, built once per Python worker."""
    return FragmentEncoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes and decodes every text: ``doc_id``, ``n_tokens``, ``ids``, ``decoded``.

    ``ids`` holds decimal token ids joined by one space.  ``decoded`` is the
    text of the tokens as the vocabulary spells them, joined by one space.  A
    null text is empty and gives 0 tokens and two empty strings.  Rows are
    encoded independently: repeated ids give repeated rows.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):  # results are several times as long as the texts
                part = batch.slice(start, 256)
                done = [encoder.encode(t.as_py() or "") for t in part["text"]]
                columns = [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
                yield pa.record_batch([part["doc_id"], *columns], names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")
