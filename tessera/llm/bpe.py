"""Byte-pair encoding and decoding with a public byte-level vocabulary."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.common import text_or_empty

# How byte-level vocabularies of this kind cut a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Longer words are merged with a heap, since scanning them would take quadratic time.
SHORT_WORD = 256
# Encoded words that a task keeps.
REMEMBERED = 400_000
_NO_RANK = 1 << 60


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Loose(Exception):
    """A piece between spaces that white space begins or ends."""


class _Remembered(dict):
    """Encodes a key when it is first asked for, and starts anew once full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        value = self.encode(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class BytePairCodec:
    """Encodes texts to token ids, packed as little-endian uint32, and decodes them.

    ``path`` is a tokenizers file with a byte-level BPE model. Its special tokens are
    recognised in texts.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, characters = spec["model"]["vocab"], byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(*vocabulary.values(), *special.values()) + 1
        self.tokens = [b""] * size
        for token, i in vocabulary.items():
            if token not in special:
                self.tokens[i] = bytes(characters[c] for c in token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.byte_ids = [0] * 256
        for c, b in characters.items():
            self.byte_ids[b] = vocabulary[c]
        self.size = size
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left] * size + vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.words = _Remembered(self._word)
        self.spaced = _Remembered(self._spaced)

    def merge(self, word: bytes) -> list[int]:
        """The token ids of one word: join the adjacent pair of lowest rank until none has a rank.

        The parts lie in one array and the ranks of adjacent parts in another. The least
        rank is found by scanning; its right part goes and both ranks beside it are renewed.
        """
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        size, rank_of = self.size, self.ranks.get
        ranks = [rank_of(a * size + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == _NO_RANK:
                break
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] * size + parts[i], _NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] * size + parts[i + 1], _NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same result for a long word, with the pairs in a heap and the parts linked."""
        n, size, rank_of = len(parts), self.size, self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank_of(a * size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (r := rank_of(parts[left] * size + parts[right])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> bytes:
        return np.array(self.merge(word.encode("utf-8", "replace")), "<u4").tobytes()

    def _spaced(self, piece: str) -> bytes:
        """A piece of text with one space before it, none of it white space at either end."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Loose
        return b"".join(map(self.words.__getitem__, WORDS.findall(" " + piece)))

    def _plain(self, text: str) -> bytes:
        # Words never reach across a single space between other characters, so such pieces stand alone.
        first, *rest = text.split(" ")
        try:
            if first and not first[0].isspace() and not first[-1].isspace():
                return b"".join(map(self.words.__getitem__, WORDS.findall(first))) + b"".join(map(self.spaced.__getitem__, rest))
        except _Loose:
            pass
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def encode(self, text: str) -> bytes:
        if self.cut and any(token in text for token in self.special):
            return b"".join(self.special[part] if i % 2 else self._plain(part) for i, part in enumerate(self.cut.split(text)))
        return self._plain(text)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def _codec(path: str) -> BytePairCodec:
    """Each worker process reads a vocabulary once."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text as little-endian uint32.

    ``vocabulary`` is the path of a tokenizers file that every executor can open. Null texts
    are empty and have no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [codec.encode(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [codec.decode(ids.as_py() or b"") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
