"""Pack tokenised documents into sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so the packing is worked out on how many
pieces have each length, however many documents there are. First come the sets that
are at least as good as any other for their largest piece (Martello and Toth's dominance
reduction); the remainder is packed best fit, longest first. Documents then take the
places in Spark.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import store, task_count, text_or_empty

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Encoded pieces of text that a task keeps.
REMEMBERED = 600_000
# Marks that often follow a word; between letters and these every token ends (but for the
# letter İ, whose small form ends with a mark of its own).
_MARKS = b".,!?;:#$%&*|)"

_tokenizers: dict = {}


def _tokenizer(path: str):
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        _tokenizers[path] = (tokenizer, {}, ends_word)
    return _tokenizers[path]


def encode_words(texts: list[str], path: str) -> list[bytes]:
    """Token ids of texts (little-endian uint32) by a tokenizer whose tokens never contain white space.

    The pieces between spaces and line breaks then encode on their own, as do words and the
    marks after them, so each different one is encoded once. ASCII capitals are folded first, as the tokenizer itself does,
    but for texts with combining marks, where the order of the two steps could matter, and those
    with ``<|``, as special tokens only count in their own case.
    """
    tokenizer, known, ends_word = _tokenizer(path)
    split = []
    for text in texts:
        data = text.encode("utf-8", "replace")
        if b"\xcc" not in data and b"\xcd" not in data and b"<|" not in data:
            data = data.lower()
        split.append(data.replace(b"\n", b" ").split(b" "))
    if len(known) > REMEMBERED:
        known.clear()

    def is_word(piece: bytes) -> bool:
        """Whether the piece is letters alone, also in the form that the tokenizer gives it."""
        return piece.isalpha() or (text := piece.decode()).isalpha() and is_normalized("NFC", text) and "İ" not in text

    marked = {}
    unknown = set().union(*split).difference(known)
    for piece in list(unknown):
        word = piece.rstrip(_MARKS)
        if len(word) < len(piece) and is_word(word):
            marked[piece] = word, piece[len(word) :]
            unknown.remove(piece)
    unknown = unknown.union(*marked.values()).difference(known)
    # Words are one unit each, so many encode in one go and part at the tokens that end a word.
    if words := list(filter(is_word, unknown)):
        ids = np.array(tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(ends_word[ids]) + 1) * 4).tolist()
        if len(ends) == len(words):  # else a letter is too new for the tokenizer
            data = ids.tobytes()
            known.update(zip(words, (data[a:b] for a, b in zip([0, *ends], ends))))
            unknown.difference_update(words)
    new = list(unknown)
    for piece, found in zip(new, tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
        known[piece] = np.array(found.ids, "<u4").tobytes()
    for piece, (word, marks) in marked.items():
        known[piece] = known[word] + known[marks]
    return [b"".join(map(known.__getitem__, pieces)) for pieces in split]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, close each with id 0, and cut those above ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian
    uint32). ``tokenizer`` is the path of a tokenizers file that lower-cases and drops white
    space. Null and empty texts are the closing id alone.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 250) for i in range(0, batch.num_rows, 250)):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode_words(part.column(1).to_pylist(), tokenizer)):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((doc_id, i, at // 4, len(piece) // 4, piece))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _take(counts: dict[int, int], sizes: list[int], length: int, n: int) -> None:
    counts[length] -= n
    if not counts[length]:
        del counts[length]
        sizes.pop(bisect_left(sizes, length))


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix the sets that no other way of filling up their largest piece can beat.

    ``counts`` (pieces of each length) loses what is fixed. For each length from the longest:
    a piece that nothing fits beside stays alone; one with an exact partner takes it; one
    that has room for a single piece only takes the longest that fits; and one with
    room for two takes the longest if no two together are longer. Returns each set's
    lengths and how often it is used.
    """
    fixed, sizes = [], sorted(counts)
    for length in sorted(counts, reverse=True):
        while counts.get(length):
            room = capacity - length
            others = counts.copy() if counts[length] > 1 else {k: v for k, v in counts.items() if k != length}
            if counts[length] > 1:
                others[length] -= 1
            fitting = [s for s in sizes if s <= room and others.get(s)]
            if not fitting:
                fixed.append(((length,), n := counts[length]))
                _take(counts, sizes, length, n)
                continue
            best = fitting[-1]
            smallest = [s for s in fitting[:3] for _ in range(min(3, others[s]))][:3]
            if best != room and sum(smallest[:2]) <= room and len(smallest) > 1:
                if sum(smallest) <= room and len(smallest) > 2:
                    break
                pairs = (a + b for a in fitting for b in fitting[max(0, bisect_right(fitting, room - a) - 2) : bisect_right(fitting, room - a)] if a != b or others[a] > 1)
                if max(pairs, default=0) > best:
                    break
            n = counts[length] // 2 if best == length else min(counts[length], counts[best])
            fixed.append(((length, best), n))
            _take(counts, sizes, length, n)
            _take(counts, sizes, best, n)
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces, longest first, each into the fullest sequence with room for it.

    Sequences with the same content are handled together.
    """
    rooms, open_ = [], {}

    def add(content: tuple[int, ...], room: int, n: int) -> None:
        if room not in open_:
            insort(rooms, room)
            open_[room] = []
        open_[room].append((content, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, content, n = capacity, (), left
            each = min(room // length, left)  # a sequence stays the fullest until it has no more room
            used = min(n, left // each)
            add(content + (length,) * each, room - each * length, used)
            left -= used * each
            if n > used and content:
                add(content, room, n - used)
    return [group for groups in open_.values() for group in groups]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``doc_id``, ``piece``, ``length``).

    Sequences have no gaps, and every piece gets a place. Pieces of one length are
    numbered in groups by a hash, so that a very common length is spread over many tasks.
    """
    groups = task_count(pieces.sparkSession)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    packed = dominating_sets(counts, capacity) + best_fit(counts, capacity)

    # Each place in a set is a stretch of pieces of one length, in consecutive sequences.
    slots, numbered, sequence = [], {}, 0
    for content, n in packed:
        offset = 0
        for length in content:
            slots.append((length, numbered.get(length, 0), sequence, offset))
            numbered[length] = numbered.get(length, 0) + n
            offset += length
        sequence += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    @pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (lengths.to_numpy(np.int64) << 48) + numbers.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + numbers.to_numpy(np.int64) - slots[at, 1], "offset": slots[at, 3]})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_within", within).join(starts, ["length", "_group"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece with a checksum of its ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Documents up to
    ``capacity`` tokens stay whole. An empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(store(pieces, "token-pieces"), capacity)
