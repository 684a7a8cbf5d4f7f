import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe
from tessera.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tessera.llm.packing import best_fit, dominating_sets, encode_words, pack_documents

WORDS, BYTES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def made_up_texts(n, seed):
    """Words, symbols and white space of many kinds, in any order."""
    rng = random.Random(seed)
    parts = [
        "the", "ing", "Tion", "é", "É", "ß", "日本", "́", "J̌", "'s", "'LL", "12", "½", "!!", "$$$", "<|endoftext|>", "<|", "<|EndOfText|>", "<|STARTOFTEXT|>",
        " ", " ", " ", " ", "\n", "\t", "  ", " \n", " ", " ", "\x1c", "\x0b", "😀", "K", "İ", "Σ", "ας", "\x00", "_", "Ǆ",
    ]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)], tokenizer


def test_codec_equals_the_library():
    texts = [*made_up_texts(1500, 1), "a" * 3000, "ab " * 900, "the" * 700, " lead", "trail ", ""]
    want, tokenizer = library_ids(BYTES, texts)
    codec = BytePairCodec(BYTES)
    for text, ids in zip(texts, want):
        got = codec.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids, repr(text)
        assert codec.decode(got) == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones_do(monkeypatch):
    rng, codec = random.Random(2), BytePairCodec(BYTES)
    words = ["".join(rng.choice("theing") for _ in range(rng.randint(1, 200))).encode() for _ in range(300)]
    short = [codec.merge(w) for w in words]
    monkeypatch.setattr(bpe, "SHORT_WORD", 0)
    assert [codec.merge(w) for w in words] == short


def test_documents_round_trip(documents):
    rows = dict(enumerate(made_up_texts(50, 3))) | {90: None, 91: "", 92: "x y " * 50_000}
    docs = documents(rows).withColumn("ids", F.lit(1))
    got = {r["doc_id"]: r["text"] for r in decode_documents(encode_documents(docs, BYTES), BYTES).collect()}
    assert got == {i: t or "" for i, t in rows.items()}


def test_words_encode_as_whole_texts_do():
    texts = made_up_texts(1500, 4)
    want, _ = library_ids(WORDS, texts)
    for text, ids, got in zip(texts, want, encode_words(texts, WORDS)):
        assert np.frombuffer(got, "<u4").tolist() == ids, repr(text)


def fewest(items, capacity):
    """The least number of sequences, by trying all ways."""
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            rest = list(rooms)
            rest.remove(room)
            go(i + 1, [*rest, room - items[i]])
        go(i + 1, [*rooms, capacity - items[i]])

    go(0, [])
    return best


def test_sets_hold_all_pieces_and_fixing_them_costs_nothing():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.randint(5, 30)
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = {s: items.count(s) for s in items}
        left = dict(counts)
        fixed = dominating_sets(left, capacity)
        rest = [s for s, n in left.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + (fewest(rest, capacity) if rest else 0) == fewest(items, capacity)
        packed = defaultdict(int)
        for content, n in fixed + best_fit(left, capacity):
            assert sum(content) <= capacity
            for s in content:
                packed[s] += n
        assert packed == counts


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_documents(documents, capacity):
    rng = random.Random(6)
    rows = {i: " ".join(rng.choice(["the", "of", "zq"]) for _ in range(rng.randint(0, 40))) for i in range(200)}
    rows |= {500: None, 501: "word " * 5000}
    ids, _ = library_ids(WORDS, [t or "" for t in rows.values()])
    ids = {i: [*x, 0] for i, x in zip(rows, ids)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(rows), WORDS, capacity).collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, x in ids.items():
        starts = range(0, len(x), capacity)
        assert sorted(pieces[i]) == [(n, s, min(capacity, len(x) - s)) for n, s in enumerate(starts)]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.1 * -(-sum(map(len, ids.values())) // capacity) + 1


def test_nothing_to_pack(documents):
    assert pack_documents(documents([]), WORDS).collect() == []
