import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import repeats
from tessera.llm.frontcoding import common_prefix, decode_run, encode_run, merge_runs
from tessera.llm.repeats import anchors, remove_repeats


def brute(texts, length):
    """{doc_id: the bytes left}, by counting every string of the given length."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    left = {}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - length + 1):
            if count[d[s : s + length]] > 1:
                gone[s : s + length] = True
        left[i] = bytes(np.frombuffer(d, np.uint8)[~gone])
    return left


def made_up_texts(rng, length):
    """Texts that share passages of about the given length, with different neighbours."""
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 7)))
    passage = lambda n: " ".join(word() for _ in range(n))
    common = [passage(rng.randint(length // 8, length)) for _ in range(5)]
    texts = {}
    for i in range(60):
        pieces = []
        for _ in range(rng.randint(0, 4)):
            shared = rng.choice(common)
            a = rng.randint(0, len(shared) // 3)
            pieces.append(rng.choice([passage(rng.randint(0, 30)), shared, shared[a:], shared[: len(shared) - a]]))
        texts[i] = "".join(pieces)
    return texts | {100: None, 101: "", 102: "a" * (3 * length), 103: "ab" * length, 104: texts[3], 105: "a" * length}


@pytest.mark.parametrize(("length", "seed"), [(40, 1), (40, 2), (64, 3), (400, 4)])
def test_what_is_left_equals_brute_force(documents, monkeypatch, length, seed):
    monkeypatch.setattr(repeats, "_RUN", 37)
    texts = made_up_texts(random.Random(seed), length)
    got = {r["doc_id"]: r for r in remove_repeats(documents(texts), length).collect()}
    want = brute(texts, length)
    assert {i: bytes(r["kept"]) for i, r in got.items()} == want
    for i, r in got.items():
        edges = [x for s in r["spans"] for x in (s["start"], s["end"])]
        assert edges == sorted(set(edges)) and r["n_bytes"] == len((texts[i] or "").encode())
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_bytes"] - len(want[i])


@pytest.mark.parametrize(("length", "run"), [(40, 5), (64, 50_000)])
def test_strings_of_crowded_anchors_equal_brute_force(documents, monkeypatch, length, run):
    monkeypatch.setattr(repeats, "_RUN", run)
    monkeypatch.setattr(repeats, "_ROOM", 1)
    monkeypatch.setattr(repeats, "task_count", lambda spark: 60)
    texts = made_up_texts(random.Random(length), length)
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(documents(texts), length).collect()}
    assert got == brute(texts, length)


def test_a_passage_in_most_documents_loads_no_part_alone(documents, monkeypatch):
    monkeypatch.setattr(repeats, "_ROOM", 50)
    monkeypatch.setattr(repeats, "task_count", lambda spark: 40)
    rng = random.Random(5)
    own = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, other = own(300), [own(150) for _ in range(200)]
    texts = {i: own(120) + (passage if i % 3 else other[i % 200]) + own(120) for i in range(900)}
    docs = documents(texts).selectExpr("doc_id", "cast(text as binary) as data").repartition(8)
    runs, ranges = repeats._exchanged_runs(docs, 100)
    notes, items = Counter(), Counter()
    for r in runs.collect():
        (notes if r["part"] >= ranges else items)[r["part"]] += len(r["doc_ids"]) // 8
    assert max(notes.values()) < 2 * np.median(list(notes.values()))
    assert max(n for part, n in items.items() if part >= 0) < 400
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(documents(texts), 100).collect()}
    assert got == brute(texts, 100)


def test_nothing_repeats_in_an_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []


def test_blocks_do_not_change_anchors(monkeypatch):
    rng = random.Random(3)
    data = bytes(rng.choice(b"abcd ") for _ in range(5000)) + b"x" * 700
    whole = anchors(data, 100)
    monkeypatch.setattr(repeats, "_BLOCK", 333)
    for a, b in zip(whole, anchors(data, 100)):
        assert a.tolist() == b.tolist()


def test_merging_gives_the_order_and_the_shared_prefixes():
    rng = random.Random(7)
    for k in range(6):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 30))) for _ in range(k)]
        coded = [decode_run(*encode_run(r)) for r in runs]
        assert [c[0] for c in coded] == runs
        out = [(runs[run][place], shared) for run, place, shared in merge_runs(coded)]
        assert [s for s, _ in out] == sorted(x for r in runs for x in r)
        assert all(n == common_prefix(a, b) for (a, _), (b, n) in zip(out, out[1:]))
