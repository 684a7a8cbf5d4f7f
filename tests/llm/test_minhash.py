import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.common import store
from tessera.llm.minhash import compare_with_next, edited, near_duplicate_classes


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / max(1, len(a | b))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcdefghij") + str(rng.randint(0, 99)) for _ in range(n))
    rows = {i: text(rng.randint(0, 300)) for i in range(0, 90, 2)} | {1: None, 3: "", 5: "é ü", 7: "one"}
    words = text(400).split()
    for i in range(200, 215):  # near copies, each with one word of its own
        rows[i] = " ".join([*words[:300], f"own{i}", *words[301:]])
    return rows | {300: rows[200], 301: rows[200]}


def test_edited_texts_and_likeness(documents, rows):
    got = {r["doc_id"]: r for r in compare_with_next(documents(rows).withColumn("range", F.lit(1))).collect()}
    ids = sorted(rows, reverse=True)
    assert sorted(got) == sorted(rows)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = rows[i] or "", rows[following] or ""
        changed = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert got[i]["edited_sha256"] == sha256(changed.encode()).hexdigest()
        assert got[i]["n_chars"] == len(text)
        alike = lambda a, b: sum(x == y for x, y in zip(a, b)) / len(a)
        assert got[i]["near_edited"] == alike(got[i]["fingerprint"], got[i]["edited_fingerprint"])
        assert got[i]["near_next"] == alike(got[i]["fingerprint"], got[following]["fingerprint"])
        if text and changed:
            assert got[i]["near_edited"] == pytest.approx(jaccard(text, changed), abs=0.2)
        if text and after:
            assert got[i]["near_next"] == pytest.approx(jaccard(text, after), abs=0.2)
    assert got[200]["fingerprint"] == got[300]["fingerprint"]


def test_near_copies_share_a_class(spark, documents, rows):
    docs = documents(rows)
    got = {r["doc_id"]: r["near_id"] for r in near_duplicate_classes(docs, store(compare_with_next(docs), "prints")).collect()}
    near = {i: min(j for j in rows if rows[i] == rows[j] or i == j or jaccard(rows[i], rows[j]) >= 0.8) for i in rows}
    near |= {1: 1, 3: 1}
    assert got == near and got[214] == 200


def test_copies_in_a_family_of_less_similar_texts_are_found(spark, documents):
    words = lambda name, n: [f"{name}-{i}" for i in range(n)]
    # All share most words, too few for a link; the later ones come in pairs that share some more.
    rows = {i: " ".join(words("all", 347) + words(f"own{i}", 57)) for i in range(60)}
    for i in range(100, 160):
        rows[i] = " ".join(words("all", 347) + words(f"pair{i // 2}", 16) + words(f"own{i}", 41))
    assert jaccard(rows[0], rows[1]) < 0.76 and jaccard(rows[100], rows[102]) < 0.76 and 0.8 < jaccard(rows[100], rows[101]) < 0.83
    docs = documents(rows)
    got = {r["doc_id"]: r["near_id"] for r in near_duplicate_classes(docs, store(compare_with_next(docs), "prints")).collect()}
    assert got == {i: i if i < 100 else i // 2 * 2 for i in rows}


def test_one_and_no_document(documents):
    assert edited("abcdef", "x") == "abcdx"
    assert compare_with_next(documents({1: "a b c"})).first()["near_next"] == 1
    assert compare_with_next(documents([])).collect() == []
