import hashlib
import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from tessera.llm.exact import duplicate_groups
from tessera.llm.graph import components
from tessera.llm.simhash import close_pairs, fingerprint, near_duplicates


def brute_groups(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(body.encode()).hexdigest())
        for body, ids in groups.items()
        for i in ids
    }


def test_exact_groups_equal_brute_force(documents):
    texts = ["a  b", "a b", "a\t\nb", " a b", "", None, "   ", " ", "\x0b", "é b", "é b", "x" * 50_000, "A b"]
    rows = [(i, texts[i % len(texts)]) for i in range(80, 0, -1)]
    got = {r[0]: tuple(r[1:]) for r in duplicate_groups(documents(rows), bucket_keys=3).collect()}
    assert got == brute_groups(rows)


def test_exact_groups_of_nothing_and_with_other_columns(documents):
    assert duplicate_groups(documents([])).collect() == []
    docs = documents({1: "a", 2: "a"}).withColumn("hash", F.lit("x")).withColumn("keep_id", F.lit(9)).withColumn("bucket", F.lit(0))
    assert sorted(r["keep_id"] for r in duplicate_groups(docs).collect()) == [1, 1]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_its_definition():
    for text in ["", " \n", "One", "one two", "One two\tTHREE", "É é ß a b c " * 40, "a b c d e f"]:
        assert fingerprint(text) % 2**64 == plain_simhash(text)


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    values = {0, 2**64 - 1, 1}
    for _ in range(60):
        x = rng.getrandbits(64)
        values.add(x)
        for bits in (1, 2, 3, 3, 4, 5):
            y = x
            for b in rng.sample(range(64), bits):
                y ^= 1 << b
            values.add(y)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    for most in (0, 1, 3, 4):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        got = close_pairs(spark.createDataFrame([(v,) for v in signed], "simhash long"), most)
        assert {tuple(r) for r in got.collect()} == want


def test_components_follow_long_paths(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {95: 90, 100: 90}


def test_near_duplicates_link_copies_and_wordless_texts(documents):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(400)) for _ in range(4)]
    rows = {10: base[0], 11: base[0] + " tail", 12: base[1], 13: None, 14: " ", 15: base[2], 5: base[0].upper(), 16: "one"}
    got = {r["doc_id"]: (r["simhash"] % 2**64, r["component_id"]) for r in near_duplicates(documents(rows)).collect()}
    prints = {i: plain_simhash(t) for i, t in rows.items()}
    reach = {i: {j for j in rows if (prints[i] ^ prints[j]).bit_count() <= 3} for i in rows}
    for _ in rows:
        reach = {i: set().union(*(reach[j] for j in near)) for i, near in reach.items()}
    assert got == {i: (prints[i], min(reach[i])) for i in rows}
    assert got[11][1] == 5 and got[14][1] == 13


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates(documents([])).collect() == []
