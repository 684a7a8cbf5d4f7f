import random
import re

from pyspark.sql import functions as F

from tessera.llm import licenses
from tessera.llm.licenses import CONTAINMENT, PHRASES, STRETCH, TEMPLATES, find_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text):
    words = words_of(text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    score, labels = float(bool(places)), {label for _, label in places}
    for wording, label in TEMPLATES.items():
        tokens, width = set(words_of(wording)), len(words_of(wording))
        held = max((len(tokens & set(words[i : i + width])) / len(tokens) for i in range(len(words))), default=0)
        if held >= CONTAINMENT - 1e-12:
            labels.add(label)
            score = max(score, held)
    starts = [i for i, _ in places]
    return (
        len(words), len(places), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), round(score, 9),
    )


def test_scan_equals_brute_force(documents):
    rng = random.Random(8)
    filler = ["the", "of", "a", "license", "MIT", "gpl", "ü", "version", "2", "under", "GNU", "licensed", "rights", "K"]
    rows = {1: None, 2: "", 3: "mit license", 4: "MIT\nLicense mit-license", 5: "MITLicense", 6: "xmit license", 7: "all rights reserved " * 3000}
    for i in range(10, 130):
        notice = rng.choice([*TEMPLATES, *PHRASES]).split()
        for _ in range(rng.randint(0, 3)):
            notice[rng.randrange(len(notice))] = rng.choice(filler)
        rest = [rng.choice(filler) for _ in range(rng.randint(0, 30))]
        at = rng.randint(0, len(rest))
        rows[i] = rng.choice([" ", "\n", ", "]).join([*rest[:at], *notice, *rest[at:]])
    docs = documents(rows).withColumn("token", F.lit("mit")).withColumn("WORDS", F.lit(3))
    got = {r[0]: (*r[1:7], round(r[7], 9)) for r in find_licenses(docs).collect()}
    assert got == {i: brute(t) for i, t in rows.items()}


def test_wording_that_repeats_words_is_found_with_changes(documents):
    changed = "This program is open software: you can share it and/or alter it under the terms of the GNU"
    got = find_licenses(documents({1: changed, 2: f"x y {changed} z"})).collect()
    assert [(r["labels"], round(r["score"], 9)) for r in got] == [("gpl", round(14 / 17, 9))] * 2


def test_a_very_long_text_of_template_words(documents):
    rng = random.Random(2)
    words = sorted({w for t in TEMPLATES for w in words_of(t)} - {"mit", "apache", "public"})
    text = " ".join(rng.choice(words) for _ in range(1_000_000))
    got = find_licenses(documents({1: f"{text} MIT License"})).first()
    assert (got["n_words"], got["n_base"], got["first_word"]) == (1_000_002, 1, 1_000_000)


def test_notices_across_the_ends_of_stretches(documents):
    notice = "this work is licensed under a creative commons attribution"
    rows = {i: " ".join(["x"] * (STRETCH - 9 + i) + [notice, "mit license"]) for i in range(12)}
    got = {r[0]: (*r[1:7], round(r[7], 9)) for r in find_licenses(documents(rows)).collect()}
    assert got == {i: brute(t) for i, t in rows.items()}


def test_every_filter_removes_blocks(documents, monkeypatch):
    seen = []
    blocks = licenses.candidate_blocks
    monkeypatch.setattr(licenses, "candidate_blocks", lambda *a: seen.append(blocks(*a)) or seen[-1])
    rng = random.Random(6)
    words = [w for t in TEMPLATES for w in words_of(t)]
    find_licenses(documents({i: " ".join(rng.choice(words) for _ in range(40)) for i in range(50)}))
    counts = seen[0].agg(*[F.count_if(c).alias(c) for c in ("repeated", "too_short", "too_late")], F.count("*").alias("n")).first()
    assert 0 < min(counts["repeated"], counts["too_short"], counts["too_late"]) and counts["repeated"] < counts["n"]
    assert seen[0].where("too_late and not too_short").count() > 0


def test_nothing_to_scan(documents):
    assert find_licenses(documents([])).collect() == []
