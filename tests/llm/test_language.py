import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.language import fit_filters, identify_language, ngrams


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


SYLLABLES = {"aa": ["ko", "mi", "ta", "é"], "bb": ["sch", "mi", "ung", "er"], "cc": ["zo", "ta", "er", "lo"]}


@pytest.fixture(scope="module")
def filters(documents):
    rng = random.Random(2)
    rows = {i: list(SYLLABLES)[i % 3] for i in range(300)}
    docs = documents({i: made_up(rng, SYLLABLES[lang], 50) for i, lang in rows.items()} | {900: None}, rows)
    return fit_filters(docs)


def test_held_out_accuracy(documents, filters):
    rng = random.Random(3)
    rows = {i: list(SYLLABLES)[i % 3] for i in range(150)}
    docs = documents({i: made_up(rng, SYLLABLES[lang], 12) for i, lang in rows.items()}).withColumn("LANG_PRED", F.lit(1))
    got = identify_language(docs, filters).collect()
    assert np.mean([r["lang_pred"] == rows[r["doc_id"]] for r in got]) > 0.97
    assert all(0 <= r["lang_score"] <= 1 for r in got)


def test_texts_without_letters_are_undetermined(documents, filters):
    rows = {1: None, 2: "", 3: " 12 !!", 4: "é", 5: "K", 6: "ko " * 500_000, 7: "½ ²"}
    got = {r["doc_id"]: r["lang_pred"] for r in identify_language(documents(rows), filters).collect()}
    assert [got[i] for i in (1, 2, 3, 7)] == ["und"] * 4
    assert "und" not in (got[4], got[5]) and got[6] == "aa"


def test_no_labels_no_language(documents):
    none = fit_filters(documents([]))
    assert none.predict("abc") == ("und", 0.0)
    assert identify_language(documents([]), none).collect() == []


def test_filters_hold_every_ngram_of_their_language(filters):
    masks = np.concatenate([filters.containing(g, 0) for g in ngrams("komita mikota")])
    assert all(m >> filters.languages.index("aa") & 1 for m in masks.tolist())


def test_filters_answer_like_exact_sets(documents):
    """Without false positives the filters would count what plain sets of each language's n-grams hold."""
    rng = random.Random(12)
    rows = {i: list(SYLLABLES)[i % 3] for i in range(240)}
    texts = {i: made_up(rng, SYLLABLES[lang], 40) for i, lang in rows.items()}
    filters = fit_filters(documents(texts, rows))
    grams = lambda text: [g for block in ngrams(text) for g in block.tolist()]
    rates = {lang: {} for lang in SYLLABLES}
    for i, lang in rows.items():
        for g in set(grams(texts[i])):
            rates[lang][g] = rates[lang].get(g, 0) + 1 / 80
    most = {g: max(r.get(g, 0) for r in rates.values()) for r in rates.values() for g in r}
    own = {lang: {g for g, share in r.items() if share >= 0.1 * most[g] - 1e-12} for lang, r in rates.items()}
    for _ in range(60):
        text = made_up(rng, SYLLABLES[rng.choice(list(SYLLABLES))], 15)
        held = {lang: sum(g in own[lang] for g in grams(text)) / len(grams(text)) for lang in own}
        lang, score = filters.predict(text)
        assert held[lang] >= max(held.values()) - 0.01 and abs(score - held[lang]) < 0.01
