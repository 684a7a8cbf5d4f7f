import math
import random
import re

import pytest

from tessera.llm.quality import fit_rules, score_quality, tree_rules


def made_up(rng, good):
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
    if good:
        return " ".join(words)
    return rng.choice([" ".join(words).upper(), "!! ".join(words) + "!!", " ".join(words[:2] * 30), " | ".join(words)])


@pytest.fixture(scope="module")
def model(spark, documents):
    rng = random.Random(9)
    labels = {i: int(rng.random() < 0.7) for i in range(600)}
    docs = documents({i: made_up(rng, good) for i, good in labels.items()})
    return fit_rules(docs, spark.createDataFrame([*labels.items(), (7000, 1), (7001, None)], "doc_id long, quality int"))


def test_held_out_accuracy(documents, model):
    rng = random.Random(10)
    labels = {i: i % 2 for i in range(200)}
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents({i: made_up(rng, g) for i, g in labels.items()}), model).collect()}
    assert sum((scores[i] >= 0.7) == g for i, g in labels.items()) >= 180
    assert 0 < len(model.rules) < 60


def test_odd_texts_have_scores(documents, model):
    rows = {1: None, 2: "", 3: " ", 4: "\n\n", 5: "x" * 300_000}
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents(rows), model).collect()}
    assert scores.keys() == rows.keys() and all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]


def test_one_kind_of_label_or_none(spark, documents):
    docs = documents({1: "a", 2: "b"})
    of = lambda rows: fit_rules(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
    assert score_quality(docs, of([(1, 1)])).first()["score"] > 0.9
    assert score_quality(docs, of([(1, 0)])).first()["score"] < 0.1
    assert score_quality(docs, of([])).first()["score"] == 0.5


def test_rules_are_the_paths_of_a_tree():
    tree = "\n".join(
        [
            "DecisionTreeClassificationModel: depth=2", "  If (feature 1 <= 0.5)", "   If (feature 0 <= 2.0)", "    Predict: 1.0",
            "   Else (feature 0 > 2.0)", "    Predict: 0.0", "  Else (feature 1 > 0.5)", "   Predict: 0.0",
        ]
    )
    assert tree_rules(tree) == ["f1 <= 0.5D", "f1 <= 0.5D AND f0 <= 2.0D", "f1 <= 0.5D AND f0 > 2.0D", "f1 > 0.5D"]


def plain_statistics(text):
    """The statistics of ``quality.statistics``, from plain Python."""
    chars, words, lines = max(1, len(text)), re.split(r"[ \t\n\r\f\v]+", text), text.split("\n")
    share = lambda keep: sum(map(keep, text)) / chars
    return [
        math.log10(len(text) + 1), share(str.isalpha), share(str.isupper), share(str.isnumeric),
        len(set(words)) / len(words) if text else 0.0, len(set(lines)) / len(lines) if text else 0.0, len(text) / len(words),
    ]


def test_scores_equal_rules_in_plain_python(documents, model):
    rng = random.Random(21)
    texts = {i: made_up(rng, i % 2) for i in range(100)} | {200: "", 201: "A 1\nA 1\n\nß"}
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents(texts), model).collect()}
    for i, text in texts.items():
        values = {f"f{n}": v for n, v in enumerate(plain_statistics(text))}
        holds = lambda rule: eval(re.sub(r"(?<=[\d.])D\b", "", rule).replace("AND", "and"), {}, values)
        logit = model.intercept + sum(w for rule, w in model.rules.items() if holds(rule))
        assert abs(scores[i] - 1 / (1 + math.exp(-logit))) < 1e-9


def test_an_empty_table_has_no_scores(documents, model):
    assert score_quality(documents([]), model).collect() == []
