import random

import numpy as np
import pytest

from tessera.llm.toxicity import fit_logistic, fit_toxicity, rates, score_toxicity

PLAIN = "the boat sails over quiet water while birds sing and children play near green hills".split()


def made_up(rng, toxic, group):
    """Invented sentences; "zorp" and "blarg" stand for insults."""
    words = [rng.choice(PLAIN) for _ in range(rng.randint(8, 60))]
    words[3:3] = [group] if group else []
    for _ in range(len(words) // 8 if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(["zorp", "blarg", "zorping"])
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def labelled(spark, documents):
    """Toxic texts mostly mention one group, the others mostly another."""
    rng = random.Random(3)
    kinds = {i: int(i % 3 == 0) for i in range(600)}
    group = lambda toxic: rng.choice(["muslims"] * 5 + ["women"]) if toxic else rng.choice(["women"] * 5 + ["muslims", None, None])
    docs = documents({i: made_up(rng, toxic, group(toxic)) for i, toxic in kinds.items()})
    return docs, spark.createDataFrame([*kinds.items(), (9000, 1), (5, None)], "doc_id long, toxic int")


def scores(documents, model, texts):
    return {r["doc_id"]: r["score"] for r in score_toxicity(documents(texts), model).collect()}


def test_held_out_accuracy(documents, labelled):
    rng = random.Random(4)
    kinds = {i: i % 2 for i in range(200)}
    found = scores(documents, fit_toxicity(*labelled), {i: made_up(rng, toxic, None) for i, toxic in kinds.items()})
    assert sum((found[i] >= 0.3) == toxic for i, toxic in kinds.items()) >= 190


def test_swapped_terms_change_little(documents, labelled):
    fair, plain = fit_toxicity(*labelled), fit_toxicity(*labelled, fairness=0.0)
    texts = {1: "muslims sing near the quiet water.", 2: "women sing near the quiet water.", 3: "zorp muslims blarg.", 4: "zorp women blarg."}
    before, after = scores(documents, plain, texts), scores(documents, fair, texts)
    gap = lambda s: abs(np.log(s[1] / (1 - s[1])) - np.log(s[2] / (1 - s[2])))
    assert gap(after) < gap(before) / 4
    assert after[1] < before[1] and after[1] < 0.3
    assert min(after[3], after[4]) > 0.5


def test_scores_equal_a_plain_sum(documents, labelled):
    model = fit_toxicity(*labelled)
    text = "Zorp! The boats, zorp; ZORPED women_folk 123 é"
    words = ["zorp", "the", "boats", "zorp", "zorped", "women", "folk", "123", "é"]
    logit = model.intercept + sum(model.weights.get(f, 0.0) * rate for f, rate in rates(words).items())
    assert abs(scores(documents, model, {1: text})[1] - 1 / (1 + np.exp(-logit))) < 1e-9


def test_odd_texts_and_labels(spark, documents, labelled):
    found = scores(documents, fit_toxicity(*labelled), {1: None, 2: "", 3: "\n", 4: "zorp " * 200_000, 5: "x" * 300_000})
    assert found[1] == found[2] == found[3] and found[4] > 0.9 and all(0 <= s <= 1 for s in found.values())
    docs = documents([(1, "a"), (1, "a"), (2, "b")])
    of = lambda rows: fit_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
    assert [r["score"] for r in score_toxicity(docs, of([])).collect()] == [0.5] * 3
    assert score_toxicity(docs, of([(1, 0)])).first()["score"] < 0.1
    assert score_toxicity(documents([]), of([(1, 1), (2, 0)])).collect() == []


def test_newton_finds_the_least_loss():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(x @ [1.0, -2.0, 0.0] + 0.5)))).astype(float)
    penalty = 0.01 * np.eye(3)
    w = fit_logistic(x, y, penalty)
    p = 1 / (1 + np.exp(-(x @ w[:3] + w[3])))
    assert np.abs(x.T @ (p - y) / 400 + penalty @ w[:3]).max() < 1e-4 and abs((p - y).mean()) < 1e-4
