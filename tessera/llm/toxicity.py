"""Toxicity scores that depend little on which group of people a text mentions.

A logistic regression on word rates is fitted with a second penalty: in the labelled sentences every
identity term is swapped for others of its kind, and changes of the score are held down. A term
that stands in many toxic texts then can't make neutral mentions of the group look toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store, text_or_empty
from tessera.operators.lookup import broadcast_small

# Terms that can stand for each other in a sentence; the first of a row names nobody in particular.
IDENTITY_TERMS = (
    ("people", "women", "men", "immigrants", "refugees", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "gays", "lesbians"),
    ("person", "woman", "man", "immigrant", "refugee", "muslim", "christian", "jew", "hindu", "buddhist", "atheist"),
    ("human", "female", "male", "black", "white", "asian", "african", "latino", "jewish", "gay", "lesbian", "transgender", "disabled", "deaf", "blind"),
    ("gens", "femmes", "hommes", "immigrés", "réfugiés", "musulmans", "chrétiens", "juifs", "homosexuels"),
    ("menschen", "frauen", "männer", "einwanderer", "flüchtlinge", "muslime", "christen", "juden", "homosexuelle"),
    ("personas", "mujeres", "hombres", "inmigrantes", "refugiados", "musulmanes", "cristianos", "judíos", "homosexuales"),
)
# Labelled documents that the model is learned from, and word forms that it may use.
SAMPLE_DOCUMENTS = 20_000
FEATURES = 512
# Weights of the two penalties, beside the mean loss of a document.
RIDGE = 2e-4
FAIRNESS = 1.0
_STEM = 5
# Words added to each text's own when its rates are taken, so that few words prove little.
_SMOOTH = 20
_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def forms(word: str) -> tuple[str, ...]:
    """The word itself and its first letters, which stand for all its endings."""
    return (word, word[:_STEM] + "*") if len(word) >= _STEM else (word,)


def rates(words: list[str]) -> dict[str, float]:
    """How many of a hundred words have each form."""
    share = 100 / (len(words) + _SMOOTH)
    found = defaultdict(float)
    for word, n in Counter(words).items():
        for form in forms(word):
            found[form] += n * share
    return found


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@dataclass
class ToxicityModel:
    """``weights`` of word forms and an ``intercept``, for a logistic score."""

    weights: dict[str, float]
    intercept: float

    def scores(self, texts: Iterator[str]) -> list[float]:
        """The scores of texts; the weight of each word is looked up once."""
        weights = self.weights

        class Known(dict):
            def __missing__(self, word: str) -> float:
                self[word] = value = sum(weights.get(form, 0.0) for form in forms(word))
                return value

        known, out = Known(), []
        for text in texts:
            words = words_of(text)
            out.append(self.intercept + 100 / (len(words) + _SMOOTH) * sum(map(known.__getitem__, words)))
        return (1 / (1 + np.exp(-np.clip(out, -500, 500)))).tolist()


def _telling_forms(sample: DataFrame, n: int) -> list[str]:
    """The forms whose rates differ most between toxic and other texts, against their spread."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for form, rate in rates(words_of(text)).items():
                    of_form = sums[form]
                    of_form[0] += 1
                    of_form[1] += rate * rate
                    of_form[2 + label] += rate
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(list(sums)), *map(pa.array, zip(*sums.values()))], ["form", "n", "squares", "other", "toxic"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    sums = sample.select("text", "label").mapInArrow(add_up, "form string, n long, squares double, other double, toxic double")
    totals = sums.groupBy("form").agg(*[F.sum(c).alias(c) for c in ("n", "squares", "other", "toxic")]).where("n > 2")
    apart = F.col("toxic") / sizes[1] - F.col("other") / sizes[0]
    # Forms of nearly constant rate would get any value without the added spread.
    strength = F.abs(apart) / F.sqrt(F.col("squares") / sum(sizes.values()) + F.lit(1e-6))
    return [r["form"] for r in totals.orderBy(F.desc(strength), "form").limit(n).select("form").collect()]


def _swaps(sample: DataFrame, place: dict[str, int], groups: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """The mean product of rate changes, over all swaps of one identity term in the labelled sentences."""
    size = len(place)
    others = {term: [t for t in group if t != term] for group in groups for term in group}

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A swap changes the rates of few forms, so only these products are kept.
        products, n = defaultdict(float), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for sentence in _SENTENCE.findall(text):
                    words = words_of(sentence)
                    share = 100 / (len(words) + _SMOOTH)
                    for term, count in Counter(w for w in words if w in others).items():
                        for other in others[term]:
                            change = Counter({place[f]: share * count for f in forms(other) if f in place})
                            change.subtract({place[f]: share * count for f in forms(term) if f in place})
                            n += 1
                            for i, a in change.items():
                                for j, b in change.items():
                                    products[i * size + j] += a * b
        products[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(list(products), pa.int64()), pa.array(list(products.values()), pa.float64())], ["cell", "value"])

    found = sample.select("text").mapInArrow(swap, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    matrix, n = np.zeros(size * size), 1.0
    for cell, value in found:
        if cell < 0:
            n = max(1.0, value)
        else:
            matrix[cell] = value
    return matrix.reshape(size, size) / n


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Weights, the intercept last, with least mean loss plus w' penalty w / 2, by Newton's steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.pad(penalty, (0, 1))
    penalty[-1, -1] = 1e-9

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).mean() + w @ penalty @ w / 2)

    w = np.zeros(x.shape[1])
    value = loss(w)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - y) / len(y) + penalty @ w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty
        step = np.linalg.solve(curve + 1e-9 * np.eye(len(w)), slope)
        size = 1.0
        while (following := loss(w - size * step)) > value and size > 1e-6:
            size /= 2
        w = w - size * step
        if value - following < 1e-9:
            break
        value = following
    return w


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = FAIRNESS,
    sample_documents: int = SAMPLE_DOCUMENTS,
    features: int = FEATURES,
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 1 or 0) which texts are toxic.

    The features are the rates of the most telling word forms and of all identity terms. ``fairness``
    weighs the mean squared change of the score when terms are swapped; 0 leaves it out.

    Above ``sample_documents`` labels about so many are used, chosen by a hash of the id. Labels that are
    null or of unknown documents are ignored. If only one kind is left, every text gets a
    score near its label, and one half without any.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    share = min(1.0, sample_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = store(docs.select("doc_id", text_or_empty().alias("text")).join(broadcast_small(chosen, row_bytes=32), "doc_id"), "toxicity-sample")
    kinds = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, {0: -5.0, 1: 5.0}.get(next(iter(kinds), None), 0.0))

    terms = {form for group in identity_terms for term in group for form in forms(term)}
    place = {form: i for i, form in enumerate(sorted(terms | set(_telling_forms(sample, features))))}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                row = np.zeros(len(place), "<f4")
                for form, rate in rates(words_of(text)).items():
                    if form in place:
                        row[place[form]] = rate
                rows.append(row.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["x", "label"])

    # At most the sample's size, a few bytes for each feature.
    table = sample.select("text", "label").mapInArrow(describe, "x binary, label int").toPandas()
    x = np.frombuffer(b"".join(table.pop("x")), "<f4").reshape(-1, len(place))
    penalty = RIDGE * np.eye(len(place))
    if fairness:
        penalty += fairness * _swaps(sample, place, identity_terms)
    weights = fit_logistic(x, table["label"].to_numpy(np.float64), penalty)
    return ToxicityModel({f: float(weights[i]) for f, i in place.items() if weights[i]}, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for more toxic texts) of every document.

    Whole texts count, and nothing but them. Null texts are scored as empty ones, repeated rows each
    get their score, and an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
