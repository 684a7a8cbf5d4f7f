"""Text quality from a sparse ensemble of rules, scored by Spark column expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store, text_or_empty
from tessera.operators.lookup import broadcast_small

# Labelled documents that the rules are learned from.
SAMPLE_DOCUMENTS = 20_000
TREES = 12
TREE_DEPTH = 3
LASSO = 0.002
SEED = 11


def statistics(text: str | Column = "text") -> dict[str, Column]:
    """Shares and averages that describe a text; null counts as empty, and all are 0 for it."""
    text = text_or_empty(text)
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"[\s]+")
    lines = F.split(text, "\n")
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / chars
    return {
        "log_chars": F.log10(F.length(text) + F.lit(1)),
        "letter_share": without(r"[^\p{L}]+"),
        "upper_share": without(r"[^\p{Lu}]+"),
        "digit_share": without(r"[^\p{N}]+"),
        "distinct_words": F.when(text == "", 0.0).otherwise(F.size(F.array_distinct(words)) / F.size(words)),
        "distinct_lines": F.when(text == "", 0.0).otherwise(F.size(F.array_distinct(lines)) / F.size(lines)),
        "word_length": F.length(text) / F.size(words),
    }


def tree_rules(tree: str) -> list[str]:
    """Every path from the root of a printed decision tree, as a condition on ``f0``, ``f1``, ..."""
    rules, path = [], []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth, feature, sign, value = len(found[1]), *found.groups()[1:]
            path = [(d, c) for d, c in path if d < depth] + [(depth, f"f{feature} {sign} {value}D")]
            rules.append(" AND ".join(c for _, c in path))
    return rules


@dataclass
class RuleModel:
    """``rules`` maps conditions on the statistics to their weights in a logistic score."""

    rules: dict[str, float]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, over columns ``f0``, ``f1``, ... of the statistics."""
        terms = [F.when(F.expr(rule), weight).otherwise(0.0) for rule, weight in self.rules.items()]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-sum(terms, F.lit(self.intercept))))


def _with_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    return docs.select(*kept, *[c.cast("double").alias(f"f{i}") for i, c in enumerate(statistics().values())])


def fit_rules(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> RuleModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad) what marks good documents.

    A forest of shallow trees proposes rules, the conjunctions along its paths, and a
    logistic regression with lasso penalty keeps the few that matter. Above
    ``sample_documents`` labels about so many are used, chosen by a hash of the id. Labels that are
    null or of unknown documents are ignored. If only one kind is left, every document
    gets its share.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, sample_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", "text").join(broadcast_small(chosen, row_bytes=32), "doc_id")
    sample = store(_with_statistics(sample, "label"), "quality-sample").coalesce(1)
    kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return RuleModel({}, {0.0: -5.0, 1.0: 5.0}.get(next(iter(kinds), None), 0.0))

    features = [c for c in sample.columns if c != "label"]
    sample = VectorAssembler(inputCols=features, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(sample)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    table = sample.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    table = VectorAssembler(inputCols=table.columns[1:], outputCol="features").transform(table).select("label", "features").cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(table)
    table.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleModel(weights, float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) of every document.

    Only the text counts. Null and empty texts get the score of an empty text.
    """
    # The statistics are computed once, before the rules that share them.
    described = docs.select("doc_id", F.array(*[c.cast("double") for c in statistics().values()]).alias("s"))
    unfolded = described.select("doc_id", F.explode(F.array("s")).alias("s"))
    columns = unfolded.select("doc_id", *[F.col("s")[i].alias(f"f{i}") for i in range(len(statistics()))])
    return columns.select("doc_id", model.score().alias("score"))
