"""MinHash fingerprints of documents, and the near-duplicates that they find."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import store, task_count, text_or_empty
from tessera.llm.graph import components
from tessera.operators.lookup import broadcast_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 21
BAND_ROWS = 6
_PERMUTATIONS = BANDS * BAND_ROWS
# Shingles hashed under all permutations at a time; the table of results then fits the processor's cache.
_BLOCK = 2048
# Texts from which the order of shingles is learned, and frequent shingles that it knows.
_ORDER_TEXTS = 10_000
_ORDER_SHINGLES = 1_000_000
_random = np.random.default_rng(20_240_501)
# x -> a x + b modulo 2**32 is a permutation if a is odd.
_A = _random.integers(0, 1 << 31, (_PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_B = _random.integers(0, 1 << 32, (_PERMUTATIONS, 1), np.uint32)
_WORD_FACTORS = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of the text's runs of ``size`` words (a shorter text is one run; none without words)."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    size = min(size, len(words))
    n = len(words) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed += hashes[i : i + n] * _WORD_FACTORS[i]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def signature(text: str) -> np.ndarray:
    """The least value that the text's shingles take under each permutation."""
    least = np.full(_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    points = (shingles(text) >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(points), _BLOCK):
        np.minimum(least, (points[at : at + _BLOCK] * _A + _B).min(axis=1), out=least)
    return least


def fingerprint(values: np.ndarray) -> bytes:
    """A byte for each permutation: enough to tell equal values from different ones."""
    return (values & np.uint32(0xFF)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal bytes in two fingerprints, which estimates the Jaccard similarity."""
    return float(np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))) / len(a)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = values.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    mixed = (rows * _WORD_FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)).view(np.int64)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of another."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, bands array<long>, shingle_set long"
)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the next document, by descending ``doc_id``.

    The edited text ends with the beginning of the next document; after the last document
    comes the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, their
    likeness ``near_edited``, that to the next document ``near_next``, and the ``bands`` and the
    hash of the ``shingle_set`` by which ``near_duplicate_classes`` finds duplicates.

    The texts are dealt over ranges of ids and read in order; each range also gets the first
    document of the following one. Null texts are empty, rows without id come last.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    parts = task_count(spark)
    splits = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = np.unique(np.array(splits or [], np.int64))

    @pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(splits) - np.searchsorted(splits, ids.to_numpy(np.int64), "left"), dtype="int32")

    rows = docs.select("doc_id", order.alias("position"), text_or_empty().alias("text"))
    # One row for each range.
    firsts = rows.select("position").groupBy(range_of("position").alias("range")).agg(F.max("position").alias("first")).collect()
    firsts = sorted((r["range"], r["first"]) for r in firsts)
    guests = [(first, before) for (before, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1])]
    own = rows.withColumn("range", range_of("position")).withColumn("guest", F.lit(False))
    visiting = rows.join(F.broadcast(spark.createDataFrame(guests, "position long, range int")), "position")
    dealt = own.unionByName(visiting.withColumn("guest", F.lit(True))).repartitionById(max(1, len(splits) + 1), F.col("range"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = signature(text)
                own_print = fingerprint(own)
                if last:
                    last_id, last_text, last_own, last_print = last
                    changed = edited(last_text, text)
                    other_print = fingerprint(signature(changed))
                    found = np.unique(shingles(last_text))
                    out.append(
                        {
                            "doc_id": last_id,
                            "n_chars": len(last_text),
                            "edited_sha256": sha256(changed.encode("utf-8", "replace")).hexdigest(),
                            "fingerprint": last_print,
                            "edited_fingerprint": other_print,
                            "near_edited": likeness(last_print, other_print),
                            "near_next": likeness(last_print, own_print),
                            "bands": band_keys(last_own).tolist(),
                            "shingle_set": int(np.bitwise_xor.reduce(found * _WORD_FACTORS[0] ^ (found >> np.uint64(17))).view(np.int64)),
                        }
                    )
                last = None if guest else (doc_id, text, own, own_print)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_COMPARED_ARROW)

    in_order = dealt.sortWithinPartitions("range", "guest", F.desc("position")).select("doc_id", "text", "guest")
    return in_order.mapInArrow(compare, _COMPARED)


_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
_COMPARED_ARROW = pa.schema([(f.split()[0], _KINDS[f.split()[1]]) for f in _COMPARED.split(", ")])


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts have at least this Jaccard similarity."""

    @pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        def of(x: str, y: str) -> float:
            x, y = np.unique(shingles(x)), np.unique(shingles(y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both / max(1, len(x) + len(y) - both)

        return pd.Series([of(x, y) for x, y in zip(a, b)], dtype="float64")

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(first, "a").join(second, "b").where(jaccard("a_text", "b_text") >= similarity).select("a", "b")


def _frequent_shingles(texts: DataFrame, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts have, in order, and how many do; from a bounded sample of the texts."""

    @pandas_udf("array<long>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t)).view(np.int64) for t in texts])

    share = min(1.0, _ORDER_TEXTS / max(1, n_texts))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = sample.select(F.explode(distinct("text")).alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    found = counts.where("n > 1").orderBy(F.desc("n"), "shingle").limit(_ORDER_SHINGLES).toPandas().sort_values("shingle")
    return found["shingle"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def possible_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of texts of different classes that may reach the similarity, and few others.

    ``texts`` has ``doc_id``, ``text`` and ``class``. Shingles are put in one order, rare ones first. Two sets that
    have enough in common then share one of their first shingles; how many of these count follows
    from both sizes (prefix and length filter). The order is learned from a sample, which
    decides how many pairs are tried in vain, never which are found.
    """
    frequent, counts = _frequent_shingles(texts, texts.count())

    @pandas_udf("n long, first array<long>")
    def rare_first(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = np.unique(shingles(text)).view(np.int64)
            common = np.zeros(len(found), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                common = np.where(frequent[at] == found, counts[at], 0)
            taken = len(found) - math.ceil(similarity * len(found) - 1e-9) + 1
            rows.append((len(found), found[np.lexsort((found, common))][:taken]))
        return pd.DataFrame(rows, columns=["n", "first"])

    sets = texts.select("doc_id", "class", rare_first("text").alias("set"))
    rows = store(sets.select("doc_id", "class", "set.n", F.posexplode("set.first").alias("place", "shingle")), "first-shingles")
    # Pairs within a class are not needed, so one side leaves out the shingle's largest class.
    classes = rows.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("size")).groupBy("shingle")
    largest = classes.agg(F.max_by("class", "size").alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1").drop("classes")
    rows = store(rows.join(largest, "shingle"), "shared-shingles")

    share = similarity / (1 + similarity)
    longer = rows.select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("doc_id", "class", "n", "place", "largest")))
    shorter = rows.where(F.col("place") <= F.col("n") - F.ceil(2 * share * F.col("n") - 1e-9))
    shorter = shorter.select("shingle", *(F.col(c).alias(f"b_{c}") for c in ("doc_id", "class", "n", "place", "largest")))
    least = F.ceil(share * (F.col("a_n") + F.col("b_n")) - 1e-9)
    in_reach = (F.col("a_place") <= F.col("a_n") - least) & (F.col("b_place") <= F.col("b_n") - least)
    ordered = F.expr("a_class <> b_class and (b_n < a_n or b_n = a_n and b_doc_id < a_doc_id)")

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, "shingle").where(ordered & in_reach).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))

    return meet(longer.where("a_class <> a_largest"), shorter).union(meet(longer, shorter.where("b_class <> b_largest"))).distinct()


def near_duplicate_classes(docs: DataFrame, prints: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Add ``near_id`` to ``prints``: the smallest id among a document's near-duplicates.

    ``prints`` has ``doc_id``, ``bands`` and ``shingle_set`` of the same documents. Those with equal
    sets of shingles count as one text. Texts that agree in a whole band meet there, and are
    linked from ``similarity`` on, by the Jaccard similarity of their actual sets of
    five-word shingles. Each is first compared with the band's first text, which links most
    copies at little cost. Where that leaves a band's texts in several classes, their
    other pairs are searched by shared rare shingles. Texts without words are alike.
    """
    sets = store(prints.groupBy("shingle_set").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "shingle-sets")
    keyed = sets.select("first_id", F.posexplode("bands").alias("band", "key"))
    bands = keyed.groupBy("band", "key").agg(F.min("first_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = store(keyed.join(bands, ["band", "key"]).where("first_id > b").select(F.col("first_id").alias("a"), "b").distinct(), "band-pairs")

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = store(docs.select("doc_id", text_or_empty().alias("text")).join(broadcast_small(ids, row_bytes=32), "doc_id", "left_semi"), "band-texts")
    links = store(_similar(pairs, texts, similarity), "near-links")
    linked = components(links)

    # Texts that met a first text which has others, not all of its class, around it.
    a_class = linked.select(F.col("node").alias("a"), F.col("component").alias("a_class"))
    b_class = linked.select(F.col("node").alias("b"), F.col("component").alias("b_class"))
    met = pairs.join(a_class, "a", "left").join(b_class, "b", "left")
    met = store(met.select("a", "b", F.coalesce("a_class", "a").alias("a_class"), F.coalesce("b_class", "b").alias("b_class")), "band-classes")
    mixed = met.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.expr("a_class <> b_class")).alias("mixed")).where("n > 1 and mixed")
    open_ = store(met.join(mixed.select("b"), "b", "left_semi").select(F.col("a").alias("doc_id"), F.col("a_class").alias("class")).distinct(), "open-texts")
    if not open_.isEmpty():
        more = _similar(possible_pairs(texts.join(open_, "doc_id"), similarity), texts, similarity)
        linked = components(links.union(more))

    classes = sets.join(linked, sets["first_id"] == linked["node"], "left").select(
        "shingle_set", F.coalesce("component", "first_id").alias("near_id")
    )
    return prints.join(classes, "shingle_set")
