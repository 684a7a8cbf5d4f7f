"""SimHash fingerprints and the groups of documents they link."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import store, text_or_empty
from tessera.llm.graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles whose hash bits are counted at a time.
_BLOCK = 1 << 16
# The lower bit of each of the 32 two-bit segments.
_LOW_BITS = 0x5555555555555555
_SEGMENTS = 32


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``simhash`` (64 bits as a signed long) of every document."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(text_or_empty()).alias("simhash"))


def segment_counts(simhash: str | Column) -> Column:
    """The set bits of each two-bit segment, in that segment's own two bits."""
    x = F.col(simhash) if isinstance(simhash, str) else simhash
    low, high = x.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _signed(bits: int) -> Column:
    """A 64-bit mask as Spark's signed long."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``prints.simhash`` that differ in at most ``max_bits`` bits.

    Fingerprints are embedded as the bit counts of their 32 segments. The Manhattan
    distance of two embeddings never exceeds the number of differing bits, so it bounds
    the search: the segments are cut into ``max_bits // 2 + 1`` ranges, and a pair within
    reach lies at distance 0 or 1 in one of them at least. Each range is a grid: every point
    is looked up in its own cell and in the cells one step up, which finds each such
    pair from one side or the other, and the differing bits are then counted exactly.
    """
    points = prints.select("simhash", segment_counts("simhash").alias("counts"))
    parts = max_bits // 2 + 1
    edges = [_SEGMENTS * i // parts for i in range(parts + 1)]
    cells, probes = [], []
    for part, (first, last) in enumerate(zip(edges, edges[1:])):
        width = 2 * (last - first)
        own = F.col("counts").bitwiseAND(_signed(((1 << width) - 1) << (2 * first)))
        cells.append(F.struct(F.lit(part).alias("part"), own.alias("cell")))
        probes.append(F.struct(F.lit(part).alias("part"), own.alias("cell"), F.lit(False).alias("up")))
        for segment in range(first, last):
            count = F.shiftrightunsigned("counts", 2 * segment).bitwiseAND(F.lit(3))
            one_more = own.bitwiseXOR(F.when(count == 0, _signed(1 << 2 * segment)).otherwise(_signed(3 << 2 * segment)))
            probes.append(
                F.when(count < 2, F.struct(F.lit(part).alias("part"), one_more.alias("cell"), F.lit(True).alias("up")))
            )
    left = points.select(F.col("simhash").alias("a"), F.explode(F.array_compact(F.array(*probes))).alias("p")).select("a", "p.*")
    right = points.select(F.col("simhash").alias("b"), F.explode(F.array(*cells)).alias("c")).select("b", "c.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (
        left.join(right, (left["part"] == right["part"]) & (left["cell"] == right["cell"]) & near & (F.col("up") | (F.col("a") < F.col("b"))))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``simhash`` and ``component_id``, the smallest id that can be reached
    over such links (the document's own if it has none). Equal fingerprints are one
    point of the search, so copies add no pairs. Texts without words, null included, have
    fingerprint 0 and link like any other. An empty table gives an empty result.
    """
    prints = store(fingerprints(docs, shingle), "simhash")
    points = store(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-points")
    pairs = close_pairs(points, max_bits)
    first = points.select(F.col("simhash").alias("a"), F.col("first_id").alias("a_id"))
    second = points.select(F.col("simhash").alias("b"), F.col("first_id").alias("b_id"))
    edges = pairs.join(first, "a").join(second, "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    linked = components(edges)
    reached = points.join(linked, points["first_id"] == linked["node"], "left").select(
        "simhash", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(reached, "simhash").select("doc_id", "simhash", "component_id")
