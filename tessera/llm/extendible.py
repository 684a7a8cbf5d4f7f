"""Extendible hashing: a directory of hash prefixes in which only overfull buckets split.

A bucket is all hashes that share their first ``depth`` bits. The directory starts with
one bucket and splits those above the limit on one more bit, until each fits. Sizes are
summed per prefix in Spark, so the directory's tables grow with the number of buckets,
not with the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix bits beyond log2(total / limit): finer cells than an even spread would need.
SPARE_BITS = 3
MOST_BITS = 62


def prefix(hash_col: str | Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, as a number from 0."""
    if bits == 0:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(F.col(hash_col) if isinstance(hash_col, str) else hash_col, 64 - bits)


def directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Split the hash space of ``sizes`` (``hash`` long, ``size`` long) into buckets of at most ``limit``.

    Returns the directory and its number of bits ``b``: one row per occupied ``b``-bit
    prefix ``cell``, with the ``bucket`` it points to (prefix bits as text, ``""`` for the
    whole space), the bucket's ``depth`` and ``bucket_size``. The bits grow while a cell
    above the limit still holds different hashes; rows with one and the same hash
    cannot be told apart, so they stay in one bucket even if they exceed the limit.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("s")).first()["s"]
    bits = min(MOST_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + SPARE_BITS)
    while True:
        cells = (
            sizes.groupBy(prefix("hash", bits).alias("cell"))
            .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        splittable = cells.where((F.col("size") > limit) & (F.col("low") != F.col("high")))
        if bits >= MOST_BITS or splittable.isEmpty():
            break
        bits += 1

    # Every occupied cell adds to each of its ancestors; a bucket is the highest ancestor that fits.
    above = cells.select("cell", "size", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "node", F.expr(f"shiftright(cell, {bits} - depth)")
    )
    nodes = above.groupBy("depth", "node").agg(F.sum("size").alias("bucket_size"))
    fitting = above.join(nodes, ["depth", "node"]).where((F.col("bucket_size") <= limit) | (F.col("depth") == bits))
    chosen = fitting.groupBy("cell").agg(F.min(F.struct("depth", "node", "bucket_size")).alias("b"))
    return (
        chosen.select(
            "cell",
            F.when(F.col("b.depth") == 0, F.lit(""))
            .otherwise(F.expr("lpad(bin(b.node), b.depth, '0')"))
            .alias("bucket"),
            F.col("b.depth").alias("depth"),
            F.col("b.bucket_size").alias("bucket_size"),
        ),
        bits,
    )
