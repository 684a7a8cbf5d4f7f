"""Order-dependent operators that must not run in a single partition.

A global order is cut into range buckets; each bucket is handled where it lies and a
small per-bucket summary (row counts, carried values) is joined back. The bucketed
data is checkpointed first, so that every pass sees the same buckets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_BUCKET = "_bucket"
_POS = "_pos"


def _sort_keys(order: list) -> list[Column]:
    out = []
    for o in order:
        out.append(F.col(o).asc_nulls_last() if isinstance(o, str) else o)
    return out


def range_buckets(df: DataFrame, order: list, buckets: int | None = None, split_ties: bool = False, settled: bool = False) -> DataFrame:
    """Range-partition by ``order``, sort each bucket, and record bucket and position.

    Without an order the existing partitions serve as buckets (any order is fine).
    With ``split_ties`` rows with equal keys get an arbitrary tie-break, so that one
    hot key can spread over several buckets (for orders whose ties are interchangeable).

    Bucket ``b`` holds keys below those of bucket ``b + 1``; ``_pos`` is the 0-based
    position inside the bucket. The result is checkpointed to the session's
    checkpoint folder, which cuts the lineage and fixes the buckets for later passes.
    Rows without an order that are read straight from a checkpoint are ``settled``: every pass
    sees the same buckets already, so they are not stored again.
    """
    if settled and order:
        raise ValueError("only rows without an order can be settled")
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if order:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = _sort_keys(order)
        if split_ties:
            df = df.withColumn("_tie", F.monotonically_increasing_id())
            keys = keys + [F.col("_tie")]
        df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        if split_ties:
            df = df.drop("_tie")
    ranged = df.withColumn(_BUCKET, F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn(_POS, F.col("_mid") - F.shiftleft(F.col(_BUCKET).cast("long"), 33)).drop("_mid")
    if settled:
        return ranged
    # Writing a checkpoint runs its input a second time unless it is cached, so the
    # buckets are cached for the length of the write only.
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ranged.checkpoint(eager=True)
    finally:
        ranged.unpersist()


def row_index(
    df: DataFrame,
    order: list,
    index_col: str = "index",
    start: int = 0,
    buckets: int | None = None,
    split_ties: bool = False,
    settled: bool = False,
) -> DataFrame:
    """Number rows densely from ``start`` in the stated order (ascending, nulls last).

    With an empty ``order`` the numbering follows the existing partitions, which
    saves the range shuffle when any order will do. ``settled`` is as in ``range_buckets``.

    Per-bucket row counts (one row per bucket) are turned into offsets and broadcast
    back; no step holds more than one bucket of rows.
    """
    ranged = range_buckets(df, order, buckets, split_ties, settled)
    counts = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _BUCKET,
        (F.sum("_n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    out = ranged.join(F.broadcast(offsets), _BUCKET, "left")
    cols = [c for c in df.columns]
    return out.select((F.col("_offset") + F.col(_POS) + F.lit(start)).cast("bigint").alias(index_col), *cols)


def global_backward_fill(df: DataFrame, order: list, value_col: str, out_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Fill each missing ``value_col`` with the next known value in the global ``order``,
    whoever owns it; trailing gaps stay null.

    Inside a bucket a window looks ahead; a gap at a bucket's end takes the first
    known value of the next bucket that has one, from a one-row-per-bucket summary.
    """
    out_col = out_col or value_col
    ranged = range_buckets(df, order, buckets)
    # The next known value at or after a row is the last known one of a running frame
    # over the reversed order (a frame up to the end would be recomputed per row).
    ahead = Window.partitionBy(_BUCKET).orderBy(F.col(_POS).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(ahead))
    # First known value of every bucket (null when it has none), one row per bucket.
    firsts = ranged.groupBy(_BUCKET).agg(
        F.min_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(_POS))).alias("_first")
    )
    carry_all = firsts.select(
        _BUCKET,
        F.last("_first", ignorenulls=True)
        .over(Window.orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    filled = local.join(F.broadcast(carry_all), _BUCKET, "left").withColumn(
        out_col, F.coalesce(F.col("_local"), F.col("_carry"))
    )
    keep = [c for c in df.columns if c != out_col] + [out_col]
    return filled.select(*keep)
