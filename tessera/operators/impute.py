"""Gap filling of long (entity, year, value) series with window functions.

These work on long input of any origin. For wide tables, where one row already holds
an entity's whole series, ``tessera.operators.reshape.series_frame`` does the same
work without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import global_backward_fill


def forward_fill(df: DataFrame, keys: list[str], order: str, col: str, out: str | None = None) -> DataFrame:
    """Carry the latest earlier known value forward within each entity, with no limit."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def backward_fill(df: DataFrame, keys: list[str], order: str, col: str, out: str | None = None) -> DataFrame:
    """Fill from the earliest later known value within each entity.

    Written as a running frame over the reversed order: a frame that ends at the
    partition's end is recomputed for every row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def carry_fill(df: DataFrame, keys: list[str], order: str, col: str, out: str | None = None) -> DataFrame:
    """Forward fill, then backward fill, both within the entity.

    Both directions share one window partitioning, so the plan has one exchange; both
    are running frames (the backward one over the reversed order).
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(
        out or col,
        F.coalesce(F.last(col, ignorenulls=True).over(before), F.last(col, ignorenulls=True).over(after)),
    )


def mean_fill(df: DataFrame, keys: list[str], col: str, out: str | None = None) -> DataFrame:
    """Fill with the entity's mean over its known values; an entity with none stays null."""
    w = Window.partitionBy(*keys)
    return df.withColumn(out or col, F.coalesce(F.col(col), F.avg(col).over(w)))


def forward_then_global_backward(
    df: DataFrame, keys: list[str], order: str, col: str, global_order: list[str], buckets: int | None = None
) -> DataFrame:
    """Forward fill per entity, then backward fill across the whole table in ``global_order``.

    This is the fill that lets a leading gap borrow the next row's value even when it
    belongs to another entity.
    """
    ff = forward_fill(df, keys, order, col)
    return global_backward_fill(ff, global_order, col, buckets=buckets)
