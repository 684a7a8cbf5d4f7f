"""Database tables over JDBC: parallel sliced scans and replacing writes.

A scan is cut into ``num_slices`` ranges of a numeric column; the first slice also
takes values below the lower bound and nulls, the last one values above the upper
bound, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database (one row comes back)."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.jdbc(url, f"({q}) bounds", properties=properties or {}).first()
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_db_table(
    spark: SparkSession,
    url: str,
    table: str,
    slice_column: str | None = None,
    num_slices: int = 8,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan a whole table. With ``slice_column`` the scan runs as ``num_slices``
    parallel range queries that together cover every row once."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if slice_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = column_bounds(spark, url, table, slice_column, props)
    return spark.read.jdbc(
        url,
        table,
        column=slice_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_slices),
        properties=props,
    )


def replace_db_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table with ``df``; partitions insert in parallel batches.

    The database sees a drop and a create, so readers may briefly find it missing or
    partly filled; for a switch in one step use ``tessera.sources.snapshots``.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="overwrite", properties=props)
