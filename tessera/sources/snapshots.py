"""Parquet tables that runs replace or update as a whole.

Every run writes its own folder under the table's root, and readers take the newest one that Spark
marked complete (``_SUCCESS``). So a run that stops half way leaves the table as it was, and no
plan overwrites what it reads. Older folders are never deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.lookup import broadcast_small
from tessera.operators.ordering import row_index
from tessera.session import ensure_checkpoint_dir

# Rows of a large table that one task takes when whole rows are compared by key.
TASK_ROWS = 100_000


def _folders(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """Names of the folders under ``root`` in order, and whether Spark completed them."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(root)):
        return []
    names = sorted(f.getPath().getName() for f in files.listStatus(path(root)) if f.isDirectory())
    return [(name, files.exists(path(f"{root}/{name}/_SUCCESS"))) for name in names]


def newest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder that holds the table's contents, or None if no run has completed."""
    complete = [name for name, done in _folders(spark, root) if done]
    return f"{root}/{complete[-1]}" if complete else None


def read_snapshot(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The table's contents. One that no run has completed reads as empty with ``schema``."""
    path = newest_snapshot(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no table at {root}")
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_snapshot(df: DataFrame, root: str, label: str = "run") -> str:
    """Make the rows of ``df`` the table's contents; returns their folder. A table has one writer at a time."""
    names = [name for name, _ in _folders(df.sparkSession, root)]
    number = int(names[-1].split("-")[0]) + 1 if names else 0
    path = f"{root}/{number:010d}-{label}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def is_written(spark: SparkSession, root: str, label: str) -> bool:
    """Whether a run with this label has completed, for batches that may be handed over twice."""
    return any(done and name.split("-")[1] == label for name, done in _folders(spark, root))


def write_once(df: DataFrame, root: str, label: str) -> None:
    """Write the rows of a run, unless one with this label has completed."""
    if not is_written(df.sparkSession, root, label):
        write_snapshot(df, root, label)


def read_all_runs(spark: SparkSession, root: str, schema: StructType | str, besides: str | None = None) -> DataFrame:
    """The rows of all completed runs together, for tables to which each run adds its own; one label may be left out."""
    paths = [f"{root}/{name}" for name, done in _folders(spark, root) if done and name.split("-")[1] != besides]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def deal_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal a table of so many wide rows over tasks by key, so that a task's share does not grow with the table.

    Tables that ``spark.sql.shuffle.partitions`` tasks can take stay as they are.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (any among ties)."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(
    incoming: DataFrame, root: str, key: str, order_col: str, schema: StructType, id_col: str = "id", label: str = "run", refresh: bool = False
) -> int:
    """Insert or update one row per key in the table at ``root``; returns how many keys are new.

    A stored row gives way only to a newer one (by ``order_col``), so late rows and repeated runs
    change nothing. A stored key keeps its surrogate id; new keys get ids above all others (which
    new key gets which is arbitrary). The incoming rows are computed once. Of the stored rows only
    keys, ids and times are shuffled, unless a run replaces too many rows to broadcast their ids.

    With ``refresh`` stored rows also give way to incoming ones of the same time, which fills columns
    that ``schema`` has and the stored rows lack.
    """
    spark = incoming.sparkSession
    newest = latest_per_key(incoming.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name != id_col]), key, order_col)
    if newest_snapshot(spark, root) is None:
        return spark.read.parquet(write_snapshot(row_index(newest, [], index_col=id_col, start=1).select(*schema.names), root, label)).count()
    ensure_checkpoint_dir(spark)
    stored = read_snapshot(spark, root, schema)
    known = stored.select(F.col(key).alias("_key"), F.col(id_col).alias("_id"), F.col(order_col).alias("_seen"))
    later = (F.col(order_col) > F.col("_seen")) | (F.col("_seen").isNull() & F.col(order_col).isNotNull())
    if refresh:
        later = later | F.col(order_col).eqNullSafe(F.col("_seen"))
    matched = newest.join(known, F.col(key).eqNullSafe(F.col("_key")), "left").where(F.col("_id").isNull() | later).drop("_key", "_seen")
    matched = matched.checkpoint(eager=True)
    rows, replaced = matched.agg(F.count(F.lit(1)), F.count("_id")).first()
    if rows == 0:
        return 0
    top = stored.agg(F.max(id_col)).first()[0] or 0
    fresh = row_index(matched.where("_id is null").drop("_id"), [], index_col=id_col, start=top + 1, settled=True)
    changed = matched.where("_id is not null").withColumnRenamed("_id", id_col)
    kept = stored.join(broadcast_small(changed.select(id_col), row_bound=replaced, row_bytes=32), id_col, "left_anti")
    write_snapshot(kept.unionByName(changed).unionByName(fresh).select(*schema.names), root, label)
    return rows - replaced
