import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.operators import lookup
from tessera.plans.projects import projects_latest_versions
from tessera.sources import snapshots
from tessera.sources.snapshots import is_written, newest_snapshot, read_snapshot, upsert, write_snapshot
from tessera.sources.tables import PROJECTS_SCHEMA
from tessera.streaming.projects import read_latest_projects

SCHEMA = StructType(
    [StructField("id", LongType()), StructField("key", StringType()), StructField("v", StringType()), StructField("t", TimestampNTZType())]
)


def load(spark, root, rows, label="run"):
    df = spark.createDataFrame([(None, k, v, dt.datetime(2019, 1, d)) for k, v, d in rows], SCHEMA)
    return upsert(df, root, "key", "t", SCHEMA, label=label)


def state(spark, root):
    rows = read_snapshot(spark, root, SCHEMA).collect()
    assert len(rows) == len({r["key"] for r in rows}) == len({r["id"] for r in rows})
    return {r["key"]: (r["id"], r["v"]) for r in rows}


def test_the_newest_complete_run_counts(spark, scratch):
    root = f"{scratch}/t"
    assert newest_snapshot(spark, root) is None and read_snapshot(spark, root, SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, root)
    first = write_snapshot(spark.range(3), root)
    stopped = write_snapshot(spark.range(99), root)
    os.remove(f"{stopped}/_SUCCESS")  # as a run leaves its folder that stops half way
    assert newest_snapshot(spark, root) == first and read_snapshot(spark, root).count() == 3
    # A run may read the table that it replaces.
    write_snapshot(read_snapshot(spark, root).union(spark.range(5, 6)), root, "late")
    assert sorted(r[0] for r in read_snapshot(spark, root).collect()) == [0, 1, 2, 5]
    assert is_written(spark, root, "late") and not is_written(spark, root, "later")


def test_upsert_keeps_ids_and_newest_rows(spark, scratch):
    root = f"{scratch}/u"
    assert load(spark, root, [("a", "a1", 1), ("b", "b1", 1), ("b", "b2", 2), (None, "n1", 1)]) == 3
    first = state(spark, root)
    assert first["b"][1] == "b2"  # the later row of a batch wins
    assert sorted(i for i, _ in first.values()) == [1, 2, 3]
    assert load(spark, root, [("a", "a0", 1), ("b", "old", 1), ("c", "c1", 3), ("a", "a3", 3), (None, "n2", 2)]) == 1
    second = state(spark, root)
    assert second["a"] == (first["a"][0], "a3") and second[None] == (first[None][0], "n2")  # updated in place, id kept
    assert second["b"] == first["b"]  # an older late row changes nothing
    assert second["c"][0] == 4  # a new key gets an unused id
    before = newest_snapshot(spark, root)
    assert load(spark, root, [("a", "a3", 3), ("c", "c1", 3)]) == 0
    assert state(spark, root) == second and newest_snapshot(spark, root) == before  # the same batch again changes nothing


def test_a_stopped_upsert_leaves_the_table(spark, scratch):
    root = f"{scratch}/s"
    load(spark, root, [("a", "a1", 1)])
    before = state(spark, root)

    failing = spark.createDataFrame([(None, "b", "b1", dt.datetime(2019, 1, 2))], SCHEMA).withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        upsert(failing, root, "key", "t", SCHEMA)
    assert state(spark, root) == before
    assert load(spark, root, [("b", "b1", 2)]) == 1 and state(spark, root) == before | {"b": (2, "b1")}


def test_an_upsert_leaves_stored_rows_where_they_lie(spark, scratch, monkeypatch):
    plans = []

    def write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_snapshot(df, *args)

    monkeypatch.setattr(snapshots, "write_snapshot", write)
    states = []
    for budget in (lookup.BROADCAST_BUDGET_BYTES, 0):
        monkeypatch.setattr(lookup, "BROADCAST_BUDGET_BYTES", budget)
        root = f"{scratch}/{budget}"
        assert load(spark, root, [("a", "a1", 1), ("b", "b1", 1), (None, "n1", 1)]) == 3
        assert load(spark, root, [("a", "a2", 2), (None, "n2", 2), ("c", "c1", 2), ("d", "d1", 2)]) == 2
        states.append({k: v for k, (_, v) in state(spark, root).items()})
        assert sorted(i for i, _ in state(spark, root).values()) == [1, 2, 3, 4, 5]
    assert states == [{"a": "a2", "b": "b1", None: "n2", "c": "c1", "d": "d1"}] * 2
    # Only the row counts of the new rows' partitions are shuffled, and stored rows just where their ids are too many to broadcast.
    moves = [re.findall(r"hashpartitioning\((?!_bucket)", plan) for plan in plans]
    assert not moves[1] and moves[3]


def test_newest_rows_of_a_large_table_are_found_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "TASK_ROWS", 50)
    # 1,000 made-up projects in two versions each.
    made_up = {"id": "cast(id % 1000 as string)", "status": "cast(id div 1000 as string)", "loaded_at": "timestamp_ntz'2019-01-01' + make_dt_interval(id div 1000)"}
    rows = spark.range(2000).select(*[F.expr(made_up.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in PROJECTS_SCHEMA])
    rows.write.parquet(f"{scratch}/projects.parquet")
    for found in (read_latest_projects(spark, f"{scratch}/projects.parquet"), projects_latest_versions(spark, scratch)):
        got = found.select("id", "status", F.spark_partition_id().alias("task")).collect()
        assert sorted((int(r["id"]), r["status"]) for r in got) == [(n, "1") for n in range(1000)]
        assert max(sum(r["task"] == task for r in got) for task in {r["task"] for r in got}) <= 50
