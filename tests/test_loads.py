"""Loads: the append load doubles on a rerun, the upsert load is idempotent, and a
replace shows either the old or the new contents."""

import os

import pytest

from tessera.plans.jobs import append_features, read_target, upsert_features
from tessera.plans.projects import load_country_lookups
from tessera.sources.tables import Sources


def test_append_twice_doubles(spark, data_dir, scratch):
    s = Sources(spark, os.path.join(data_dir, "sf0.001"))
    target = f"{scratch}/append"
    first = append_features(s, target)
    n = first.count()
    assert sorted(r["index"] for r in first.select("index").collect()) == list(range(n))
    append_features(s, target)
    assert spark.read.parquet(target).count() == 2 * n


def test_upsert_rerun_changes_nothing(spark, data_dir, scratch):
    s = Sources(spark, os.path.join(data_dir, "odd"))
    target = f"{scratch}/upsert"
    upsert_features(s, target)
    once = sorted(map(tuple, read_target(spark, target).collect()), key=str)
    upsert_features(s, target)
    twice = sorted(map(tuple, read_target(spark, target).collect()), key=str)
    assert once == twice
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    keys = [r[1] for r in once]
    assert len(keys) == len(set(keys))


def test_lookups_reject_repeated_override(spark, scratch):
    base = f"{scratch}/lk"
    spark.createDataFrame([("A", "X"), ("A", "Y")], "name string, code string").write.parquet(f"{base}/country_overrides.parquet")
    spark.createDataFrame([("World",)], "name string").write.parquet(f"{base}/non_countries.parquet")
    with pytest.raises(ValueError):
        load_country_lookups(spark, base)


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from tessera.__main__ import available_jobs, main

    assert "project_features" in available_jobs()
    assert main(["clean_projects", os.path.join(data_dir, "sf0.001"), f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_scheduled_runs_update_one_target(spark, data_dir, scratch):
    from tessera.__main__ import main

    folder = os.path.join(data_dir, "sf0.001")
    target = f"{scratch}/features"
    for run in ("first", "second"):
        assert main(["feature_etl_upsert", folder, f"{scratch}/{run}", "--target", target]) == 0
    first, second = (sorted(map(tuple, spark.read.parquet(f"{scratch}/{run}").collect()), key=str) for run in ("first", "second"))
    assert first == second and first
    with pytest.raises(SystemExit):
        main(["clean_projects", folder, f"{scratch}/none", "--target", target])


def test_an_extended_target_keeps_its_projects(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from tessera.plans.features import extended_features
    from tessera.plans.jobs import INCREMENTAL_CUTOFF, extend_feature_target, feature_etl_upsert

    folder, target = os.path.join(data_dir, "odd"), f"{scratch}/target"
    s = Sources(spark, folder)
    upsert_features(s, target, s.projects.where(F.col("loaded_at") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp_ntz")))
    ids = {r["project_id_alt"]: r["id"] for r in read_target(spark, target).collect()}
    extended = extend_feature_target(spark, folder, target)
    rows = {r["project_id_alt"]: r for r in extended.collect()}
    assert len(rows) == len({r["id"] for r in rows.values()}) == feature_etl_upsert(spark, folder).count()
    assert ids.items() <= {k: r["id"] for k, r in rows.items()}.items() and len(ids) < len(rows)
    # Every row, those held before included, is one of the extended feature table.
    values = [c for c in extended.columns if c not in ("id", "project_id_alt")]
    assert extended.select(F.col("project_id_alt").alias("id"), *values).exceptAll(extended_features(spark, folder).select("id", *values)).isEmpty()
    assert {r["project_id_alt"]: r for r in extend_feature_target(spark, folder, target).collect()} == rows
