import pytest

from tessera.operators.lookup import alias_conflicts, assert_registry_sound, exclude_names, resolve_codes


def _registry(spark):
    return spark.createDataFrame(
        [("AAA", "Alpha", "Republic of Alpha", None), ("BBB", "Beta", None, "The Beta"), ("CCC", "Gamma", None, None)],
        "alpha_3 string, name string, official_name string, common_name string",
    )


def test_resolution_order(spark):
    overrides = spark.createDataFrame([("Gamma", "ZZZ"), ("Alph", "AAA")], "name string, code string")
    names = spark.createDataFrame([(n,) for n in ["alpha", "REPUBLIC OF ALPHA", "Gamma", "gamma", "Alph", "Nowhere", "Alpha ", "bbb"]], "name string")
    got = {r["name"]: (r["countrycode"], r["src"]) for r in resolve_codes(names, "name", _registry(spark), overrides, source_col="src").collect()}
    assert got["alpha"] == ("AAA", "registry")
    assert got["REPUBLIC OF ALPHA"] == ("AAA", "registry")
    assert got["Gamma"] == ("ZZZ", "override")  # the override wins over the registry
    assert got["gamma"] == ("CCC", "registry")  # overrides match case exactly
    assert got["Alph"] == ("AAA", "override")
    assert got["Nowhere"] == ("", "none")
    assert got["Alpha "] == ("", "none")  # spaces are never trimmed
    assert got["bbb"] == ("BBB", "registry")


def test_exclusion_keeps_null_names(spark):
    df = spark.createDataFrame([("World",), (None,), ("Alpha",), ("Europe and Asia",)], "n string")
    names = spark.createDataFrame([("World",), ("Europe & Asia",)], "name string")
    got = sorted((r["n"] or "<null>") for r in exclude_names(df, "n", names).collect())
    assert got == ["<null>", "Alpha", "Europe and Asia"]


def test_alias_conflicts(spark):
    reg = spark.createDataFrame([("AAA", "Alpha", None, None), ("BBB", "ALPHA", None, None)], "alpha_3 string, name string, official_name string, common_name string")
    assert [(r["alias"], r["codes"]) for r in alias_conflicts(reg).collect()] == [("alpha", 2)]
    with pytest.raises(ValueError):
        assert_registry_sound(reg)
    assert_registry_sound(_registry(spark))


def test_lookup_join_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from tessera.operators.lookup import lookup_join

    # One hot key holding most rows, a few others, and keys without a match.
    big = spark.range(60000).repartition(8).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1301).cast("string"))).alias("k"), "id"
    )
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k3", 3)], "key string, v int")
    on = F.col("k") == F.col("key")
    plain = sorted(map(tuple, big.join(small, on, "left").select("id", "v").collect()), key=str)
    assert sorted(map(tuple, lookup_join(big, small, on, row_bound=3).select("id", "v").collect()), key=str) == plain
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    }
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        shuffled = lookup_join(big, small, on, row_bound=None).select("id", "v")
        assert sorted(map(tuple, shuffled.collect()), key=str) == plain
        assert "skew=true" in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_resolutions_refuse_an_alias_of_two_codes(spark, scratch):
    from tessera.plans.projects import override_usage, resolve_country_codes

    good = _registry(spark)
    spark.createDataFrame([("alpha",)], "countryname string").write.parquet(f"{scratch}/projects.parquet")
    spark.createDataFrame([("Alph", "AAA")], "name string, code string").write.parquet(f"{scratch}/country_overrides.parquet")
    good.write.parquet(f"{scratch}/country_registry.parquet")
    assert resolve_country_codes(spark, scratch).count() == 1
    # A later delivery, seen by the same process.
    good.union(spark.createDataFrame([("DDD", "ALPHA", None, None)], good.schema)).write.mode("overwrite").parquet(f"{scratch}/country_registry.parquet")
    for job in (resolve_country_codes, override_usage):
        with pytest.raises(ValueError, match="several codes"):
            job(spark, scratch)
