from tessera.operators.reshape import split_years, stitch_shards


def test_split_then_stitch_is_identity(spark):
    keys = "country_name string, country_code string, indicator_name string, indicator_code string"
    cols = [f"y{y}" for y in range(1960, 1966)]
    rows = [(f"A{i}", f"AA{i}", "P", "P", *[float(i + j) for j in range(6)]) for i in range(5)]
    wide = spark.createDataFrame(rows, keys + ", " + ", ".join(f"{c} double" for c in cols))
    a, b, c = split_years(wide, [(1960, 1961), (1962, 1963), (1964, 1965)])
    back = stitch_shards(a, b, c)
    assert back.columns == wide.columns
    assert sorted(back.collect()) == sorted(wide.collect())


def test_stitch_is_right_nested(spark):
    keys = "country_name string, country_code string, indicator_name string, indicator_code string"
    first = spark.createDataFrame([("A", "AA", "P", "P", 1.0)], keys + ", y1960 double")
    second = spark.createDataFrame([], keys + ", y1961 double")
    third = spark.createDataFrame([("A", "AA", "P", "P", 3.0)], keys + ", y1962 double")
    row = stitch_shards(first, second, third).first()
    assert (row["y1960"], row["y1961"], row["y1962"]) == (1.0, None, None)


def test_population_stores_give_the_table_back(spark, data_dir, scratch):
    from tessera.plans.jobs import read_population_stores, write_population_stores
    from tessera.sources.tables import Sources

    wide = stitch_shards(*Sources(spark, f"{data_dir}/sf0.01").population_shards())
    back = read_population_stores(spark, *write_population_stores(wide, scratch))
    assert back.columns == wide.columns and wide.count() > wide.distinct().count()
    assert back.exceptAll(wide).isEmpty() and wide.exceptAll(back).isEmpty()
