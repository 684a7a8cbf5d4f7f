from tessera.operators.stats import box_summary, fit_line, predict_grid, quartile_fences, tukey_outliers


def test_tukey_fences_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    f = quartile_fences(df, "v").first()
    assert (f["n"], f["q1"], f["q3"], f["lower"], f["upper"]) == (4, 1.75, 4.75, -2.75, 9.25)
    out = [r["v"] for r in tukey_outliers(df, "v", quartile_fences(df, "v")).collect()]
    assert out == [10.0]


def test_fences_of_empty_group_are_null(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "g string, v double")
    got = {r["g"]: r for r in quartile_fences(df, "v", ["g"]).collect()}
    assert got["a"]["n"] == 0 and got["a"]["q1"] is None and got["b"]["q1"] == 1.0


def test_box_summary(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    b = box_summary(df, "v").first()
    assert (b["median"], b["low_whisker"], b["high_whisker"], b["outliers"]) == (2.5, 1.0, 3.0, 1)


def test_fit_line_example_and_degenerate(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (None, 1.0)], "x double, y double")
    f = fit_line(df, "x", "y").first()
    assert (round(f["slope"], 12), round(f["intercept"], 12), f["pairs"]) == (2.0, 1.0, 3)
    flat = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "x double, y double")
    g = fit_line(flat, "x", "y").first()
    assert g["slope"] is None and g["intercept"] is None and g["pairs"] == 2


def test_predict_grid_ends(spark):
    fit = spark.createDataFrame([(2.0, 1.0)], "slope double, intercept double")
    rows = sorted(predict_grid(fit, 1.0, 2e9, 50).collect(), key=lambda r: r["i"])
    assert len(rows) == 50 and rows[0]["x"] == 1.0 and rows[-1]["x"] == 2e9
    assert rows[-1]["prediction"] == 1.0 + 2.0 * 2e9


def test_sorted_quantiles_equal_in_memory_ones(spark):
    import random

    rng = random.Random(11)
    rows = [(g, rng.choice([None, float(rng.randint(-50, 50)), rng.random()])) for g in "abcde" for _ in range(rng.randint(1, 60))]
    rows += [("empty", None), ("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    mem = {r["g"]: r for r in quartile_fences(df, "v", ["g"], method="memory").collect()}
    srt = {r["g"]: r for r in quartile_fences(df, "v", ["g"], method="sort").collect()}
    assert set(mem) == set(srt)
    for g, m in mem.items():
        s = srt[g]
        assert m["n"] == s["n"]
        for c in ("q1", "median", "q3", "lower", "upper"):
            assert m[c] == s[c], (g, c)


def test_sorted_quantiles_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    f = quartile_fences(df, "v", method="sort").first()
    assert (f["n"], f["q1"], f["q3"], f["lower"], f["upper"]) == (4, 1.75, 4.75, -2.75, 9.25)
