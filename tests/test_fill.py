import random

from pyspark.sql import functions as F

from tessera.operators.impute import backward_fill, carry_fill, forward_fill, mean_fill
from tessera.operators.ordering import global_backward_fill
from tessera.operators.reshape import explode_series, series_frame

# Three years for three entities: A = null, 2, null; B = 10, null, 30; C all null.
LONG = [("A", "1", None), ("A", "2", 2.0), ("A", "3", None), ("B", "1", 10.0), ("B", "2", None), ("B", "3", 30.0),
        ("C", "1", None), ("C", "2", None), ("C", "3", None)]


def _long(spark):
    return spark.createDataFrame(LONG, "k string, year string, v double")


def _by_key(df, col):
    return {(r["k"], r["year"]): r[col] for r in df.collect()}


def test_fill_by_entity(spark):
    got = _by_key(carry_fill(_long(spark), ["k"], "year", "v", "f"), "f")
    assert [got[("A", y)] for y in "123"] == [2.0, 2.0, 2.0]
    assert [got[("B", y)] for y in "123"] == [10.0, 10.0, 30.0]
    assert [got[("C", y)] for y in "123"] == [None, None, None]


def test_forward_and_backward_separately(spark):
    ff = _by_key(forward_fill(_long(spark), ["k"], "year", "v", "f"), "f")
    bf = _by_key(backward_fill(_long(spark), ["k"], "year", "v", "f"), "f")
    assert [ff[("A", y)] for y in "123"] == [None, 2.0, 2.0]
    assert [bf[("B", y)] for y in "123"] == [10.0, 30.0, 30.0]


def test_mean_fill(spark):
    got = _by_key(mean_fill(_long(spark), ["k"], "v", "f"), "f")
    assert [got[("B", y)] for y in "123"] == [10.0, 20.0, 30.0]
    assert got[("A", "1")] == 2.0 and got[("C", "2")] is None


def test_global_backward_fill_example(spark):
    ff = forward_fill(_long(spark), ["k"], "year", "v")
    got = _by_key(global_backward_fill(ff, ["year", "k"], "v", buckets=3), "v")
    assert [got[("A", y)] for y in "123"] == [10.0, 2.0, 2.0]
    assert [got[("B", y)] for y in "123"] == [10.0, 10.0, 30.0]
    assert [got[("C", y)] for y in "123"] == [2.0, 2.0, None]


def test_global_backward_fill_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, None, float(rng.randint(0, 99))])) for i in range(500)]
    df = spark.createDataFrame(rows, "pos int, v double")
    got = {r["pos"]: r["v"] for r in global_backward_fill(df, ["pos"], "v", buckets=7).collect()}
    expect, nxt = {}, None
    for pos, v in reversed(rows):
        nxt = v if v is not None else nxt
        expect[pos] = nxt
    assert got == expect


def test_series_frame_fill_matches_window(spark):
    rng = random.Random(3)
    cols = [f"y{y}" for y in range(1960, 1972)]
    rows = []
    for i in range(40):
        vals = [rng.choice([None, float("nan"), float(rng.randint(1, 9))]) for _ in cols]
        if i % 9 == 0:
            vals = [None] * len(cols)
        rows.append((f"c{i}", f"C{i}", *vals))
    rows.append(rows[0])  # an identical copy of a row counts once
    schema = "country_name string, country_code string, " + ", ".join(f"{c} double" for c in cols)
    wide = spark.createDataFrame(rows, schema)
    arr = series_frame(wide, "v", fill="both")
    fast = explode_series(arr, ["country_name", "country_code"], [c[1:] for c in cols], ["v"])
    raw = explode_series(series_frame(wide, "v", fill=None), ["country_name", "country_code"], [c[1:] for c in cols], ["v"])
    slow = carry_fill(raw, ["country_name", "country_code"], "year", "v", "w")
    a = {(r[0], r[2]): r[3] for r in fast.collect()}
    b = {(r["country_name"], r["year"]): r["w"] for r in slow.collect()}
    assert len(fast.collect()) == 40 * len(cols)
    assert a == b


def test_known_values_never_change(spark):
    raw = _long(spark)
    filled = carry_fill(raw, ["k"], "year", "v", "f")
    assert filled.where(F.col("v").isNotNull() & (F.col("v") != F.col("f"))).count() == 0


def test_forward_then_global_backward_on_long_input(spark):
    from tessera.operators.impute import forward_then_global_backward

    got = _by_key(forward_then_global_backward(_long(spark), ["k"], "year", "v", ["year", "k"], buckets=2), "v")
    assert [got[("A", y)] for y in "123"] == [10.0, 2.0, 2.0]
    assert [got[("C", y)] for y in "123"] == [2.0, 2.0, None]


def test_melt_keeps_null_cells(spark):
    from tessera.operators.reshape import melt_years

    wide = spark.createDataFrame([("a", 1.0, None), ("b", None, None)], "k string, y2000 double, y2001 double")
    rows = sorted(tuple(r) for r in melt_years(wide, ["k"], "v").collect())
    assert rows == [("a", "2000", 1.0), ("a", "2001", None), ("b", "2000", None), ("b", "2001", None)]
