import random

from pyspark.sql import functions as F

from tessera.operators.ordering import row_index


def test_row_index_is_dense_and_ordered(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.randint(0, 50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, n int")
    out = row_index(df, ["k", "n"], buckets=5).collect()
    assert sorted(r["index"] for r in out) == list(range(300))
    ordered = [(r["k"], r["n"]) for r in sorted(out, key=lambda r: r["index"])]
    expect = sorted(rows, key=lambda t: (t[0] is None, t[0] or "", t[1]))
    assert ordered == expect


def test_row_index_start_and_any_order(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("x", F.col("id") % 7)
    idx = [r["index"] for r in row_index(df, [], index_col="index", start=1).collect()]
    assert sorted(idx) == list(range(1, 101))
