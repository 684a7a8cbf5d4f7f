from pyspark.sql import functions as F

from tessera.llm.sharding import shard_documents


def split(hashes, limit, bits=""):
    """Shards by splitting one set of (64 hash bits, size, id) at a time, until each fits."""
    if sum(size for _, size, _ in hashes) <= limit or len({h for h, _, _ in hashes}) == 1:
        return {i: bits for _, _, i in hashes}
    halves = [[x for x in hashes if x[0][len(bits)] == bit] for bit in "01"]
    return {k: v for bit, half in zip("01", halves) if half for k, v in split(half, limit, bits + bit).items()}


def test_shards_equal_a_recursive_split(documents):
    docs = documents({i: "é" * (i * 53 % 700) for i in range(300)})
    rows = docs.select("doc_id", F.octet_length("text"), F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")).collect()
    got = shard_documents(docs, limit=5000)
    assert {r["doc_id"]: r["shard"] for r in got.collect()} == split([(r[2], r[1], r[0]) for r in rows], 5000)
    # One shard for each partition.
    held = got.select("shard", F.spark_partition_id().alias("p")).distinct().collect()
    assert len({r["p"] for r in held}) == len(held) == len({r["shard"] for r in held})


def test_shards_fit_keep_all_rows_and_split_only_where_needed(documents):
    rows = {i: "x" * (i * 37 % 900) for i in range(400)} | {1000: "y" * 5000, 1001: None}
    docs = documents(rows).withColumn("Shard", F.lit("old")).withColumn("cell", F.lit(1))
    got = shard_documents(docs, limit=4000).collect()
    assert {r["doc_id"]: r["text"] for r in got} == rows
    sizes, ids = {}, {}
    for r in got:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + len(r["text"] or "")
        ids.setdefault(r["shard"], []).append(r["doc_id"])
        assert len(r["shard"]) == r["shard_depth"]
    assert all(r["shard_bytes"] == sizes[r["shard"]] for r in got)
    assert all(s <= 4000 or ids[k] == [1000] or set(len(rows[i] or "") for i in ids[k]) == {0, 5000} for k, s in sizes.items())
    # No shard is a prefix of another, and no two halves would have fitted together.
    for a in sizes:
        assert not any(b != a and b.startswith(a) for b in sizes)
        if a:
            both = sum(s for k, s in sizes.items() if k.startswith(a[:-1]))
            assert both > 4000


def test_one_shard_holds_a_small_table_and_nothing_has_none(documents):
    assert {r["shard"] for r in shard_documents(documents({1: "a", 2: None})).collect()} == {""}
    assert shard_documents(documents([])).collect() == []
