"""Cut a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store, text_or_empty
from tessera.llm.extendible import directory, prefix
from tessera.operators.lookup import broadcast_small
from tessera.operators.ordering import row_index

SHARD_BYTES = 64 * 1024 * 1024
_ADDED = ("shard", "shard_depth", "shard_bytes", "text_bytes")


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """Deal documents into shards of at most ``limit`` text bytes.

    Adds ``shard`` (the hash-prefix bits that its documents share), ``shard_depth`` (their
    number), ``shard_bytes`` and the document's own ``text_bytes``; input columns of
    these names are replaced. The rows come in one partition per shard, so no task holds more
    than a shard, and writing them with ``partitionBy("shard")`` gives one file for each.

    A null text counts no bytes and a null key hashes like any other value. A document
    above the limit gets a shard that holds nothing else of other keys; rows with equal
    keys stay together. An empty table gives an empty result.
    """
    rest = docs.drop(*[c for c in docs.columns if c.lower() in _ADDED])
    keyed = rest.withColumn("text_bytes", F.octet_length(text_or_empty()).cast("long"))
    hashed = F.xxhash64(F.col(key))
    sizes = store(keyed.select(hashed.alias("hash"), F.col("text_bytes").alias("size")), "shard-sizes")
    cells, bits = directory(sizes, limit)
    cells = store(cells, "shard-directory").select(
        F.col("cell").alias("_cell"),
        F.col("bucket").alias("shard"),
        F.col("depth").alias("shard_depth"),
        F.col("bucket_size").alias("shard_bytes"),
    )
    numbers = row_index(cells.select("shard").distinct(), [], index_col="_number")
    cells = store(cells.join(numbers, "shard"), "shard-numbers")
    count = cells.agg(F.max("_number")).first()[0] or 0
    placed = keyed.join(broadcast_small(cells, row_bytes=96), prefix(hashed, bits) == F.col("_cell")).drop("_cell")
    columns = [c for c in placed.columns if c not in ("_number", *_ADDED)]
    return placed.repartitionById(count + 1, F.col("_number").cast("int")).select(*columns, "text_bytes", *_ADDED[:3])
