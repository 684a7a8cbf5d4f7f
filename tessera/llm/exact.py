"""Exact duplicates: an extendible-hash index of the texts, kept in shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store, text_or_empty
from tessera.llm.extendible import directory, prefix
from tessera.operators.lookup import broadcast_small

# Different hashes per index bucket.
BUCKET_KEYS = 1_000_000


def normalised(text: str | Column = "text") -> Column:
    """The text with every run of ASCII white space as one space; null is empty.

    Single spaces already are what they become, so only other runs are rewritten.
    """
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def duplicate_groups(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Group documents whose normalised texts are equal, byte for byte.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A directory of hash prefixes doubles until no bucket holds more than ``bucket_keys``
    different hashes. Each text goes to the bucket of its hash, where texts of one hash are
    told apart by their bytes. The index keeps one entry for each: bucket, hash, digest,
    smallest id and number of copies, in shared files in order of bucket and hash. Documents
    then find their entries there. Copies are combined before they are shuffled, so a text
    with very many copies costs each task one row.

    Null and empty texts are equal. A row repeated with the same id counts as a copy. An
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", normalised().alias("body")).withColumn("hash", F.xxhash64("body"))
    keys = store(texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256")), "text-keys")
    hashes = store(keys.select("hash").distinct().withColumn("size", F.lit(1).cast("long")), "text-hashes")
    cells, bits = directory(hashes, bucket_keys)
    cells = store(cells.select(F.col("cell").alias("_cell"), "bucket"), "text-directory")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(broadcast_small(cells, row_bytes=64), prefix("hash", bits) == F.col("_cell")).drop("_cell")

    entries = (
        placed(texts)
        .groupBy("bucket", "hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries = store(entries, "text-entries")
    index = store(entries.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"), "text-index")
    return placed(keys).join(index, ["bucket", "hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
