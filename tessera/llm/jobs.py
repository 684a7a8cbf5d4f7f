"""Jobs over the corpus tables of a source folder, one per corpus operation.

Most return one row per document (per piece for packing) with checksums in place of
long texts. Jobs that need a public vocabulary take the folder that holds it, by default
the one named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, conversations, exact, language, licenses, minhash, packing, quality, repeats, sharding, simhash, toxicity, whitening
from tessera.llm.common import read_documents, store

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """MinHash fingerprints of each document and of an edited copy, how alike they are, and near-duplicate classes."""
    docs = read_documents(spark, source_dir)
    found = minhash.near_duplicate_classes(docs, store(minhash.compare_with_next(docs), "fingerprints"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "near_id",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs, held_out = read_documents(spark, source_dir), _fold(4) == 2
    model = quality.fit_rules(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License names and quoted notices in every document."""
    return licenses.find_licenses(read_documents(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the known ones."""
    docs, held_out = read_documents(spark, source_dir), _fold(5) == 0
    filters = language.fit_filters(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur again anywhere."""
    return repeats.remove_repeats(read_documents(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048."""
    return packing.pack_documents(read_documents(spark, source_dir), vocabulary(WORD_VOCABULARY, tokenizer_dir))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, with checksums of both."""
    path = vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode_documents(read_documents(spark, source_dir), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by SimHash fingerprints that differ in few bits."""
    return simhash.near_duplicates(read_documents(spark, source_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with equal texts, white space aside, and the one of each group that stays."""
    return exact.duplicate_groups(read_documents(spark, source_dir))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, dealt into shards of bounded size."""
    return sharding.shard_documents(read_documents(spark, source_dir))


def conversation_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tree of shared beginnings, with up to three first turns taken from every twentieth conversation."""
    conv_id = F.col("conv_id")
    head_turns = F.crc32(conv_id.cast("string").cast("binary")) % 4
    return conversations.prefix_tree(spark.read.parquet(f"{source_dir}/conversations.parquet"), conv_id - conv_id % 20, head_turns)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the leading components of all, scaled to variance one."""
    return whitening.whiten_embeddings(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    docs, held_out = read_documents(spark, source_dir), _fold(4) == 2
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
