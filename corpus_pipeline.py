"""Prepare a corpus for training, from raw documents to packed sequences.

``run(spark, source_dir)`` applies the stages in order. Each takes the documents that the one
before kept, written to the session's shared folder in between, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact, language, packing, repeats, simhash
from tessera.llm.common import read_documents, store
from tessera.llm.jobs import WORD_VOCABULARY, vocabulary
from tessera.operators.lookup import broadcast_small

# Passages of this many bytes are cut if they occur again: some thirty words, so that none of fifty escapes.
PASSAGE_BYTES = 200


def _shared_ids(docs: DataFrame) -> DataFrame:
    """The ids that several rows have, and null if any row has no id."""
    return store(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").select("doc_id"), "shared-ids")


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells documents with different texts apart.

    It is the document's id. Those that share theirs or have none get a number from their text
    instead, from 2**62 on, so that they come after the others.
    """
    shared = _shared_ids(docs)
    if shared.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    shared = broadcast_small(shared.select(F.col("doc_id").alias("_shared_id"), F.lit(True).alias("_shared")), row_bytes=32)
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    row_id = F.when(F.col("_shared"), from_text).otherwise(F.col("doc_id"))
    return docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_shared_id")), "left").select(*docs.columns, row_id.alias("row_id"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null, empty, or no letters.

    If no document names its language, none can be learned, and the text alone decides.
    """
    filters = language.fit_filters(docs)
    if not filters.languages:
        return language.with_letters(docs)
    found = language.identify_language(docs, filters)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of those with equal texts, white space aside: the one with the smallest id.

    Of rows that repeat an id and its text, one stays. Documents without id stay if no other has their text.
    """
    groups, shared = exact.duplicate_groups(docs), _shared_ids(docs)
    if shared.isEmpty():
        return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")
    kept = store(groups.where("doc_id <=> keep_id").select("doc_id", "text_sha256").distinct(), "kept-texts")
    single = docs.join(shared, "doc_id", "left_anti").join(kept, "doc_id", "left_semi")
    # An id that several rows have does not tell which of them stays, so these are told apart by their texts.
    shared = broadcast_small(shared.select(F.col("doc_id").alias("_id")), row_bytes=32)
    several = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    several = several.withColumn("_digest", F.sha2(exact.normalised(), 256)).dropDuplicates(["doc_id", "_digest"])
    kept = kept.select(F.col("doc_id").alias("_id"), "text_sha256")
    several = several.join(kept, (F.col("_digest") == F.col("text_sha256")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return single.select(docs.columns).unionByName(several.select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _with_row_ids(docs)
    found = simhash.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long passages that occur again, and count the characters anew.

    A character that a cut goes through is lost. Documents stay even if nothing is left.
    """
    rows = _with_row_ids(docs)
    kept = repeats.remove_repeats(rows.select(F.col("row_id").alias("doc_id"), "text"), PASSAGE_BYTES)
    kept = kept.select(F.col("doc_id").alias("row_id"), F.expr("try_validate_utf8(cast(kept as string))").alias("whole"), "kept")
    text = F.coalesce("whole", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    cut = kept.select("row_id", text.alias("text"))
    rest = rows.drop("text", "n_chars").join(cut, "row_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, over the ``documents`` table of a source folder."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
