import os
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import jobs
from tessera.llm.common import store

COLUMNS = {
    "document_fingerprints": "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next near_id",
    "quality_scores": "doc_id held_out score predicted",
    "license_scan": "doc_id n_words n_base first_word last_word base_labels labels score",
    "document_languages": "doc_id held_out lang_pred score",
    "repeated_passages": "doc_id n_bytes n_removed n_spans kept_sha256",
    "token_round_trip": "doc_id n_tokens ids_sha256 decoded_sha256",
    "near_duplicate_groups": "doc_id fingerprint component_id",
    "exact_duplicate_groups": "doc_id keep_id group_size kept text_sha256",
    "toxicity_scores": "doc_id held_out score predicted",
    "document_shards": "doc_id text lang source n_chars text_bytes shard shard_depth shard_bytes",
}


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("folder", ["odd"])
def test_every_document_has_one_row(spark, data_dir, name, folder):
    source = os.path.join(data_dir, folder)
    ids = sorted(r["doc_id"] for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id").collect())
    got = getattr(jobs, name)(spark, source)
    assert got.columns == COLUMNS[name].split()
    rows = got.collect()
    assert sorted(r["doc_id"] for r in rows) == ids


def test_languages_and_quality_on_held_out_documents(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    found = jobs.document_languages(spark, source).where("held_out").join(docs, "doc_id")
    assert found.where("doc_id is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    scored = jobs.quality_scores(spark, source).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in jobs.quality_scores(spark, source).take(50))


def test_toxicity_of_held_out_documents(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = jobs.toxicity_scores(spark, source).where("held_out").join(labels, "doc_id")
    right = {r["toxic"]: r["share"] for r in scored.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.9 and right[0] > 0.98


def test_decoded_texts_are_the_texts(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    want = {r["doc_id"]: sha256((r["text"] or "").encode()).hexdigest() for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    assert {r["doc_id"]: r["decoded_sha256"] for r in jobs.token_round_trip(spark, source).collect()} == want


def test_stages_keep_what_they_should(spark, documents):
    own = lambda letter: "".join(f"{letter}{i} " for i in range(300))
    rows = {1: "some words here now", 2: "some  words here now", 3: None, 4: "123 !", 7: "x y z"}
    rows |= {5: f"é {own('f')}{own('w')}", 6: f"{own('s')}{own('w')}ende ü"}
    docs = documents(rows).withColumn("extra", F.lit("kept"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept, docs = docs, stage(spark, docs, "")
        assert docs.columns == kept.columns
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert left.keys() == {1, 5, 6, 7}
    assert left[1] == rows[1] and all(r["n_chars"] == len(r["text"]) and r["extra"] == "kept" for r in docs.collect())
    # The shared passage begins within the word before it.
    assert left[5] == f"é {own('f')}".removesuffix("299 ") and left[6] == own("s").removesuffix("299 ") + "ende ü"


def test_passages_of_fifty_words_are_cut(spark, documents):
    own = lambda letter, n: " ".join(f"{letter}{i:04}" for i in range(n))
    passage = own("p", 50)  # 299 bytes
    rows = {1: f"{own('a', 90)} {passage} {own('b', 9)}", 2: f"{own('c', 5)} {passage}", 3: own("d", 200), 4: f"{own('e', 90)} {own('p', 20)}"}
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, documents(rows), "").collect()}
    # Both passages have a space before them, and only one has another after it.
    assert left == {1: f"{own('a', 90)} {own('b', 9)}", 2: own("c", 5), 3: rows[3], 4: rows[4]}


def test_repeated_rows_and_missing_ids_keep_their_texts(spark, documents):
    own = lambda letter: " ".join(f"{letter}{i}" for i in range(300))
    rows = [(1, own("a")), (1, own("a")), (2, "some words"), (2, "some words"), (3, own("b")), (4, own("c")), (4, own("d"))]
    rows += [(None, own("e")), (None, own("e")), (None, own("f")), (None, own("b")), (9, own("d"))]
    docs = documents(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""), "stage")
    left = [(1, own("a")), (2, "some words"), (3, own("b")), (4, own("c")), (4, own("d")), (None, own("e")), (None, own("f"))]
    assert sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str) == sorted(left, key=str)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").where("piece = 0")
    assert sorted((r["doc_id"] for r in packed.collect()), key=str) == sorted((i for i, _ in left), key=str)


def test_documents_without_any_language_label_stay(spark, documents):
    docs = documents({1: "some words", 2: None, 3: "12 !", 4: "é", 5: ""}).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_pipeline_packs_what_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n"), F.count("*")).first()
    assert sizes[0] <= 2048 and sizes[1] > 100


def test_pipeline_of_an_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
