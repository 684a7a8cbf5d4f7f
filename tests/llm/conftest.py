import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from {doc_id: text} or a list of (doc_id, text)."""

    def build(texts, langs=None):
        rows = list(texts.items()) if isinstance(texts, dict) else list(texts)
        langs = langs or {}
        return spark.createDataFrame([(i, t, langs.get(i, "en"), "made", len(t or "")) for i, t in rows], DOCUMENTS)

    return build
