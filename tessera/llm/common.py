"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def text_or_empty(text: str | Column = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor
    never repeats what came before, and a table that is used twice is computed once.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle is dealt over when an operation names the number itself."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
