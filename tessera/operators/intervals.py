"""Counting over time spans without comparing them in pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_running(spans: DataFrame, key: str, start: str, end: str, out_col: str = "running") -> DataFrame:
    """Add to each span how many others of its ``key`` run when it starts.

    A span runs from its start, included, to its end, excluded, and for good without an end. One that
    ends at or before its start never runs. Rows without a start must be left out before.

    Starts and ends count one up and one down, and the running total at a moment is the answer.
    Changes of the same moment are combined before they are shuffled, and a key's total is taken within
    years and over the years before, so a key with very many spans is spread over tasks.
    """
    runs = F.col(end).isNull() | (F.col(end) > F.col(start))
    up = F.struct(F.col(start).alias("at"), runs.cast("long").alias("change"))
    down = F.when(runs & F.col(end).isNotNull(), F.struct(F.col(end).alias("at"), F.lit(-1).cast("long").alias("change")))
    changes = spans.select(F.col(key).alias("_key"), F.inline(F.array_compact(F.array(up, down))))
    moments = changes.groupBy("_key", F.year("at").alias("_year"), "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("_key", "_year").orderBy("at")
    moments = moments.withColumn("total", F.sum("change").over(within))
    before = Window.partitionBy("_key").orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    years = moments.groupBy("_key", "_year").agg(F.sum("change").alias("change")).select("_key", "_year", F.sum("change").over(before).alias("carried"))
    totals = moments.join(years, ["_key", "_year"]).select("_key", F.col("at").alias("_at"), (F.col("total") + F.coalesce("carried", F.lit(0))).alias("_total"))
    joined = spans.join(totals, (F.col(key) == F.col("_key")) & (F.col(start) == F.col("_at")))
    return joined.select(*spans.columns, (F.col("_total") - runs.cast("long")).alias(out_col))
