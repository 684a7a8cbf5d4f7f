"""Reports over the current projects: totals with subtotals, the largest ones, and the load per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_timestamp
from tessera.functions.text import parse_amount
from tessera.operators.intervals import count_running
from tessera.plans.projects import clean, latest_versions
from tessera.sources.tables import Sources

LARGEST = 10


def current_projects(s: Sources, keep: list[str] | None = None) -> DataFrame:
    """The latest row of every project, cleaned; projects without a country are left out."""
    return clean(s, latest_versions(s.projects), keep)


def commitment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects and commitments by region, sector and approval year, with all subtotals.

    ``all_*`` is true where a row covers every value of a column, which tells such rows from those
    of projects that lack it. The finest groups are added up first, so that the subtotals are
    made from few rows.
    """
    split = {"regionname": "all_regions", "sector1": "all_sectors", "year": "all_years"}
    amount = F.coalesce(parse_amount("totalamt"), F.lit(0)).cast("decimal(38,0)")
    current = current_projects(Sources(spark, source_dir), ["regionname"])
    finest = current.groupBy(*split).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).cast("decimal(38,0)").alias("amount"))
    cube = finest.cube(*split).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in split.items()],
        F.sum("n").alias("projects"),
        F.sum("amount").cast("decimal(38,0)").alias("commitment"),
    )
    # The total of no projects is no row.
    return cube.where("projects is not null").select(*split, *split.values(), "projects", "commitment")


def largest_projects_per_country(spark: SparkSession, source_dir: str, n: int = LARGEST) -> DataFrame:
    """The ``n`` largest current projects of every country; equal amounts share a rank and all stay.

    Spark keeps only the first ranks of each task before the shuffle, so a country with very many
    projects sends few.
    """
    current = current_projects(Sources(spark, source_dir), ["project_name"]).withColumn("amount", parse_amount("totalamt"))
    order = Window.partitionBy("countrycode").orderBy(F.desc("amount"))
    ranked = current.where("amount <> 0").withColumn("rank", F.rank().over(order)).where(F.col("rank") <= n)
    return ranked.select("countrycode", "rank", "id", "project_name", "amount")


def concurrent_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many other projects of its country run on the day that a project is approved."""
    current = current_projects(Sources(spark, source_dir), ["boardapprovaldate", "closingdate"])
    spans = current.select(
        "id", "countrycode", parse_timestamp("boardapprovaldate").alias("approval"), parse_timestamp("closingdate").alias("closing")
    ).where("approval is not null")
    return count_running(spans, "countrycode", "approval", "closing").drop("closing")
