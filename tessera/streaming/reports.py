"""Reports that are kept current while project extractions arrive: months as they close, and status changes.

Both take late rows in any order. What was published before them stays on record, and the readers
give what is true with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import parse_amount
from tessera.operators.lookup import broadcast_small
from tessera.plans.projects import LOAD_TIME
from tessera.sources.snapshots import read_all_runs, read_snapshot, write_once
from tessera.streaming.projects import project_stream, start_batches

MONTH_ROWS = f"month string, id string, {LOAD_TIME} timestamp_ntz, amount decimal(38,0)"
MONTH_TOTALS = "month string, versions bigint, projects bigint, commitment decimal(38,0)"


def month_totals(rows: DataFrame) -> DataFrame:
    """Versions, projects and exact commitments per month; of each project its latest row in the month counts."""
    projects = rows.groupBy("month", "id").agg(
        F.count_distinct(LOAD_TIME).alias("versions"), F.max_by(F.coalesce("amount", F.lit(0).cast("decimal(38,0)")), LOAD_TIME).alias("amount")
    )
    return projects.groupBy("month").agg(
        F.sum("versions").alias("versions"), F.count(F.lit(1)).alias("projects"), F.sum("amount").cast("decimal(38,0)").alias("commitment")
    )


def start_monthly_commitments(
    spark: SparkSession, stream_dir: str, root: str, checkpoint: str, wait: str = "7 days", files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Publish each month of extraction once, when rows have come from ``wait`` after its end.

    ``<root>/published`` gets the month's totals, ``<root>/late`` the rows that come after them, and
    ``<root>/rows`` all others. A batch that is handed over again after a stop writes what is missing
    and nothing twice.
    """
    amount = parse_amount("totalamt").cast("decimal(38,0)").alias("amount")
    stream = project_stream(spark, stream_dir, files_per_batch).select(F.substring(F.col(LOAD_TIME).cast("string"), 1, 7).alias("month"), "id", LOAD_TIME, amount)

    def write(batch: DataFrame, label: str) -> None:
        session = batch.sparkSession
        # One name for each published month.
        before = [r["month"] for r in read_all_runs(session, f"{root}/published", MONTH_TOTALS, besides=label).select("month").collect()]
        is_late = F.col("month").isin(before) if before else F.lit(False)
        write_once(batch.where(is_late), f"{root}/late", label)
        write_once(batch.where(~is_late), f"{root}/rows", label)
        rows = read_all_runs(session, f"{root}/rows", MONTH_ROWS)
        newest = rows.agg(F.max(LOAD_TIME)).first()[0]
        closes = F.expr(f"cast(add_months(to_date(concat(month, '-01')), 1) as timestamp_ntz) + interval {wait}")
        due = rows.where(~F.col("month").isin(before) if before else F.lit(True)).where(closes <= F.lit(newest).cast("timestamp_ntz"))
        write_once(month_totals(due), f"{root}/published", label)

    return start_batches(stream, checkpoint, write, trigger, "monthly_commitments")


def read_monthly_commitments(spark: SparkSession, root: str) -> DataFrame:
    """The totals of every month with all rows so far; only months that are open or got late rows are added up again."""
    rows, late = (read_all_runs(spark, f"{root}/{name}", MONTH_ROWS) for name in ("rows", "late"))
    settled = read_all_runs(spark, f"{root}/published", MONTH_TOTALS).join(late.select("month").distinct(), "month", "left_anti")
    return settled.unionByName(month_totals(rows.unionByName(late).join(settled.select("month"), "month", "left_anti")))


STATUS_ROWS = f"id string, {LOAD_TIME} timestamp_ntz, status string"
CHANGES = "id string, changed_at timestamp_ntz, from_status string, to_status string, revision long, holds boolean"


def changes_brought(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The status changes that ``arrived`` rows add to those among ``known`` ones, alter or undo.

    Only the known rows of the arrived projects are looked at. ``revision`` is the number of a
    project's rows so far, so it rises with every batch that has rows of it.
    """
    ids = broadcast_small(arrived.select(F.col("id").alias("_id")).distinct(), row_bound=arrived.count())
    earlier = known.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    both = earlier.withColumn("is_known", F.lit(True)).unionByName(arrived.withColumn("is_known", F.lit(False)))
    state = F.struct("status")
    moments = both.repartition("id").groupBy("id", LOAD_TIME).agg(
        F.min(F.when(F.col("is_known"), state)).alias("known"), F.min(state).alias("now"), F.count(F.lit(1)).alias("rows")
    )
    in_order = Window.partitionBy("id").orderBy(LOAD_TIME)
    seen = moments.select(
        "*",
        F.last("known", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("known_before"),
        F.lag("now").over(in_order).alias("now_before"),
        F.sum("rows").over(Window.partitionBy("id")).alias("revision"),
    )
    change = lambda old, new: F.when(F.col(old) != F.col(new), F.struct(F.col(f"{old}.status").alias("from_status"), F.col(f"{new}.status").alias("to_status")))
    compared = seen.select("id", F.col(LOAD_TIME).alias("changed_at"), change("known_before", "known").alias("was"), change("now_before", "now").alias("is"), "revision")
    told = compared.where(~F.col("was").eqNullSafe(F.col("is"))).withColumn("told", F.coalesce("is", "was"))
    return told.select("id", "changed_at", "told.from_status", "told.to_status", "revision", F.col("is").isNotNull().alias("holds"))


def start_project_changes(
    spark: SparkSession, stream_dir: str, target_root: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Add every change of a project's status to ``<target_root>/changes`` in the batch that brings it.

    A late row may add changes, alter one or undo it: then a row with a higher ``revision`` follows, and
    ``holds`` is false if the change has turned out to be none. ``<target_root>/rows`` keeps the times and
    statuses so far. A batch that is handed over again after a stop writes what is missing and nothing twice.
    """
    stream = project_stream(spark, stream_dir, files_per_batch).select("id", LOAD_TIME, "status")

    def write(batch: DataFrame, label: str) -> None:
        session = batch.sparkSession
        write_once(batch, f"{target_root}/rows", label)
        known = read_all_runs(session, f"{target_root}/rows", STATUS_ROWS, besides=label)
        write_once(changes_brought(known, read_snapshot(session, f"{target_root}/rows")), f"{target_root}/changes", label)

    return start_batches(stream, checkpoint, write, trigger, "project_changes")


def read_project_changes(spark: SparkSession, target_root: str) -> DataFrame:
    """The changes that hold after all rows so far."""
    reported = read_all_runs(spark, f"{target_root}/changes", CHANGES)
    last = reported.groupBy("id", "changed_at").agg(F.max_by(F.struct("from_status", "to_status", "holds"), "revision").alias("last"))
    return last.where("last.holds").select("id", "changed_at", "last.from_status", "last.to_status")
