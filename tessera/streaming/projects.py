"""Incremental jobs over a stream of project extractions.

The stream is a folder that receives parquet files of projects rows, in any order:
a file may hold rows older than rows already seen. Every job records its progress in
a checkpoint folder, so a restart resumes where it stopped. Sinks are either Spark's
file sink (exactly once through its own log) or snapshots written from ``foreachBatch``, which
name their batch, so that one that was already written is skipped when it is delivered again.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.functions.text import first_token, parse_amount
from tessera.operators.lookup import lookup_join, registry_code
from tessera.plans import features as feat, jobs, projects as proj
from tessera.sources.snapshots import deal_by_key, is_written, latest_per_key, newest_snapshot, read_snapshot, write_once, write_snapshot
from tessera.sources.tables import PROJECTS_SCHEMA, Sources


def project_stream(spark: SparkSession, stream_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Projects rows as they arrive in ``stream_dir`` (parquet files)."""
    reader = spark.readStream.schema(PROJECTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_dir)


def start_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Add the rows to a folder of parquet files, each once."""
    writer = stream.writeStream.queryName(name).format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_batches(
    stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, str], None], trigger: dict | None, name: str, mode: str = "append"
) -> StreamingQuery:
    """Call ``write`` with every batch and its label, which stays the same if the batch is handed over again."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{crc32(checkpoint.encode()):08x}.{batch_id}")

    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------------------
# Latest version of every project
# ---------------------------------------------------------------------------


def read_latest_projects(spark: SparkSession, target_root: str) -> DataFrame:
    """The newest row of every project in a target kept by ``start_latest_projects``."""
    rows = spark.read.schema(PROJECTS_SCHEMA).parquet(target_root)
    return latest_per_key(deal_by_key(rows, "id", rows.count()), "id", proj.LOAD_TIME)


def start_latest_projects(
    spark: SparkSession,
    stream_dir: str,
    target_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``target_root`` able to give the newest row of every project id.

    Each batch appends its rows; readers take the newest row per id over everything appended, so
    late old rows and redelivered rows change nothing.
    """
    return start_append(project_stream(spark, stream_dir, files_per_batch), target_root, checkpoint, trigger, "latest_projects")


# ---------------------------------------------------------------------------
# Unresolved country names with running counts
# ---------------------------------------------------------------------------


def start_unresolved_names(
    spark: SparkSession,
    stream_dir: str,
    source_dir: str,
    target_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running row counts of the project country names the registry cannot resolve.

    The counts are a streaming aggregation whose state lives in the checkpoint; after each batch
    all of them, one row per name, meet the registry and replace the stored ones.
    """
    s = Sources(spark, source_dir)
    names = project_stream(spark, stream_dir, files_per_batch).select(first_token("countryname").alias("name"))
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, label: str) -> None:
        coded = registry_code(batch, "name", s.registry, s.rows("country_registry"))
        write_once(coded.where(F.col("registry_code").isNull()).select("name", F.col("rows").cast("bigint")), target_root, label)

    return start_batches(counts, checkpoint, write, trigger, "unresolved_names", "complete")


# ---------------------------------------------------------------------------
# Commitment totals over the current version of each project
# ---------------------------------------------------------------------------

CURRENT_AMOUNTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("countrycode", StringType()),
        StructField("amount", DecimalType(38, 0)),
    ]
)
TOTALS_SCHEMA = StructType(
    [StructField("countrycode", StringType()), StructField("projects", LongType()), StructField("commitment", DecimalType(38, 0))]
)


def current_amounts(s: Sources, batch: DataFrame) -> DataFrame:
    """Per row: id, load time, resolved code ('' when unresolved or a country group)
    and the parsed amount."""
    named = proj.with_primary_name(batch.select("id", "countryname", "totalamt", proj.LOAD_TIME))
    resolved = proj.resolve_projects(s, named)
    groups = s.non_countries.select(F.col("name").alias("_group"), F.lit(True).alias("_is_group"))
    flagged = lookup_join(resolved, groups, F.col("name") == F.col("_group"), s.rows("non_countries"))
    code = F.when(F.col("_is_group").isNull(), F.col("countrycode")).otherwise(F.lit(""))
    return flagged.select("id", proj.LOAD_TIME, code.alias("countrycode"), parse_amount("totalamt").cast("decimal(38,0)").alias("amount"))


def totals_of(current: DataFrame) -> DataFrame:
    """Distinct projects and exact commitment per code, '' excluded."""
    kept = current.where(F.col("countrycode") != "")
    return kept.groupBy("countrycode").agg(
        F.count_distinct("id").cast("bigint").alias("projects"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("commitment"),
    )


def read_commitment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per code over the newest version of every project kept under ``root``."""
    amounts = spark.read.schema(CURRENT_AMOUNTS_SCHEMA).parquet(f"{root}/current")
    return totals_of(latest_per_key(amounts, "id", proj.LOAD_TIME))


def start_commitment_totals(
    spark: SparkSession,
    stream_dir: str,
    source_dir: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``<root>/current`` (code and amount of every project version) up to date;
    ``read_commitment_totals`` gives the totals per code over the newest of each project.

    A newer version replaces the older one's amount; an older late row changes
    nothing. Each batch only appends its own rows.
    """
    amounts = current_amounts(Sources(spark, source_dir), project_stream(spark, stream_dir, files_per_batch))
    return start_append(amounts, f"{root}/current", checkpoint, trigger, "commitment_totals")


# ---------------------------------------------------------------------------
# Quarantine of rows that do not parse
# ---------------------------------------------------------------------------


def start_projects_quarantine(
    spark: SparkSession, stream_dir: str, root: str, checkpoint_root: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Append good rows, typed, to ``<root>/typed`` and rows with a reason to
    ``<root>/quarantine``. Two file-sink queries, each exactly once by its own log."""
    v = proj.validated(project_stream(spark, stream_dir, files_per_batch))
    out = []
    for name, cond in (("typed", F.col("reason").isNull()), ("quarantine", F.col("reason").isNotNull())):
        out.append(start_append(v.where(cond), f"{root}/{name}", f"{checkpoint_root}/{name}", trigger, f"projects_{name}"))
    return out


# ---------------------------------------------------------------------------
# Feature target upserted batch by batch
# ---------------------------------------------------------------------------


def read_feature_target(spark: SparkSession, target_root: str) -> DataFrame:
    """The feature target kept by ``start_feature_upsert``: newest row per project id."""
    return jobs.read_target(spark, target_root)


def start_feature_upsert(
    spark: SparkSession,
    stream_dir: str,
    source_dir: str,
    target_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert the feature rows of every batch into the typed target.

    An older row arriving later never replaces a newer one, and project ids keep their surrogate
    ids. The indicators do not change while the stream runs, so they are written once, one row per
    country, next to the target, and each batch joins that stored copy.
    """
    s = Sources(spark, source_dir)
    series_root = f"{target_root.rstrip('/')}_series"
    if newest_snapshot(spark, series_root) is None:
        write_snapshot(feat.panel_series(s), series_root)
    series = read_snapshot(spark, series_root)

    def write(batch: DataFrame, label: str) -> None:
        if not is_written(batch.sparkSession, target_root, label):
            jobs.upsert_features(s, target_root, batch, series, label)

    return start_batches(project_stream(spark, stream_dir, files_per_batch), checkpoint, write, trigger, "feature_upsert")
