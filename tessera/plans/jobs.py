"""Whole jobs with sinks: exports, the append and upsert loads, table replacement and
the split of the population table into stores. Each writes its output and returns
what was written, read back from storage."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.functions.dates import date_parts, parse_timestamp
from tessera.functions.text import parse_amount
from tessera.operators.ordering import row_index
from tessera.operators.reshape import WIDE_KEYS, split_years, stitch_shards, year_columns
from tessera.plans import features as feat, projects as proj
from tessera.plans.profiling import sparse_columns
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.files import read_csv, read_json_records, write_csv, write_json_records
from tessera.sources.tables import Sources
from tessera.sources.snapshots import newest_snapshot, read_snapshot, upsert, write_snapshot

FEATURE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("countryname_off", StringType()),
        StructField("sector1", StringType()),
        StructField("countrycode", StringType()),
        StructField("totalamt", StringType()),
        StructField("year", StringType()),
        StructField("year_close", StringType()),
        StructField("target", IntegerType()),
        StructField("countryname", StringType()),
        StructField("vvp", DoubleType()),
        StructField("population", DoubleType()),
    ]
)
# The typed upsert target: a surrogate id, one row per project id, and the load time
# of the row's source extraction (kept to decide which version is newer).
TARGET_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("project_id_alt", StringType()),
        StructField("countryname_off", StringType()),
        StructField("countryname", StringType()),
        StructField("countrycode", StringType()),
        StructField("sector1", StringType()),
        StructField("year", StringType()),
        StructField("year_close", StringType()),
        StructField("totalamt", StringType()),
        StructField("vvp", DoubleType()),
        StructField("population", DoubleType()),
        StructField("target", IntegerType()),
        StructField("_loaded_at", TimestampNTZType()),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields if not f.name.startswith("_")]
# What the target can be extended by.
EXTENSION = [StructField("rural_share", DoubleType()), StructField("power_access", DoubleType()), StructField("amount", LongType())]
# Extraction time that splits the incremental load into two runs.
INCREMENTAL_CUTOFF = dt.datetime(2019, 7, 1)
# Year ranges of the three population stores.
POPULATION_STORES = (("json_1960_1980", 1960, 1980), ("table_1981_2000", 1981, 2000), ("csv_2001_2017", 2001, 2017))


def _wide_schema(lo: int, hi: int) -> StructType:
    return StructType([StructField(k, StringType()) for k in WIDE_KEYS] + [StructField(f"y{y}", DoubleType()) for y in range(lo, hi + 1)])


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def read_all_sources(s: Sources) -> None:
    """Read the two indicators that a load delivers but the feature table does not hold.

    One pass over each table: a delivery whose rows carry no value at all is refused before
    anything is written.
    """
    for name in ("rural_share_wide", "power_access_wide"):
        wide = s.table(name)
        years = year_columns(wide)
        if not years:
            raise ValueError(f"{name} has no year columns")
        found = wide.agg(F.count(F.lit(1)).alias("rows"), F.count(F.coalesce(*years)).alias("filled")).first()
        if found["rows"] and not found["filled"]:
            raise ValueError(f"{name} has no values")


def append_features(s: Sources, target_dir: str) -> DataFrame:
    """Append the feature rows with a 0-based ``index`` to the table at ``target_dir``; returns them.

    A rerun appends the rows again (the target then holds them twice). The table is partitioned
    by ``load``, which tells the runs apart.
    """
    read_all_sources(s)
    rows = row_index(feat.features(s), [], index_col="index").select("index", *feat.FEATURE_COLUMNS)
    load = f"run-{uuid.uuid4().hex}"
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(target_dir)
    return s.spark.read.schema(rows.schema).parquet(f"{target_dir}/load={load}")


def feature_upsert_rows(s: Sources, projects: DataFrame | None = None, series: DataFrame | None = None) -> DataFrame:
    """Feature rows shaped as the upsert target, without ids, with the project's load time."""
    p = s.projects if projects is None else projects
    cleaned = proj.clean(s, p, keep=[proj.LOAD_TIME])
    f = feat.attach_panel(s, cleaned, series)
    return f.select(
        F.col("id").alias("project_id_alt"),
        *[c for c in TARGET_COLUMNS if c not in ("id", "project_id_alt")],
        F.col(proj.LOAD_TIME).alias("_loaded_at"),
    )


def upsert_features(
    s: Sources,
    target_dir: str,
    projects: DataFrame | None = None,
    series: DataFrame | None = None,
    label: str = "run",
) -> None:
    """Create the typed target if absent, then insert or update one row per project id."""
    upsert(feature_upsert_rows(s, projects, series), target_dir, "project_id_alt", "_loaded_at", TARGET_SCHEMA, label=label)


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The upsert target: the newest row of every project id."""
    return read_snapshot(spark, target_dir, TARGET_SCHEMA).select(*TARGET_COLUMNS)


def feature_etl_append(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Standalone job: read all sources, append features with an index to the table at
    ``target_dir`` (default: a new table); returns the appended rows."""
    return append_features(Sources(spark, source_dir), target_dir or run_dir(spark, "feature_etl_append"))


def feature_etl_upsert(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Scheduled job: insert or update every project in the table at ``target_dir`` (default:
    a new table); returns the table after the run. Project ids keep their surrogate ids."""
    s = Sources(spark, source_dir)
    target_dir = target_dir or run_dir(spark, "feature_etl_upsert")
    read_all_sources(s)
    upsert_features(s, target_dir)
    return read_target(spark, target_dir)


def incremental_feature_upsert(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upsert the extractions before the cutoff, then those from it on, into one target."""
    s = Sources(spark, source_dir)
    target_dir = target_dir or run_dir(spark, "incremental_feature_upsert")
    cut = F.lit(INCREMENTAL_CUTOFF).cast("timestamp_ntz")
    # Both runs use the same indicators: they are built once and checkpointed.
    ensure_checkpoint_dir(spark)
    series = feat.panel_series(s).checkpoint(eager=True)
    upsert_features(s, target_dir, s.projects.where(F.col(proj.LOAD_TIME) < cut), series)
    upsert_features(s, target_dir, s.projects.where(F.col(proj.LOAD_TIME) >= cut), series)
    return read_target(spark, target_dir)


def extended_target_rows(s: Sources) -> DataFrame:
    """Rows of the extended target: one per project, from its latest extraction and the first matching country by name."""
    series = feat.panel_series(s, {"rural_share": s.rural_share_wide, "power_access": s.power_access_wide})
    joined = feat.attach_panel(s, proj.clean(s, s.projects, keep=[proj.LOAD_TIME]), series)
    first = Window.partitionBy("id").orderBy(F.desc(proj.LOAD_TIME), F.col("countryname").asc_nulls_last())
    latest = joined.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    return latest.withColumn("amount", parse_amount("totalamt")).withColumnsRenamed({"id": "project_id_alt", proj.LOAD_TIME: "_loaded_at"})


def extend_feature_target(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Extend the feature target by rural share, power access and a numeric amount; returns it.

    Its projects keep their surrogate ids and get the new columns too, whether or not a later
    extraction mentions them. Without a target yet, one is first made from the extractions
    before the cutoff. The wider table becomes visible in one step.
    """
    s = Sources(spark, source_dir)
    target_dir = target_dir or run_dir(spark, "extended_features")
    if newest_snapshot(spark, target_dir) is None:
        upsert_features(s, target_dir, s.projects.where(F.col(proj.LOAD_TIME) < F.lit(INCREMENTAL_CUTOFF).cast("timestamp_ntz")))
    wider = StructType([*TARGET_SCHEMA.fields, *EXTENSION])
    upsert(extended_target_rows(s), target_dir, "project_id_alt", "_loaded_at", wider, refresh=True)
    return read_snapshot(spark, target_dir, wider).select(*TARGET_COLUMNS, *[f.name for f in EXTENSION])


def replace_panel_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a table with the country-year panel in one step; returns its contents."""
    target_dir = run_dir(spark, "panel_table")
    write_snapshot(feat.panel(Sources(spark, source_dir)), target_dir)
    return read_snapshot(spark, target_dir)


# ---------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------


def export_features_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the feature table as JSON records with nulls written out; read them back."""
    path = write_json_records(feat.features(Sources(spark, source_dir)), f"{run_dir(spark, 'features_json')}/features")
    return read_json_records(spark, path, FEATURE_SCHEMA)


AMOUNTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("countryname_x", StringType()),
        StructField("countrycode", StringType()),
        StructField("totalamt", LongType()),
        StructField("year", StringType()),
        StructField("countryname_y", StringType()),
        StructField("gdp", DoubleType()),
        StructField("population", DoubleType()),
    ]
)


def project_amounts_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects with numeric amounts and codes joined to the panel, saved as CSV."""
    path = write_csv(feat.project_amounts(Sources(spark, source_dir)), f"{run_dir(spark, 'project_amounts')}/csv")
    out = read_csv(spark, path, AMOUNTS_SCHEMA)
    # CSV cannot tell an empty text from a missing one; the code is never missing.
    return out.withColumn("countrycode", F.coalesce(F.col("countrycode"), F.lit(""))).withColumn(
        "year", F.coalesce(F.col("year"), F.lit(""))
    )


DATES_SCHEMA = "id string, countryname string, countrycode string, boardapprovaldate timestamp, closingdate timestamp, approvalyear int, approvalday int, approvalweekday int, closingyear int, closingday int, closingweekday int"


def projects_dates(s: Sources) -> DataFrame:
    """Every project with its code and parsed dates with their year, day and weekday."""
    named = proj.with_primary_name(s.projects.select("id", "countryname", "boardapprovaldate", "closingdate"))
    resolved = proj.resolve_projects(s, named)
    return resolved.select(
        "id",
        F.col("name").alias("countryname"),
        "countrycode",
        parse_timestamp("boardapprovaldate").alias("boardapprovaldate"),
        parse_timestamp("closingdate").alias("closingdate"),
        *date_parts("boardapprovaldate", "approval"),
        *date_parts("closingdate", "closing"),
    )


def projects_dates_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploration export: codes and parsed dates of every project, saved as CSV."""
    path = write_csv(projects_dates(Sources(spark, source_dir)), f"{run_dir(spark, 'projects_dates')}/csv")
    out = read_csv(spark, path, DATES_SCHEMA)
    return out.withColumn("countrycode", F.coalesce(F.col("countrycode"), F.lit("")))


def projects_prune_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects as text, columns more than 20% null dropped, saved as CSV; read back."""
    p = Sources(spark, source_dir).projects
    text = p.select(*[F.col(c) if c == proj.LOAD_TIME else F.col(c).cast("string").alias(c) for c in p.columns])
    drop = set(sparse_columns(text))
    pruned = text.select(*[c for c in text.columns if c not in drop])
    path = write_csv(pruned, f"{run_dir(spark, 'projects_pruned')}/csv")
    schema = StructType([StructField(c, TimestampNTZType() if c == proj.LOAD_TIME else StringType()) for c in pruned.columns])
    return read_csv(spark, path, schema)


def write_population_stores(wide: DataFrame, root: str) -> tuple[str, str, str]:
    """Write a wide population table as a JSON store, a replaced table and a CSV store; returns their paths."""
    first, second, third = split_years(wide, [(lo, hi) for _, lo, hi in POPULATION_STORES])
    table_root = f"{root}/table_1981_2000"
    write_snapshot(second, table_root)
    return write_json_records(first, f"{root}/json_1960_1980"), table_root, write_csv(third, f"{root}/csv_2001_2017")


def split_population_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut the stitched population table into a JSON store, a replaced table and a CSV
    store; returns each store's row and column counts, read back from storage."""
    wide = stitch_shards(*Sources(spark, source_dir).population_shards())
    json_path, table_root, csv_path = write_population_stores(wide, run_dir(spark, "population_stores"))
    stores = [
        ("json_1960_1980", read_json_records(spark, json_path, _wide_schema(1960, 1980))),
        ("table_1981_2000", read_snapshot(spark, table_root)),
        ("csv_2001_2017", read_csv(spark, csv_path, _wide_schema(2001, 2017))),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("store"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in stores
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_population_stores(spark: SparkSession, json_path: str, table_root: str, csv_path: str) -> DataFrame:
    """Stitch the three population stores back into one wide table.

    Every store repeats the copies that the table had; they are collapsed in the later ones,
    so that each row of the first finds its own years once.
    """
    return stitch_shards(
        read_json_records(spark, json_path, _wide_schema(1960, 1980)),
        read_snapshot(spark, table_root).distinct(),
        read_csv(spark, csv_path, _wide_schema(2001, 2017)).distinct(),
    )


def quarantine_split(projects: DataFrame, typed_dir: str, quarantine_dir: str) -> None:
    """Append good rows to the typed table and rows with a reason to the quarantine.

    Each write scans the few columns it needs again; that is cheaper than storing the
    validated table in between.
    """
    v = proj.validated(projects)
    v.where(F.col("reason").isNull()).write.mode("append").parquet(typed_dir)
    v.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_dir)


def projects_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate projects into a typed and a quarantine table; returns both together."""
    root = run_dir(spark, "projects_quarantine")
    quarantine_split(Sources(spark, source_dir).projects, f"{root}/typed", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/typed").unionByName(spark.read.parquet(f"{root}/quarantine"))


def ingest_population_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Read the 1960-1980 population shard from JSON records with an explicit schema.

    A record whose year field is not a number fails the read; NaN becomes null.
    """
    df = read_json_records(spark, json_path, _wide_schema(1960, 1980))
    years = year_columns(df)
    return df.selectExpr(*WIDE_KEYS, *[f"nanvl(`{c}`, cast(null as double)) AS `{c}`" for c in years])
