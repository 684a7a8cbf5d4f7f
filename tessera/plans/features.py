"""The feature table: cleaned projects joined to their country's indicators by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import year_text
from tessera.functions.text import clean_sector, parse_amount
from tessera.operators.lookup import broadcast_small, lookup_join
from tessera.operators.ordering import row_index
from tessera.operators.reshape import one_hot
from tessera.plans import indicators, projects as proj
from tessera.sources.tables import Sources

# Columns of the feature table, in order.
FEATURE_COLUMNS = [
    "id",
    "countryname_off",
    "sector1",
    "countrycode",
    "totalamt",
    "year",
    "year_close",
    "target",
    "countryname",
    "vvp",
    "population",
]
# Years in every indicator panel row (58 of them, 1960-2017).
PANEL_YEARS = 58


def panel(s: Sources) -> DataFrame:
    """The country-year GDP and population panel of a source folder."""
    return indicators.panel_from_wide(
        s.gdp_wide, s.population_wide(), s.non_countries, s.rows("non_countries"), gdp_rows=s.rows("gdp_wide")
    )


def panel_rows_bound(s: Sources) -> int:
    """Upper bound on the panel's rows: every GDP pair times the panel years."""
    return s.rows("gdp_wide") * PANEL_YEARS


def panel_series(s: Sources, extra: dict | None = None) -> DataFrame:
    """The panel of a source folder with one row per country, its years as arrays."""
    return indicators.panel_series(
        s.gdp_wide, s.population_wide(), s.non_countries, s.rows("non_countries"), extra=extra, gdp_rows=s.rows("gdp_wide")
    )


def join_series(s: Sources, projects: DataFrame, series: DataFrame) -> DataFrame:
    """Left join ``projects`` (countrycode, year) to the indicators of their country and year.

    The lookup side has one row per country, so it stays 58 times smaller than the
    country-year panel; each project picks its approval year's element. A year outside the
    panel finds no country row, just as it would find none in the long panel. The joined
    columns are ``panel_name`` and one per indicator.
    """
    values = [c for c in series.columns if c not in ("countryname", "countrycode", "years")]
    keyed = series.withColumnsRenamed({"countrycode": "_code", "countryname": "panel_name"})
    on = (F.col("countrycode") == F.col("_code")) & F.array_contains("years", F.col("year"))
    row_bytes = indicators.SERIES_ROW_BYTES * (len(values) + 1)
    joined = lookup_join(projects, keyed, on, s.rows("gdp_wide"), row_bytes)
    at = F.array_position("years", F.col("year")).cast("int") - 1
    return joined.select(*projects.columns, "panel_name", *[F.get(v, at).alias(v) for v in values])


def attach_panel(s: Sources, cleaned: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Cleaned projects with their country's indicators in the approval year."""
    base = cleaned.withColumnRenamed("countryname", "countryname_off")
    joined = join_series(s, base, panel_series(s) if series is None else series)
    return joined.withColumnRenamed("panel_name", "countryname")


def features(s: Sources, projects: DataFrame | None = None) -> DataFrame:
    """The feature table for ``projects`` (default: every projects row)."""
    cleaned = proj.clean(s, s.projects if projects is None else projects)
    return attach_panel(s, cleaned).select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def project_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned project with its country's GDP and population in its approval year."""
    return features(Sources(spark, source_dir))


def feature_row_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table numbered densely from 0 in a stated, total order."""
    f = features(Sources(spark, source_dir))
    order = ["id", "year", "year_close", "sector1", "totalamt", "countrycode", "countryname_off", "countryname", "vvp", "population", "target"]
    # Identical rows are interchangeable, so ties may be split across buckets.
    return row_index(f, order, index_col="index", split_ties=True).select("index", *FEATURE_COLUMNS)


def label_balance_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed and open feature rows per cleaned sector."""
    f = features(Sources(spark, source_dir))
    g = f.groupBy("sector1").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == 1).alias("closed"),
        F.count_if(F.col("target") == 0).alias("open"),
    )
    return g.select(
        "sector1",
        F.col("rows").cast("bigint"),
        F.col("closed").cast("bigint"),
        F.col("open").cast("bigint"),
        (F.col("closed") / F.col("rows")).alias("closed_share"),
    )


def feature_matrix_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learner-ready matrix: id, numeric amount, year, GDP, population and label, plus
    one 0/1 column per cleaned sector (a null or empty sector gives all zeros)."""
    f = features(Sources(spark, source_dir))
    base = f.select(
        "id",
        parse_amount("totalamt").alias("amount"),
        F.col("year").try_cast("int").alias("year"),
        "vvp",
        "population",
        "target",
        F.nullif(F.col("sector1"), F.lit("")).alias("sector"),
    )
    return one_hot(base, "sector", keep=["id", "amount", "year", "vvp", "population", "target"])


def sector_dummy_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploration step: numeric amount, approval year and one 0/1 column per cleaned sector
    for every projects row (a missing sector gives all zeros)."""
    p = Sources(spark, source_dir).projects
    base = p.select(
        "id",
        proj.LOAD_TIME,
        parse_amount("totalamt").alias("totalamt"),
        F.nullif(year_text("boardapprovaldate"), F.lit("")).cast("int").alias("year"),
        F.nullif(clean_sector("sector1"), F.lit("")).alias("sector"),
    )
    return one_hot(base, "sector", keep=["id", proj.LOAD_TIME, "totalamt", "year"])


def commitment_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commitments of current projects per country and approval year beside GDP."""
    s = Sources(spark, source_dir)
    current = proj.latest_versions(s.projects)
    cleaned = proj.clean(s, current).where(F.col("year") != "")
    amt = parse_amount("totalamt").cast("decimal(38,0)")
    per = cleaned.groupBy("countrycode", "year").agg(
        F.count_distinct("id").cast("bigint").alias("projects"),
        F.coalesce(F.sum(amt), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("commitment"),
    )
    gdp = panel(s).groupBy("countrycode", "year").agg(F.min_by("vvp", "countryname").alias("vvp"))
    gdp = broadcast_small(gdp, row_bound=panel_rows_bound(s), row_bytes=48)
    out = per.join(gdp, ["countrycode", "year"], "left")
    return out.select(
        "countrycode",
        "year",
        "projects",
        "commitment",
        "vvp",
        F.when(F.col("vvp") != 0, F.col("commitment").cast("double") / F.col("vvp")).alias("share"),
    )


def extended_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table with rural share, power access and a numeric amount.

    The two extra indicators are filled like GDP and left-joined to the panel per pair.
    """
    s = Sources(spark, source_dir)
    series = panel_series(s, {"rural_share": s.rural_share_wide, "power_access": s.power_access_wide})
    joined = attach_panel(s, proj.clean(s, s.projects), series)
    return joined.select(*FEATURE_COLUMNS, "rural_share", "power_access", parse_amount("totalamt").alias("amount"))


def cross_names(s: Sources) -> DataFrame:
    """Primary names of all projects with their resolved code (nothing dropped)."""
    named = proj.with_primary_name(s.projects.select("id", "countryname", "boardapprovaldate", "totalamt"))
    return proj.resolve_projects(s, named)


def project_amounts(s: Sources) -> DataFrame:
    """Every project row with numeric amount and code, left-joined to the panel.

    Unresolved codes stay '' and country groups stay; the panel's name and GDP come
    through as countryname_y and gdp.
    """
    resolved = cross_names(s).select(
        "id",
        F.col("name").alias("countryname_x"),
        "countrycode",
        parse_amount("totalamt").alias("totalamt"),
        year_text("boardapprovaldate").alias("year"),
    )
    joined = join_series(s, resolved, panel_series(s))
    return joined.select(
        "id",
        "countryname_x",
        "countrycode",
        "totalamt",
        "year",
        F.col("panel_name").alias("countryname_y"),
        F.col("vvp").alias("gdp"),
        "population",
    )
