"""Project records: country resolution, cleaning, labels, amounts and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import ISO_DATETIME_PATTERN, is_datetime, parse_timestamp, year_text
from tessera.functions.text import GROUPED_AMOUNT_PATTERN, amount_is_valid, clean_sector, first_token, parse_amount
from tessera.operators.lookup import broadcast_small, exclude_names, registry_code, resolve_codes
from tessera.sources.snapshots import deal_by_key
from tessera.sources.tables import Sources

# Amount columns of the projects extract, all comma-grouped whole numbers as text.
AMOUNT_COLUMNS = ("totalamt", "lendprojectcost", "grantamt", "ibrdcommamt", "idacommamt")
# Projects are delivered by extraction; this column orders versions of a project.
LOAD_TIME = "loaded_at"

# Size of the distinct-count sketches: an error of about 1% at most.
SKETCH_BITS = 14


def with_primary_name(projects: DataFrame, out: str = "name") -> DataFrame:
    """Add the project's own country: the text before the first ';'."""
    return projects.withColumn(out, first_token("countryname"))


def resolve_projects(s: Sources, projects: DataFrame, name_col: str = "name", source_col: str | None = None) -> DataFrame:
    """Add ``countrycode`` to projects: override, else registry ignoring case, else ''."""
    return resolve_codes(
        projects,
        name_col,
        s.checked_registry(),
        s.overrides,
        registry_rows=s.rows("country_registry"),
        overrides_rows=s.rows("country_overrides"),
        source_col=source_col,
    )


def latest_versions(projects: DataFrame, key: str = "id", order: str = LOAD_TIME) -> DataFrame:
    """The row of each key from its latest extraction; repeated deliveries collapse.

    Versions of one project are few, so the window partitions stay small even when
    a country dominates the table.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return projects.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean(s: Sources, projects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned projects: primary country and its code, years, label and sector.

    Rows without a code and rows naming a country group are dropped; repeated rows
    stay. Missing years and a missing amount are ``''``; a missing sector is ``''``
    and the bare sector marker becomes null. ``keep`` names extra columns to pass on.
    """
    keep = keep or []
    named = with_primary_name(projects.select("id", "countryname", "boardapprovaldate", "closingdate", "sector1", "totalamt", *keep))
    resolved = resolve_projects(s, named)
    kept = exclude_names(resolved.where(F.col("countrycode") != ""), "name", s.non_countries, s.rows("non_countries"))
    year_close = year_text("closingdate")
    return kept.select(
        "id",
        F.col("name").alias("countryname"),
        clean_sector("sector1", blank_missing=True).alias("sector1"),
        "countrycode",
        F.coalesce(F.col("totalamt"), F.lit("")).alias("totalamt"),
        year_text("boardapprovaldate").alias("year"),
        year_close.alias("year_close"),
        (year_close != "").cast("int").alias("target"),
        *keep,
    )


def first_bad_field(date_pattern: str = ISO_DATETIME_PATTERN, amount_pattern: str = GROUPED_AMOUNT_PATTERN) -> Column:
    """Name of the first date or amount of a raw project row that does not parse, else null.

    Missing and empty texts are fine.
    """
    checks = {
        "boardapprovaldate": is_datetime("boardapprovaldate", date_pattern),
        "closingdate": is_datetime("closingdate", date_pattern),
        "totalamt": amount_is_valid("totalamt", amount_pattern),
    }
    return F.coalesce(*[F.when((F.col(c) != "") & ~ok, F.lit(c)) for c, ok in checks.items()])


def validated(projects: DataFrame) -> DataFrame:
    """Typed projects with a ``reason`` naming the first field that does not parse.

    A bad date or amount makes the typed value null.
    """
    return projects.select(
        "id",
        LOAD_TIME,
        F.when(is_datetime("boardapprovaldate"), parse_timestamp("boardapprovaldate", strict=False)).alias("approval"),
        F.when(is_datetime("closingdate"), parse_timestamp("closingdate", strict=False)).alias("closing"),
        F.when(amount_is_valid("totalamt"), parse_amount("totalamt", strict=False)).alias("amount"),
        first_bad_field().alias("reason"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def clean_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned projects (see ``clean``)."""
    s = Sources(spark, source_dir)
    return clean(s, s.projects)


def primary_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project's own country, the first entry of its country list."""
    p = Sources(spark, source_dir).projects
    return p.select("id", LOAD_TIME, "countryname", first_token("countryname").alias("primary"))


def clean_sector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector values without codes and historic tag, beside the raw value."""
    p = Sources(spark, source_dir).projects
    return p.select("id", LOAD_TIME, "sector1", clean_sector("sector1").alias("sector_clean"))


def closure_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval and closing years as text and the closed label of every project row."""
    p = Sources(spark, source_dir).projects
    yc = year_text("closingdate")
    return p.select(
        "id", LOAD_TIME, year_text("boardapprovaldate").alias("year"), yc.alias("year_close"), (yc != "").cast("int").alias("target")
    )


def parse_commitments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five amount columns parsed from comma-grouped text to whole numbers."""
    p = Sources(spark, source_dir).projects
    return p.select("id", LOAD_TIME, *[parse_amount(c).alias(c) for c in AMOUNT_COLUMNS])


def projects_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every project: its row from the latest extraction."""
    s = Sources(spark, source_dir)
    return latest_versions(deal_by_key(s.projects, "id", s.rows("projects")))


def resolve_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct project country name with its code and where the code came from.

    Names are made distinct first (partial aggregation on every partition), so the
    lookups only see one row per name however skewed the projects are.
    """
    s = Sources(spark, source_dir)
    names = s.projects.select(first_token("countryname").alias("name")).distinct()
    return resolve_codes(
        names, "name", s.checked_registry(), s.overrides, s.rows("country_registry"), s.rows("country_overrides"), code_col="code", source_col="source"
    )


def name_counts(s: Sources) -> DataFrame:
    """Rows per primary country name, counted before any join."""
    return s.projects.select(first_token("countryname").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))


def unresolved_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project country names the registry cannot resolve (overrides not consulted)."""
    s = Sources(spark, source_dir)
    coded = registry_code(name_counts(s), "name", s.registry, s.rows("country_registry"))
    return coded.where(F.col("registry_code").isNull()).select("name", F.col("rows").cast("bigint"))


def recoverable_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved names that do occur as a country name in the GDP table, with its codes."""
    s = Sources(spark, source_dir)
    unresolved = unresolved_country_names(spark, source_dir).select("name")
    gdp_names = s.gdp_wide.select(F.col("country_name").alias("name"), F.col("country_code").alias("countrycode")).distinct()
    return gdp_names.join(unresolved, "name", "left_semi").select("name", "countrycode")


def override_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each override resolves, and whether it contradicts the registry."""
    s = Sources(spark, source_dir)
    # Only rows naming an override are counted: a semi join with the (small) overrides
    # before the aggregate keeps the shuffle to those names.
    names = broadcast_small(s.overrides.select("name"), row_bound=s.rows("country_overrides"))
    named = s.projects.select(first_token("countryname").alias("name")).join(names, "name", "left_semi")
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    ovr = s.overrides.join(counts, "name", "left")
    coded = registry_code(ovr, "name", s.checked_registry(), s.rows("country_registry"))
    return coded.select(
        "name",
        "code",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "registry_code",
        (F.col("registry_code").isNotNull() & (F.col("registry_code") != F.col("code"))).alias("conflicts"),
    )


def registry_alias_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry aliases (lower case) that belong to two or more codes."""
    from tessera.operators.lookup import alias_conflicts

    return alias_conflicts(Sources(spark, source_dir).registry).select("alias", F.col("codes").cast("bigint"))


def projects_per_country(spark: SparkSession, source_dir: str, approximate: bool = False) -> DataFrame:
    """Project rows, distinct projects and distinct name spellings per resolved code.

    No row is dropped: '' is one group. With ``approximate`` the distinct counts come from
    HyperLogLog sketches, which start small and merge partially on every partition, so a
    hot code never gathers its ids in one task.
    """
    s = Sources(spark, source_dir)
    named = with_primary_name(s.projects.select("id", "countryname"))
    resolved = resolve_projects(s, named)
    if approximate:
        projects = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_BITS)), F.lit(0))
        names = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("name", SKETCH_BITS)), F.lit(0))
    else:
        projects = F.count_distinct("id")
        names = F.count_distinct("name")
    return resolved.groupBy("countrycode").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), projects.cast("bigint").alias("projects"), names.cast("bigint").alias("names")
    )


def approx_projects_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct projects and names per code (exact row counts)."""
    return projects_per_country(spark, source_dir, approximate=True)


def countries_over_billion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct primary countries with a project above one billion."""
    p = Sources(spark, source_dir).projects
    big = p.where(parse_amount("totalamt") > F.lit(1_000_000_000))
    return big.agg(F.count_distinct(first_token("countryname")).cast("bigint").alias("countries"))


def total_commitment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact total of all parsed project amounts, and how many rows had one."""
    p = Sources(spark, source_dir).projects
    amt = parse_amount("totalamt")
    return p.agg(
        F.coalesce(F.sum(amt.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count(amt).cast("bigint").alias("rows_counted"),
    )


def projects_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every projects row typed, with the reason it would be quarantined (null if good)."""
    return validated(Sources(spark, source_dir).projects)


def projects_head(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` projects by approval date text (nulls last), then id and load time."""
    p = Sources(spark, source_dir).projects
    top = p.orderBy(F.col("boardapprovaldate").asc_nulls_last(), F.col("id").asc_nulls_last(), F.col(LOAD_TIME).asc_nulls_last()).limit(n)
    return top.select("id", "countryname", "boardapprovaldate", "board_approval_month", "closingdate")


def sorted_unique_sectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw sector values in code point order (null last) with their row counts.

    The distinct values are counted first, then ranked; the ranking window sees one row
    per sector, not one per project.
    """
    p = Sources(spark, source_dir).projects
    counts = p.groupBy("sector1").agg(F.count(F.lit(1)).alias("rows"))
    from tessera.operators.ordering import row_index

    ranked = row_index(counts, [F.col("sector1").asc_nulls_last()], index_col="rank", start=1)
    return ranked.select(F.col("rank").cast("bigint"), "sector1", F.col("rows").cast("bigint"))


def sector_cardinality(spark: SparkSession, source_dir: str, approximate: bool = False) -> DataFrame:
    """Distinct sector values before and after cleaning, null counted as one value.

    Both stages come from one aggregate over one scan of the sector column.
    """
    p = Sources(spark, source_dir).projects.select("sector1", clean_sector("sector1").alias("sector_clean"))

    def stage(c: str):
        col = F.col(c)
        distinct = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS)), F.lit(0)) if approximate else F.count_distinct(col)
        return [
            (distinct + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))).cast("bigint").alias(f"{c}_d"),
            F.count_if(col.isNull()).alias(f"{c}_n"),
        ]

    one = p.agg(F.count(F.lit(1)).alias("_rows"), *stage("sector1"), *stage("sector_clean"))
    rows = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("sector1_d").alias("distinct_values"), F.col("sector1_n").alias("_nulls")),
        F.struct(F.lit("clean").alias("stage"), F.col("sector_clean_d").alias("distinct_values"), F.col("sector_clean_n").alias("_nulls")),
    )
    return one.select("_rows", F.inline(rows)).select(
        "stage", "distinct_values", (F.lit(100.0) * F.col("_nulls") / F.nullif(F.col("_rows"), F.lit(0))).alias("null_pct")
    )


def approx_sector_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct raw and cleaned sector values; null share exact."""
    return sector_cardinality(spark, source_dir, approximate=True)


def status_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project status as one 0/1 column per category, sorted, none dropped."""
    from tessera.operators.reshape import one_hot

    p = Sources(spark, source_dir).projects
    return one_hot(p, "status", keep=["id", LOAD_TIME])


def load_country_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overrides and country-group names as one small lookup table (kind, name, code).

    Fails when an override name appears twice.
    """
    from tessera.sources.lookups import check_unique_names, lookup_rows

    s = Sources(spark, source_dir)
    check_unique_names(s.overrides)
    return lookup_rows(s.overrides, s.non_countries)


def version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How projects change between extractions: per project delivered in more than one
    distinct extraction, the number of versions and how often status, closing date and
    amount differ from the previous version (null compared null-safely).

    Repeated deliveries of one extraction count once. The window is per project id, so
    partitions hold a handful of rows each.
    """
    p = Sources(spark, source_dir).projects.select("id", LOAD_TIME, "status", "closingdate", "totalamt").distinct()
    w = Window.partitionBy("id").orderBy(LOAD_TIME)

    def changed(c: str):
        prev = F.lag(c).over(w)
        return F.when(F.row_number().over(w) > 1, (~F.col(c).eqNullSafe(prev)).cast("int")).otherwise(0)

    marked = p.select("id", changed("status").alias("s"), changed("closingdate").alias("c"), changed("totalamt").alias("a"))
    out = marked.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("s").alias("status_changes"),
        F.sum("c").alias("closing_changes"),
        F.sum("a").alias("amount_changes"),
    )
    return out.where(F.col("versions") > 1).select(
        "id", *[F.col(c).cast("bigint") for c in ("versions", "status_changes", "closing_changes", "amount_changes")]
    )


def sector_commitment_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact commitments of current projects per cleaned sector and approval year.

    Current versions, cleaned as for the feature table (unresolved names and country
    groups removed); rows without an approval year are left out. Sums are partial on
    every partition before the shuffle.
    """
    s = Sources(spark, source_dir)
    cleaned = clean(s, latest_versions(s.projects)).where(F.col("year") != "")
    amt = parse_amount("totalamt").cast("decimal(38,0)")
    return cleaned.groupBy("sector1", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("projects"),
        F.coalesce(F.sum(amt), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("commitment"),
    )


def project_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state (status, closing date, amount) that a project went through, with its time span.

    A state lasts while successive extractions repeat it; the last one has no end. Rows are
    shuffled once, by project.
    """
    state = ["status", "closingdate", "totalamt"]
    p = Sources(spark, source_dir).projects.select("id", LOAD_TIME, F.struct(*state).alias("state"))
    w = Window.partitionBy("id").orderBy(LOAD_TIME)
    before = F.lag(F.struct(LOAD_TIME, "state")).over(w)
    steps = p.withColumn("before", before).select(
        "id",
        LOAD_TIME,
        "state",
        (~F.col("state").eqNullSafe(F.col("before.state"))).cast("int").alias("changed"),
        # A row delivered twice is one version.
        (~F.col(LOAD_TIME).eqNullSafe(F.col(f"before.{LOAD_TIME}"))).cast("int").alias("is_version"),
    )
    runs = steps.withColumn("run", F.sum("changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = runs.groupBy("id", "run").agg(
        F.min(LOAD_TIME).alias("valid_from"), F.first("state").alias("state"), F.sum("is_version").alias("versions")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("run"))
    return spans.select("id", "valid_from", until.alias("valid_to"), "state.*", "versions")
