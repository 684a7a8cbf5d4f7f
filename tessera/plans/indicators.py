"""Indicator series: wide country-by-year tables to gap-filled long series and panels.

A wide row holds one country's whole series, so every per-country step (removing
copies, filling gaps, joining two indicators) is done on one row per country, with the
years carried as one array; the rows are exploded to one row per year only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.impute import carry_fill, mean_fill
from tessera.operators.lookup import broadcast_small, exclude_names
from tessera.operators.ordering import global_backward_fill
from tessera.operators.reshape import (
    PAIR_KEYS,
    explode_series,
    series_frame,
    year_columns,
    year_labels,
)
from tessera.sources.tables import Sources

SERIES_IDS = ["countryname", "countrycode"]
_RENAME = {"country_name": "countryname", "country_code": "countrycode"}


def filled_series(wide: DataFrame, value: str, non_countries: DataFrame | None = None, non_rows: int | None = None, fill: str | None = "both") -> DataFrame:
    """(country_name, country_code, value array): distinct pairs, filled within the
    pair, country groups removed by exact name when ``non_countries`` is given.

    Exclusion is by name and the fill never crosses pairs, so removing groups before
    the explode gives the same rows with 58 times less data.
    """
    f = series_frame(wide, value, fill=fill)
    if non_countries is not None:
        f = exclude_names(f, "country_name", non_countries, non_rows)
    return f


def series_from_wide(wide: DataFrame, non_countries: DataFrame | None, value: str, non_rows: int | None = None) -> DataFrame:
    """Gap-filled long series (countryname, countrycode, year, value)."""
    f = filled_series(wide, value, non_countries, non_rows).withColumnsRenamed(_RENAME)
    return explode_series(f, SERIES_IDS, year_labels(year_columns(wide)), [value])


# Estimated bytes of one per-country series row: names plus 58 doubles.
SERIES_ROW_BYTES = 640


def panel_series(
    gdp_wide: DataFrame,
    pop_wide: DataFrame,
    non_countries: DataFrame,
    non_rows: int | None = None,
    extra: dict | None = None,
    gdp_rows: int | None = None,
) -> DataFrame:
    """One row per pair: countryname, countrycode, the panel's ``years`` and, aligned with
    them, one array per indicator (vvp, population, extras).

    Only pairs that both GDP and population hold. ``extra`` maps value names to further wide
    tables that are filled alike and left-joined. ``gdp_rows`` (the GDP table's row count)
    bounds the GDP side, which is then broadcast while it fits the budget.
    """
    years = year_labels(year_columns(gdp_wide))
    if year_labels(year_columns(pop_wide)) != years:
        raise ValueError("GDP and population tables cover different years")
    g = filled_series(gdp_wide, "vvp", non_countries, non_rows)
    if gdp_rows is not None:
        g = broadcast_small(g, row_bound=gdp_rows, row_bytes=SERIES_ROW_BYTES)
    p = filled_series(pop_wide, "population", non_countries, non_rows)
    joined = p.join(g, list(PAIR_KEYS), "inner").select(*PAIR_KEYS, "vvp", "population")
    for name, wide in (extra or {}).items():
        if year_labels(year_columns(wide)) != years:
            raise ValueError(f"{name} covers different years")
        joined = joined.join(filled_series(wide, name, non_countries, non_rows), list(PAIR_KEYS), "left")
        # A pair absent from this table still gets its rows, with null values.
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.array_repeat(F.lit(None).cast("double"), len(years))))
    labels = F.array(*[F.lit(y) for y in years]).alias("years")
    return joined.withColumnsRenamed(_RENAME).select(*SERIES_IDS, labels, "vvp", "population", *(extra or {}))


def panel_from_wide(
    gdp_wide: DataFrame, pop_wide: DataFrame, non_countries: DataFrame, non_rows: int | None = None, gdp_rows: int | None = None
) -> DataFrame:
    """Country-year panel (countryname, countrycode, year, vvp, population).

    Equals the inner join of the two long series on name, code and year: both hold
    every year for each pair, so the join is done once per pair on the series arrays
    and exploded afterwards, one shuffled row per pair instead of 58.
    """
    series = panel_series(gdp_wide, pop_wide, non_countries, non_rows, gdp_rows=gdp_rows)
    return explode_series(series, SERIES_IDS, year_labels(year_columns(gdp_wide)), ["vvp", "population"])


def long_raw(wide: DataFrame, value: str = "value") -> DataFrame:
    """Distinct pairs melted to (countryname, countrycode, year, value), gaps kept."""
    f = series_frame(wide, value, fill=None).withColumnsRenamed(_RENAME)
    return explode_series(f, SERIES_IDS, year_labels(year_columns(wide)), [value])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def gdp_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled GDP series per country and year (1960-2017), country groups removed."""
    s = Sources(spark, source_dir)
    return series_from_wide(s.gdp_wide, s.non_countries, "vvp", s.rows("non_countries"))


def population_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled population series from the three stitched shards, groups removed."""
    s = Sources(spark, source_dir)
    return series_from_wide(s.population_wide(), s.non_countries, "population", s.rows("non_countries"))


def indicator_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP and population side by side per country and year (pairs in both only)."""
    s = Sources(spark, source_dir)
    return panel_from_wide(s.gdp_wide, s.population_wide(), s.non_countries, s.rows("non_countries"), gdp_rows=s.rows("gdp_wide"))


def indicator_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every indicator table in long form, per indicator, pair and year, gaps kept."""
    s = Sources(spark, source_dir)
    frames = {
        "gdp": s.gdp_wide,
        "population": s.population_wide(),
        "rural_share": s.rural_share_wide,
        "power_access": s.power_access_wide,
    }
    parts = [long_raw(w).select(F.lit(name).alias("indicator"), *SERIES_IDS, "year", "value") for name, w in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exclude_country_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long GDP rows without the country groups, matched by exact name."""
    s = Sources(spark, source_dir)
    return exclude_names(long_raw(s.gdp_wide), "countryname", s.non_countries, s.rows("non_countries"))


def dedupe_indicator_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide GDP row per (country_name, country_code), years as doubles (NaN as null)."""
    w = Sources(spark, source_dir).gdp_wide
    cols = year_columns(w)
    return w.select(*PAIR_KEYS, *cols).dropDuplicates(list(PAIR_KEYS)).selectExpr(
        *PAIR_KEYS, *[f"nanvl(`{c}`, cast(null as double)) AS `{c}`" for c in cols]
    )


def distinct_country_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (name, code) pairs found in each wide indicator table."""
    s = Sources(spark, source_dir)
    names = ["gdp_wide", "rural_share_wide", "power_access_wide", "population_1960_1980", "population_1981_2000", "population_2001_2017"]
    parts = [
        s.table(n).select(F.lit(n).alias("table_name"), F.col("country_name").alias("countryname"), F.col("country_code").alias("countrycode"))
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def forward_fill_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw GDP beside the value carried forward from the pair's latest earlier year."""
    from tessera.operators.reshape import fill_array

    w = Sources(spark, source_dir).gdp_wide
    raw = series_frame(w, "value", fill=None).withColumnsRenamed(_RENAME)
    both = raw.withColumn("filled", fill_array("value", backward=False))
    return explode_series(both, SERIES_IDS, year_labels(year_columns(w)), ["value", "filled"])


def mean_fill_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP with missing years filled by the pair's mean over its known years."""
    w = Sources(spark, source_dir).gdp_wide
    raw = series_frame(w, "value", fill=None).withColumnsRenamed(_RENAME)
    known = F.filter(F.col("value"), lambda x: x.isNotNull())
    mean = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known))
    filled = raw.select(*SERIES_IDS, F.transform(F.col("value"), lambda x: F.coalesce(x, mean)).alias("filled"))
    return explode_series(filled, SERIES_IDS, year_labels(year_columns(w)), ["filled"])


def compare_imputations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, mean-filled and carried GDP side by side per pair and year (groups kept).

    This one works on the long series with windows, the general form of the fills
    for long input; both windows share the pair partitioning, so one exchange.
    """
    long = long_raw(Sources(spark, source_dir).gdp_wide, "gdp")
    out = mean_fill(long, SERIES_IDS, "gdp", "gdp_mean_filled")
    out = carry_fill(out, SERIES_IDS, "year", "gdp", "gdp_carried")
    return out.select(*SERIES_IDS, "year", "gdp", "gdp_mean_filled", "gdp_carried")


def gdp_series_reference_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP filled forward per pair, then backward across the whole table ordered by
    year, name and code (so a leading gap may borrow another country's value); groups
    are removed only after the fill."""
    s = Sources(spark, source_dir)
    f = series_frame(s.gdp_wide, "vvp", fill="forward").withColumnsRenamed(_RENAME)
    long = explode_series(f, SERIES_IDS, year_labels(year_columns(s.gdp_wide)), ["vvp"])
    filled = global_backward_fill(long, ["year", "countryname", "countrycode"], "vvp")
    return exclude_names(filled, "countryname", s.non_countries, s.rows("non_countries")).select(*SERIES_IDS, "year", "vvp")


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct pairs with a known value per indicator and year, before filling.

    Per table, one aggregate counts the pairs and the known cells of every year.
    """
    s = Sources(spark, source_dir)
    frames = {
        "gdp": s.gdp_wide,
        "population": s.population_wide(),
        "rural_share": s.rural_share_wide,
        "power_access": s.power_access_wide,
    }
    parts = []
    for name, wide in frames.items():
        cols = year_columns(wide)
        pairs = wide.select(*PAIR_KEYS, *cols).dropDuplicates(list(PAIR_KEYS))
        agg = pairs.selectExpr(
            "count(1) AS entities", *[f"count(nanvl(`{c}`, cast(null as double))) AS `{c}`" for c in cols]
        )
        stacked = "inline(array(" + ", ".join(f"named_struct('year', '{c[1:]}', 'known', `{c}`)" for c in cols) + "))"
        parts.append(agg.selectExpr(f"'{name}' AS indicator", "entities", stacked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "indicator",
        "year",
        F.col("entities").cast("bigint"),
        F.col("known").cast("bigint"),
        (F.lit(100.0) * F.col("known") / F.nullif(F.col("entities"), F.lit(0))).alias("known_pct"),
    )


def population_shard_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population keys missing from some shard, and the years the nested stitch loses."""
    s = Sources(spark, source_dir)
    keys = ["country_name", "country_code", "indicator_name", "indicator_code"]
    first, second, third = s.population_shards()
    marks = [
        first.select(*keys, F.lit(1).alias("_s")),
        second.select(*keys, F.lit(2).alias("_s")),
        third.select(*keys, F.lit(3).alias("_s")),
    ]
    u = marks[0].unionByName(marks[1]).unionByName(marks[2])
    g = u.groupBy(*keys).agg(
        F.max((F.col("_s") == 1).cast("int")).cast("boolean").alias("in_first"),
        F.max((F.col("_s") == 2).cast("int")).cast("boolean").alias("in_second"),
        F.max((F.col("_s") == 3).cast("int")).cast("boolean").alias("in_third"),
    )
    lost = F.when(~F.col("in_first"), F.lit(58)).when(~F.col("in_second"), F.lit(37)).otherwise(F.lit(17))
    return g.where(~(F.col("in_first") & F.col("in_second") & F.col("in_third"))).select(
        F.col("country_name").alias("countryname"),
        F.col("country_code").alias("countrycode"),
        F.col("indicator_name").alias("indicatorname"),
        F.col("indicator_code").alias("indicatorcode"),
        "in_first",
        "in_second",
        "in_third",
        lost.cast("int").alias("lost_years"),
    )


def imputation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each way of filling gaps is from the truth: every known value is hidden once and filled in.

    ``carried`` takes the latest earlier value, else the earliest later one; ``mean`` that of all others.
    ``error`` is the mean relative difference, so zeros are not hidden, nor are values that stand alone.
    """
    s = Sources(spark, source_dir)
    long = exclude_names(indicator_long(spark, source_dir).where("value is not null"), "countryname", s.non_countries, s.rows("non_countries"))
    whole = Window.partitionBy("indicator", "countryname", "countrycode")
    in_order = whole.orderBy("year")
    others = F.count("value").over(whole) - 1
    filled = long.select(
        "indicator",
        "value",
        F.coalesce(F.lag("value").over(in_order), F.lead("value").over(in_order)).alias("carried"),
        F.when(others > 0, (F.sum("value").over(whole) - F.col("value")) / others).alias("mean"),
    ).where("value <> 0 and carried is not null")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("value")) / F.abs(F.col("value"))).alias(c)
    sums = filled.groupBy("indicator").agg(F.count("value").alias("hidden"), error("carried"), error("mean"))
    methods = F.array(*[F.struct(F.lit(m).alias("method"), "hidden", F.col(m).alias("error")) for m in ("carried", "mean")])
    return sums.select("indicator", F.inline(methods))
