"""Cross-country analysis of population and GDP: cross-sections, Tukey fences,
outliers, least-squares fits and prediction grids, for one year or every year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import broadcast_small, exclude_names
from tessera.operators.reshape import explode_series, series_frame, year_columns, year_labels
from tessera.operators.stats import box_summary, fit_line, leave_one_out_lines, outside_fences, predict_grid, quartile_fences
from tessera.sources.tables import Sources

# Year of the single-year analysis.
CROSS_SECTION_YEAR = 2016
# Both indicators of the analysis, in output order.
ANALYSIS_INDICATORS = ("population", "gdp")
# Grid of populations at which fitted lines are evaluated.
GRID_LO, GRID_HI, GRID_POINTS = 1.0, 2e9, 50
# Groups of a by-year analysis: two indicators times the years 1960-2017.
BY_YEAR_GROUPS = 2 * 58


def _by_name(wide: DataFrame, value: str) -> DataFrame:
    """(country_name, value array) keyed by name only, each row's years filled from the same row.

    Copies are removed. Of a name with several codes the smallest code counts, so that two
    series never mix.
    """
    first = Window.partitionBy("country_name").orderBy("country_code")
    one = wide.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    return series_frame(one, value, fill="both", keys=["country_name"], dedupe=None)


def joined_series(s: Sources, exclude: bool = True) -> tuple[DataFrame, list[str]]:
    """Population and GDP arrays by name, joined once per country; groups removed
    when ``exclude``. Returns the frame and the year labels of the arrays."""
    years = year_labels(year_columns(s.gdp_wide))
    if year_labels(year_columns(s.population_wide())) != years:
        raise ValueError("GDP and population tables cover different years")
    g = broadcast_small(_by_name(s.gdp_wide, "gdp"), row_bound=s.rows("gdp_wide"), row_bytes=640)
    j = _by_name(s.population_wide(), "population").join(g, "country_name", "inner")
    if exclude:
        j = exclude_names(j, "country_name", s.non_countries, s.rows("non_countries"))
    return j.withColumnRenamed("country_name", "countryname"), years


def cross_section_long(s: Sources, exclude: bool = True) -> DataFrame:
    """(countryname, year, population, gdp) for every year."""
    j, years = joined_series(s, exclude)
    return explode_series(j, ["countryname"], years, ["population", "gdp"])


def cross_section(s: Sources, year: int = CROSS_SECTION_YEAR, exclude: bool = True) -> DataFrame:
    """One year's (countryname, population, gdp)."""
    j, years = joined_series(s, exclude)
    i = years.index(str(year))
    return j.select("countryname", F.col("population")[i].alias("population"), F.col("gdp")[i].alias("gdp"))


def by_indicator(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Stack the two indicator columns into (indicator, value) rows."""
    group_cols = group_cols or []
    pairs = F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).alias("value")) for i in ANALYSIS_INDICATORS])
    return df.select(*group_cols, "countryname", F.inline(pairs))


def fences_of(stacked: DataFrame, group_cols: list[str], bound: int, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Fences per group; ``bound`` caps a group's size (one value per country name)."""
    return quartile_fences(stacked, "value", group_cols, exact=exact, accuracy=accuracy, group_bound=bound)


def names_bound(s: Sources) -> int:
    """Upper bound on the countries of a cross-section: rows of the GDP table."""
    return s.rows("gdp_wide")


def outliers_of(stacked: DataFrame, fences: DataFrame, group_cols: list[str], fence_rows: int) -> DataFrame:
    f = broadcast_small(fences.select(*group_cols, "lower", "upper"), row_bound=fence_rows)
    return stacked.join(f, group_cols, "inner").where(outside_fences("value"))


def with_outlier_counts(stacked: DataFrame, fences: DataFrame, group_cols: list[str], fence_rows: int) -> DataFrame:
    """Fences with the number of values strictly outside them (0 when none)."""
    counts = outliers_of(stacked, fences, group_cols, fence_rows).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("outliers"))
    return fences.join(counts, group_cols, "left").withColumn("outliers", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint"))


def country_influence_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2016 line of GDP on population without each country in turn, and the GDP that it predicts for it."""
    lines = leave_one_out_lines(cross_section(Sources(spark, source_dir)), "population", "gdp", "countryname")
    return lines.select("countryname", "gdp", "slope", "intercept", (F.col("intercept") + F.col("slope") * F.col("population")).alias("predicted"))


def largest_economy(cs: DataFrame) -> DataFrame:
    """One row: the name with the largest gdp among rows with both values (ties: smallest name)."""
    both = cs.where(F.col("population").isNotNull() & F.col("gdp").isNotNull())
    return both.agg(F.min_by("countryname", F.struct((-F.col("gdp")).alias("g"), F.col("countryname"))).alias("removed"))


def fits_with_and_without_largest(cs: DataFrame) -> DataFrame:
    """Rows fit 'all' and 'without' (the largest economy removed, named in ``removed``).

    The removed name is one value, fetched to the driver and used as a literal.
    """
    row = largest_economy(cs).first()
    removed = row["removed"] if row else None
    allfit = fit_line(cs, "population", "gdp").select(
        F.lit("all").alias("fit"), F.lit(None).cast("string").alias("removed"), "slope", "intercept", "pairs"
    )
    rest = cs if removed is None else cs.where(F.col("countryname") != F.lit(removed))
    without = fit_line(rest, "population", "gdp").select(
        F.lit("without").alias("fit"), F.lit(removed).cast("string").alias("removed"), "slope", "intercept", "pairs"
    )
    return allfit.unionByName(without)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def cross_section_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled 2016 population and GDP per country, country groups removed."""
    return cross_section(Sources(spark, source_dir))


def tukey_fences_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles, IQR and Tukey fences of 2016 population and GDP."""
    s = Sources(spark, source_dir)
    f = fences_of(by_indicator(cross_section(s)), ["indicator"], names_bound(s))
    return f.select("indicator", F.col("n").cast("bigint"), "q1", "q3", "iqr", "lower", "upper")


def _outliers_2016(spark: SparkSession, source_dir: str, indicator: str) -> DataFrame:
    s = Sources(spark, source_dir)
    one = by_indicator(cross_section(s)).where(F.col("indicator") == indicator)
    out = outliers_of(one, fences_of(one, ["indicator"], names_bound(s)), ["indicator"], 1)
    return out.select("countryname", F.col("value").alias(indicator))


def population_outliers_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose 2016 population lies strictly outside the Tukey fences."""
    return _outliers_2016(spark, source_dir, "population")


def gdp_outliers_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose 2016 GDP lies strictly outside the Tukey fences."""
    return _outliers_2016(spark, source_dir, "gdp")


def outlier_flags(s: Sources) -> DataFrame:
    """Per 2016 outlier country: whether it is a population and a GDP outlier.

    Both indicators' fences and outliers come from one pass over the cross-section;
    the set operations become flags of one aggregate by name.
    """
    stacked = by_indicator(cross_section(s))
    out = outliers_of(stacked, fences_of(stacked, ["indicator"], names_bound(s)), ["indicator"], len(ANALYSIS_INDICATORS))
    return out.groupBy("countryname").agg(
        F.max((F.col("indicator") == "population").cast("int")).alias("_pop"),
        F.max((F.col("indicator") == "gdp").cast("int")).alias("_gdp"),
    )


def outliers_in_both(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries that are 2016 outliers in both population and GDP."""
    f = outlier_flags(Sources(spark, source_dir))
    return f.where((F.col("_pop") == 1) & (F.col("_gdp") == 1)).select("countryname")


def outliers_population_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """2016 population outliers that are not GDP outliers."""
    f = outlier_flags(Sources(spark, source_dir))
    return f.where((F.col("_pop") == 1) & (F.col("_gdp") == 0)).select("countryname")


def outliers_gdp_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """2016 GDP outliers that are not population outliers."""
    f = outlier_flags(Sources(spark, source_dir))
    return f.where((F.col("_gdp") == 1) & (F.col("_pop") == 0)).select("countryname")


def box_summary_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of 2016 population and GDP."""
    s = Sources(spark, source_dir)
    return box_summary(by_indicator(cross_section(s)), "value", ["indicator"], group_bound=names_bound(s))


def outlier_report_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """2016 outliers with their fences, with and without the country groups."""
    s = Sources(spark, source_dir)
    parts = []
    for stage, exclude in (("with_groups", False), ("countries_only", True)):
        stacked = by_indicator(cross_section(s, exclude=exclude))
        fences = fences_of(stacked, ["indicator"], names_bound(s))
        out = outliers_of(stacked, fences, ["indicator"], len(ANALYSIS_INDICATORS))
        parts.append(out.select(F.lit(stage).alias("stage"), "indicator", "countryname", "value", "lower", "upper"))
    return parts[0].unionByName(parts[1])


def fit_line_2016(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of 2016 GDP on population across countries."""
    return fit_line(cross_section(Sources(spark, source_dir)), "population", "gdp")


def prediction_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted 2016 GDP at 50 evenly spaced populations from 1 to 2e9."""
    fit = fit_line(cross_section(Sources(spark, source_dir)), "population", "gdp")
    return predict_grid(fit, GRID_LO, GRID_HI, GRID_POINTS).select(F.col("i").cast("int"), "x", "prediction")


def refit_without_largest(spark: SparkSession, source_dir: str) -> DataFrame:
    """2016 fit over all countries beside the fit without the largest economy."""
    fits = fits_with_and_without_largest(cross_section(Sources(spark, source_dir)))
    return fits.select(
        "fit", "removed", "slope", "intercept", "pairs", (F.col("intercept") + F.col("slope") * F.lit(1e9)).alias("predicted_at_1e9")
    )


def population_gdp_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both 2016 fits evaluated on the 50-point population grid."""
    fits = fits_with_and_without_largest(cross_section(Sources(spark, source_dir)))
    grid = predict_grid(fits, GRID_LO, GRID_HI, GRID_POINTS)
    return grid.select("fit", "x", "prediction", "slope", "intercept", "pairs")


def fences_by_year(spark: SparkSession, source_dir: str, exact: bool = True) -> DataFrame:
    """Tukey quartiles, fences and outlier counts of population and GDP for every year."""
    s = Sources(spark, source_dir)
    stacked = by_indicator(cross_section_long(s), ["year"])
    fences = fences_of(stacked, ["indicator", "year"], names_bound(s), exact=exact)
    out = with_outlier_counts(stacked, fences, ["indicator", "year"], BY_YEAR_GROUPS)
    return out.select("indicator", "year", F.col("n").cast("bigint"), "q1", "q3", "lower", "upper", "outliers")


def approx_fences_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and fences per indicator and year (sketch-based quantiles)."""
    s = Sources(spark, source_dir)
    stacked = by_indicator(cross_section_long(s), ["year"])
    fences = fences_of(stacked, ["indicator", "year"], names_bound(s), exact=False, accuracy=10_000)
    return fences.select("indicator", "year", F.col("n").cast("bigint"), "q1", "q3", "lower", "upper")


def outliers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries strictly outside a year's fences, per indicator and year."""
    s = Sources(spark, source_dir)
    stacked = by_indicator(cross_section_long(s), ["year"])
    fences = fences_of(stacked, ["indicator", "year"], names_bound(s))
    return outliers_of(stacked, fences, ["indicator", "year"], BY_YEAR_GROUPS).select("indicator", "year", "countryname", "value")


def fit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of GDP on population across countries, per year."""
    return fit_line(cross_section_long(Sources(spark, source_dir)), "population", "gdp", ["year"])
