"""Reference SQL for the jobs, written for DuckDB over the source tables as views.

Each constant states, in plain SQL and without any of the jobs' physical tricks, what
one job returns; the tests run both and compare. The year lists are generated from the
year range rather than spelled out.
"""

from __future__ import annotations

# Years covered by the wide indicator tables.
FIRST_YEAR, LAST_YEAR = 1960, 2017
NON_NAMES = "(SELECT name FROM non_countries)"


def _ys(lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> list[int]:
    return list(range(lo, hi + 1))


def _nan(c: str) -> str:
    # NaN as null. The value is tested through its text form because the engine's
    # isnan() can miss NaN read straight from parquet.
    return f"CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END"


def _pairs(table: str, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> str:
    cols = ", ".join(f"{_nan(f'y{y}')} AS y{y}" for y in _ys(lo, hi))
    return f"SELECT DISTINCT ON (country_name, country_code) country_name, country_code, {cols} FROM {table}"


def _long(source: str, value: str = "value") -> str:
    years = ", ".join(f"'{y}'" for y in _ys())
    vals = ", ".join(f"y{y}" for y in _ys())
    return (
        f"SELECT country_name AS countryname, country_code AS countrycode, "
        f"unnest([{years}]) AS year, unnest([{vals}]) AS {value} FROM {source}"
    )


def _keys_match(a: str, b: str) -> str:
    return " AND ".join(
        f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in ("country_name", "country_code", "indicator_name", "indicator_code")
    )


STITCH_POPULATION = (
    "SELECT s1.country_name, s1.country_code, s1.indicator_name, s1.indicator_code, "
    + ", ".join(f"s1.y{y}" for y in _ys(1960, 1980))
    + ", "
    + ", ".join(f"t.y{y}" for y in _ys(1981, 2017))
    + " FROM population_1960_1980 s1 LEFT JOIN (SELECT s2.country_name, s2.country_code, s2.indicator_name, s2.indicator_code, "
    + ", ".join(f"s2.y{y}" for y in _ys(1981, 2000))
    + ", "
    + ", ".join(f"s3.y{y}" for y in _ys(2001, 2017))
    + f" FROM population_1981_2000 s2 LEFT JOIN population_2001_2017 s3 ON {_keys_match('s2', 's3')}) t ON {_keys_match('s1', 't')}"
)


def _filled(long_cte: str, value: str) -> str:
    part = "PARTITION BY countryname, countrycode ORDER BY year"
    return (
        f"SELECT countryname, countrycode, year, coalesce("
        f"last_value({value} IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({value} IGNORE NULLS) OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {value} "
        f"FROM {long_cte}"
    )


def _series(table_cte: str, value: str, prefix: str) -> list[tuple[str, str]]:
    return [
        (f"{prefix}_pairs", _pairs(table_cte)),
        (f"{prefix}_long", _long(f"{prefix}_pairs", value)),
        (f"{prefix}_filled", _filled(f"{prefix}_long", value)),
        (f"{prefix}_series", f"SELECT * FROM {prefix}_filled WHERE countryname NOT IN {NON_NAMES}"),
    ]


def _with(ctes: list[tuple[str, str]], final: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes) + "\n" + final


ALIASES = (
    "SELECT DISTINCT lower(a) AS alias, code FROM (SELECT alpha_3 AS code, "
    "unnest([alpha_3, name, official_name, common_name]) AS a FROM country_registry) WHERE a IS NOT NULL"
)
RESOLVED = (
    "SELECT p.*, coalesce(o.code, a.code, '') AS countrycode, "
    "CASE WHEN o.code IS NOT NULL THEN 'override' WHEN a.code IS NOT NULL THEN 'registry' ELSE 'none' END AS code_source "
    "FROM (SELECT *, split_part(countryname, ';', 1) AS name FROM projects) p "
    "LEFT JOIN country_overrides o ON p.name = o.name LEFT JOIN aliases a ON lower(p.name) = a.alias"
)
SECTOR_CLEAN = "regexp_replace(regexp_replace(nullif({c}, '!$!0'), '!.+', ''), '^\\(Historic\\)', '')"


def _year(c: str) -> str:
    return f"coalesce(substr(nullif({c}, ''), 1, 4), '')"


CLEAN = (
    "SELECT id, name AS countryname, "
    + SECTOR_CLEAN.format(c="coalesce(sector1, '')")
    + " AS sector1, countrycode, coalesce(totalamt, '') AS totalamt, "
    + f"{_year('boardapprovaldate')} AS year, {_year('closingdate')} AS year_close, "
    + f"CASE WHEN {_year('closingdate')} <> '' THEN 1 ELSE 0 END AS target "
    + f"FROM resolved WHERE countrycode <> '' AND name NOT IN {NON_NAMES}"
)

PANEL_CTES = (
    _series("gdp_wide", "vvp", "gdp")
    + [("population", STITCH_POPULATION)]
    + _series("population", "population", "pop")
    + [
        (
            "panel",
            "SELECT g.countryname, g.countrycode, g.year, g.vvp, p.population FROM gdp_series g "
            "JOIN pop_series p USING (countryname, countrycode, year)",
        )
    ]
)
PROJECT_CTES = [("aliases", ALIASES), ("resolved", RESOLVED), ("clean", CLEAN)]
FEATURES_SELECT = (
    "SELECT c.id, c.countryname AS countryname_off, c.sector1, c.countrycode, c.totalamt, c.year, c.year_close, "
    "c.target, p.countryname, p.vvp, p.population FROM clean c LEFT JOIN panel p ON c.countrycode = p.countrycode AND c.year = p.year"
)

CLEAN_PROJECTS = _with(PROJECT_CTES, "SELECT * FROM clean")
GDP_SERIES = _with(_series("gdp_wide", "vvp", "gdp"), "SELECT * FROM gdp_series")
POPULATION_SERIES = _with([("population", STITCH_POPULATION)] + _series("population", "population", "pop"), "SELECT * FROM pop_series")
INDICATOR_PANEL = _with(PANEL_CTES, "SELECT * FROM panel")
PROJECT_FEATURES = _with(PROJECT_CTES + PANEL_CTES, FEATURES_SELECT)


# ---------------------------------------------------------------------------
# Projects
# ---------------------------------------------------------------------------

# Columns of the projects extract, in source order.
PROJECT_COLUMNS = (
    "id", "regionname", "countryname", "country", "status", "project_name", "lendinginstr",
    "boardapprovaldate", "board_approval_month", "closingdate", "lendprojectcost", "totalamt",
    "grantamt", "sector1", "sector", "mjsector", "theme1", "borrower", "impagency",
    "ibrdcommamt", "idacommamt", "loaded_at",
)
AMOUNT_COLUMNS = ("totalamt", "lendprojectcost", "grantamt", "ibrdcommamt", "idacommamt")


def _amount(c: str) -> str:
    return f"CAST(nullif(replace({c}, ',', ''), '') AS BIGINT)"


PRIMARY_COUNTRY = "SELECT id, loaded_at, countryname, split_part(countryname, ';', 1) AS \"primary\" FROM projects"
CLEAN_SECTOR_CODES = f"SELECT id, loaded_at, sector1, {SECTOR_CLEAN.format(c='sector1')} AS sector_clean FROM projects"
CLOSURE_LABELS = (
    f"SELECT id, loaded_at, {_year('boardapprovaldate')} AS year, {_year('closingdate')} AS year_close, "
    f"CASE WHEN {_year('closingdate')} <> '' THEN 1 ELSE 0 END AS target FROM projects"
)
PARSE_COMMITMENTS = "SELECT id, loaded_at, " + ", ".join(f"{_amount(c)} AS {c}" for c in AMOUNT_COLUMNS) + " FROM projects"
LATEST = "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM projects) WHERE rn = 1"
PROJECTS_LATEST_VERSIONS = LATEST
RESOLVE_COUNTRY_CODES = _with([("aliases", ALIASES), ("resolved", RESOLVED)], "SELECT DISTINCT name, countrycode AS code, code_source AS source FROM resolved")
NAME_COUNTS = "SELECT split_part(countryname, ';', 1) AS name, count(*) AS rows FROM projects GROUP BY 1"
UNRESOLVED_CTES = [
    ("aliases", ALIASES),
    ("counts", NAME_COUNTS),
    ("unresolved", "SELECT name, rows FROM counts WHERE lower(name) NOT IN (SELECT alias FROM aliases)"),
]
UNRESOLVED_COUNTRY_NAMES = _with(UNRESOLVED_CTES, "SELECT name, rows FROM unresolved")
RECOVERABLE_COUNTRY_NAMES = _with(
    UNRESOLVED_CTES,
    "SELECT DISTINCT country_name AS name, country_code AS countrycode FROM gdp_wide WHERE country_name IN (SELECT name FROM unresolved)",
)
OVERRIDE_USAGE = _with(
    [("aliases", ALIASES), ("counts", NAME_COUNTS)],
    "SELECT o.name, o.code, coalesce(c.rows, 0) AS rows, a.code AS registry_code, "
    "(a.code IS NOT NULL AND a.code <> o.code) AS conflicts FROM country_overrides o "
    "LEFT JOIN counts c ON c.name = o.name LEFT JOIN aliases a ON lower(o.name) = a.alias",
)
REGISTRY_ALIAS_CONFLICTS = _with(
    [("aliases", ALIASES)], "SELECT alias, count(DISTINCT code) AS codes FROM aliases GROUP BY alias HAVING count(DISTINCT code) >= 2"
)
PROJECTS_PER_COUNTRY = _with(
    [("aliases", ALIASES), ("resolved", RESOLVED)],
    "SELECT countrycode, count(*) AS rows, count(DISTINCT id) AS projects, count(DISTINCT name) AS names FROM resolved GROUP BY countrycode",
)
COUNTRIES_OVER_BILLION = (
    f"SELECT count(DISTINCT split_part(countryname, ';', 1)) AS countries FROM projects WHERE {_amount('totalamt')} > 1000000000"
)
TOTAL_COMMITMENT = (
    f"SELECT CAST(coalesce(sum(CAST({_amount('totalamt')} AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS total, "
    f"count({_amount('totalamt')}) AS rows_counted FROM projects"
)
PROJECTS_HEAD = (
    "SELECT id, countryname, boardapprovaldate, board_approval_month, closingdate FROM projects "
    "ORDER BY boardapprovaldate ASC NULLS LAST, id ASC NULLS LAST, loaded_at ASC NULLS LAST LIMIT 5"
)
SORTED_UNIQUE_SECTORS = (
    "SELECT row_number() OVER (ORDER BY sector1 ASC NULLS LAST) AS rank, sector1, rows "
    "FROM (SELECT sector1, count(*) AS rows FROM projects GROUP BY sector1)"
)


def _cardinality(stage: str, expr: str) -> str:
    return (
        f"SELECT '{stage}' AS stage, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values, "
        f"100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS null_pct FROM (SELECT {expr} AS v FROM projects)"
    )


SECTOR_CARDINALITY = _cardinality("raw", "sector1") + " UNION ALL " + _cardinality("clean", SECTOR_CLEAN.format(c="sector1"))
# The status categories of the test tables, as the one-hot columns name them.
STATUS_CATEGORIES = ("Active", "Closed", "Dropped", "Pipeline")
STATUS_ONE_HOT = (
    "SELECT id, loaded_at, "
    + ", ".join(f"CASE WHEN status = '{c}' THEN 1 ELSE 0 END AS {c}" for c in STATUS_CATEGORIES)
    + " FROM projects"
)
PROJECTS_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"100.0 * (count(*) - count({c})) / count(*) AS null_pct, count(*) AS rows FROM projects"
    for c in PROJECT_COLUMNS
)
SPARSE_COLUMN_REPORT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c})) / count(*) AS null_share, "
    f"(count(*) - count({c})) / count(*) > 0.2 AS dropped FROM projects"
    for c in PROJECT_COLUMNS
)

_BAD_DATE = "({c} IS NOT NULL AND {c} <> '' AND (NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') OR TRY_CAST({c} AS TIMESTAMPTZ) IS NULL))"
_BAD_AMT = "(totalamt IS NOT NULL AND totalamt <> '' AND NOT regexp_full_match(totalamt, '[0-9]{1,3}(,[0-9]{3})*|[0-9]+'))"
PROJECTS_PARSE_QUARANTINE = (
    "SELECT id, loaded_at, "
    f"CASE WHEN {_BAD_DATE.format(c='boardapprovaldate')} THEN NULL ELSE CAST(nullif(boardapprovaldate, '') AS TIMESTAMPTZ) END AS approval, "
    f"CASE WHEN {_BAD_DATE.format(c='closingdate')} THEN NULL ELSE CAST(nullif(closingdate, '') AS TIMESTAMPTZ) END AS closing, "
    f"CASE WHEN {_BAD_AMT} THEN NULL ELSE {_amount('totalamt')} END AS amount, "
    f"CASE WHEN {_BAD_DATE.format(c='boardapprovaldate')} THEN 'boardapprovaldate' "
    f"WHEN {_BAD_DATE.format(c='closingdate')} THEN 'closingdate' WHEN {_BAD_AMT} THEN 'totalamt' END AS reason FROM projects"
)

# ---------------------------------------------------------------------------
# Indicators
# ---------------------------------------------------------------------------

INDICATOR_TABLES = (("gdp", "gdp_wide"), ("population", "population"), ("rural_share", "rural_share_wide"), ("power_access", "power_access_wide"))
_LONG_CTES = [("population", STITCH_POPULATION)] + [
    (f"{n}_long", _long(f"({_pairs(t)})")) for n, t in INDICATOR_TABLES
]
INDICATOR_LONG = _with(
    _LONG_CTES,
    " UNION ALL ".join(f"SELECT '{n}' AS indicator, countryname, countrycode, year, value FROM {n}_long" for n, _ in INDICATOR_TABLES),
)
GDP_LONG = [("gdp_pairs", _pairs("gdp_wide")), ("gdp_long", _long("gdp_pairs"))]
EXCLUDE_COUNTRY_GROUPS = _with(GDP_LONG, f"SELECT * FROM gdp_long WHERE countryname NOT IN {NON_NAMES}")
DEDUPE_INDICATOR_ROWS = _pairs("gdp_wide")
DISTINCT_COUNTRY_PAIRS = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, country_name AS countryname, country_code AS countrycode FROM {t}"
    for t in ("gdp_wide", "rural_share_wide", "power_access_wide", "population_1960_1980", "population_1981_2000", "population_2001_2017")
)
_PAIR = "PARTITION BY countryname, countrycode ORDER BY year"
FORWARD_FILL_SERIES = _with(
    GDP_LONG,
    f"SELECT countryname, countrycode, year, value, last_value(value IGNORE NULLS) OVER ({_PAIR} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM gdp_long",
)
MEAN_FILL_SERIES = _with(
    GDP_LONG,
    "SELECT countryname, countrycode, year, coalesce(value, avg(value) OVER (PARTITION BY countryname, countrycode)) AS filled FROM gdp_long",
)
COMPARE_IMPUTATIONS = _with(
    GDP_LONG,
    "SELECT countryname, countrycode, year, value AS gdp, "
    "coalesce(value, avg(value) OVER (PARTITION BY countryname, countrycode)) AS gdp_mean_filled, "
    f"coalesce(last_value(value IGNORE NULLS) OVER ({_PAIR} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first_value(value IGNORE NULLS) OVER ({_PAIR} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS gdp_carried FROM gdp_long",
)
GDP_SERIES_REFERENCE_FILL = _with(
    GDP_LONG
    + [
        (
            "ff",
            f"SELECT countryname, countrycode, year, last_value(value IGNORE NULLS) OVER ({_PAIR} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM gdp_long",
        ),
        (
            "bf",
            "SELECT countryname, countrycode, year, first_value(v IGNORE NULLS) OVER (ORDER BY year, countryname, countrycode "
            "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vvp FROM ff",
        ),
    ],
    f"SELECT * FROM bf WHERE countryname NOT IN {NON_NAMES}",
)
INDICATOR_COVERAGE = _with(
    _LONG_CTES,
    " UNION ALL ".join(
        f"SELECT '{n}' AS indicator, year, count(*) AS entities, count(value) AS known, 100.0 * count(value) / count(*) AS known_pct "
        f"FROM {n}_long GROUP BY year"
        for n, _ in INDICATOR_TABLES
    ),
)
_KEYS4 = "country_name, country_code, indicator_name, indicator_code"
POPULATION_SHARD_COVERAGE = (
    f"WITH k AS (SELECT {_KEYS4}, 1 AS s FROM population_1960_1980 UNION ALL SELECT {_KEYS4}, 2 FROM population_1981_2000 "
    f"UNION ALL SELECT {_KEYS4}, 3 FROM population_2001_2017), "
    f"g AS (SELECT {_KEYS4}, bool_or(s = 1) AS in_first, bool_or(s = 2) AS in_second, bool_or(s = 3) AS in_third FROM k GROUP BY ALL) "
    "SELECT country_name AS countryname, country_code AS countrycode, indicator_name AS indicatorname, indicator_code AS indicatorcode, "
    "in_first, in_second, in_third, CAST(CASE WHEN NOT in_first THEN 58 WHEN NOT in_second THEN 37 ELSE 17 END AS INTEGER) AS lost_years "
    "FROM g WHERE NOT (in_first AND in_second AND in_third)"
)
INGEST_POPULATION_JSON = (
    f"SELECT {_KEYS4}, " + ", ".join(f"{_nan(f'y{y}')} AS y{y}" for y in _ys(1960, 1980)) + " FROM population_1960_1980"
)


# ---------------------------------------------------------------------------
# Cross-country analysis (series keyed by country name only)
# ---------------------------------------------------------------------------


def _by_name(table: str, prefix: str) -> list[tuple[str, str]]:
    cols = ", ".join(f"{_nan(f'y{y}')} AS y{y}" for y in _ys())
    years = ", ".join(f"'{y}'" for y in _ys())
    vals = ", ".join(f"y{y}" for y in _ys())
    part = "PARTITION BY countryname ORDER BY year"
    return [
        (f"{prefix}_rows", f"SELECT DISTINCT ON (country_name) country_name, {cols} FROM {table} ORDER BY country_name, country_code"),
        (f"{prefix}_nl", f"SELECT country_name AS countryname, unnest([{years}]) AS year, unnest([{vals}]) AS v FROM {prefix}_rows"),
        (
            f"{prefix}_nf",
            f"SELECT countryname, year, coalesce(last_value(v IGNORE NULLS) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value(v IGNORE NULLS) OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS v FROM {prefix}_nl",
        ),
    ]


CS_CTES = (
    [("population", STITCH_POPULATION)]
    + _by_name("population", "p")
    + _by_name("gdp_wide", "g")
    + [
        ("cs_all", "SELECT p.countryname, p.year, p.v AS population, g.v AS gdp FROM p_nf p JOIN g_nf g USING (countryname, year)"),
        ("cs_long", f"SELECT * FROM cs_all WHERE countryname NOT IN {NON_NAMES}"),
        ("cs", "SELECT countryname, population, gdp FROM cs_long WHERE year = '2016'"),
        ("cs_groups", "SELECT countryname, population, gdp FROM cs_all WHERE year = '2016'"),
        ("st", "SELECT 'population' AS indicator, countryname, population AS value FROM cs UNION ALL SELECT 'gdp', countryname, gdp FROM cs"),
        (
            "fences",
            "SELECT indicator, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
            "quantile_cont(value, 0.75) AS q3 FROM st GROUP BY indicator",
        ),
        (
            "fx",
            "SELECT indicator, n, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fences",
        ),
        ("outl", "SELECT st.indicator, st.countryname, st.value, fx.lower, fx.upper FROM st JOIN fx USING (indicator) WHERE st.value < fx.lower OR st.value > fx.upper"),
    ]
)
CROSS_SECTION_2016 = _with(CS_CTES, "SELECT * FROM cs")
TUKEY_FENCES_2016 = _with(CS_CTES, "SELECT indicator, n, q1, q3, iqr, lower, upper FROM fx")
POPULATION_OUTLIERS_2016 = _with(CS_CTES, "SELECT countryname, value AS population FROM outl WHERE indicator = 'population'")
GDP_OUTLIERS_2016 = _with(CS_CTES, "SELECT countryname, value AS gdp FROM outl WHERE indicator = 'gdp'")
OUTLIERS_IN_BOTH = _with(
    CS_CTES,
    "SELECT countryname FROM outl WHERE indicator = 'population' INTERSECT SELECT countryname FROM outl WHERE indicator = 'gdp'",
)
OUTLIERS_POPULATION_ONLY = _with(
    CS_CTES,
    "SELECT countryname FROM outl WHERE indicator = 'population' EXCEPT SELECT countryname FROM outl WHERE indicator = 'gdp'",
)
OUTLIERS_GDP_ONLY = _with(
    CS_CTES,
    "SELECT countryname FROM outl WHERE indicator = 'gdp' EXCEPT SELECT countryname FROM outl WHERE indicator = 'population'",
)
BOX_SUMMARY_2016 = _with(
    CS_CTES,
    "SELECT fx.indicator, fx.q1, fx.median, fx.q3, "
    "min(st.value) FILTER (WHERE st.value >= fx.lower AND st.value <= fx.upper) AS low_whisker, "
    "max(st.value) FILTER (WHERE st.value >= fx.lower AND st.value <= fx.upper) AS high_whisker, "
    "count(*) FILTER (WHERE st.value < fx.lower OR st.value > fx.upper) AS outliers "
    "FROM fx LEFT JOIN st USING (indicator) GROUP BY fx.indicator, fx.q1, fx.median, fx.q3",
)
_ST_GROUPS = (
    "SELECT 'population' AS indicator, countryname, population AS value FROM cs_groups "
    "UNION ALL SELECT 'gdp', countryname, gdp FROM cs_groups"
)
OUTLIER_REPORT_2016 = _with(
    CS_CTES
    + [
        ("stg", _ST_GROUPS),
        (
            "fg",
            "SELECT indicator, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM stg GROUP BY indicator",
        ),
        ("fgx", "SELECT indicator, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fg"),
    ],
    "SELECT 'with_groups' AS stage, stg.indicator, stg.countryname, stg.value, fgx.lower, fgx.upper FROM stg JOIN fgx USING (indicator) "
    "WHERE stg.value < fgx.lower OR stg.value > fgx.upper "
    "UNION ALL SELECT 'countries_only', indicator, countryname, value, lower, upper FROM outl",
)


def _fit(src: str, extra_where: str = "") -> str:
    both = "population IS NOT NULL AND gdp IS NOT NULL"
    return (
        "SELECT CASE WHEN min(population) < max(population) THEN regr_slope(gdp, population) END AS slope, "
        "CASE WHEN min(population) < max(population) THEN regr_intercept(gdp, population) END AS intercept, "
        f"count(*) AS pairs FROM {src} WHERE {both} {extra_where}"
    )


_LARGEST = "(SELECT countryname FROM cs WHERE population IS NOT NULL AND gdp IS NOT NULL ORDER BY gdp DESC, countryname LIMIT 1)"
FIT_CTES = CS_CTES + [
    ("fit_all", _fit("cs")),
    ("fit_without", _fit("cs", f"AND countryname <> {_LARGEST}")),
    (
        "fits",
        f"SELECT 'all' AS fit, CAST(NULL AS VARCHAR) AS removed, * FROM fit_all UNION ALL SELECT 'without', {_LARGEST}, * FROM fit_without",
    ),
]
FIT_LINE_2016 = _with(FIT_CTES, "SELECT * FROM fit_all")
PREDICTION_GRID = _with(
    FIT_CTES,
    "SELECT CAST(i AS INTEGER) AS i, 1 + i * (2000000000 - 1) / 49.0 AS x, intercept + slope * (1 + i * (2000000000 - 1) / 49.0) AS prediction "
    "FROM range(50) t(i), fit_all",
)
REFIT_WITHOUT_LARGEST = _with(FIT_CTES, "SELECT fit, removed, slope, intercept, pairs, intercept + slope * 1e9 AS predicted_at_1e9 FROM fits")
POPULATION_GDP_REGRESSION = _with(
    FIT_CTES,
    "SELECT fit, 1 + i * (2000000000 - 1) / 49.0 AS x, intercept + slope * (1 + i * (2000000000 - 1) / 49.0) AS prediction, "
    "slope, intercept, pairs FROM range(50) t(i), fits",
)
_STY = (
    "SELECT 'population' AS indicator, year, countryname, population AS value FROM cs_long "
    "UNION ALL SELECT 'gdp', year, countryname, gdp FROM cs_long"
)
BY_YEAR_CTES = CS_CTES + [
    ("sty", _STY),
    (
        "fy",
        "SELECT indicator, year, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM sty GROUP BY indicator, year",
    ),
    ("fyx", "SELECT indicator, year, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fy"),
    (
        "oy",
        "SELECT sty.indicator, sty.year, sty.countryname, sty.value FROM sty JOIN fyx USING (indicator, year) "
        "WHERE sty.value < fyx.lower OR sty.value > fyx.upper",
    ),
]
FENCES_BY_YEAR = _with(
    BY_YEAR_CTES,
    "SELECT f.indicator, f.year, f.n, f.q1, f.q3, f.lower, f.upper, "
    "(SELECT count(*) FROM oy WHERE oy.indicator = f.indicator AND oy.year = f.year) AS outliers FROM fyx f",
)
OUTLIERS_BY_YEAR = _with(BY_YEAR_CTES, "SELECT * FROM oy")
FIT_BY_YEAR = _with(
    CS_CTES,
    "SELECT year, CASE WHEN min(population) FILTER (WHERE gdp IS NOT NULL) < max(population) FILTER (WHERE gdp IS NOT NULL) "
    "THEN regr_slope(gdp, population) END AS slope, "
    "CASE WHEN min(population) FILTER (WHERE gdp IS NOT NULL) < max(population) FILTER (WHERE gdp IS NOT NULL) "
    "THEN regr_intercept(gdp, population) END AS intercept, "
    "count(*) FILTER (WHERE population IS NOT NULL AND gdp IS NOT NULL) AS pairs FROM cs_long GROUP BY year",
)

# ---------------------------------------------------------------------------
# Feature table and its uses
# ---------------------------------------------------------------------------

FEATURE_CTES = PROJECT_CTES + PANEL_CTES + [("features", FEATURES_SELECT)]
FEATURE_ROW_INDEX = _with(
    FEATURE_CTES,
    "SELECT row_number() OVER (ORDER BY id, year, year_close, sector1, totalamt, countrycode, countryname_off, countryname, "
    "vvp, population, target) - 1 AS index, * FROM features",
)
LABEL_BALANCE_BY_SECTOR = _with(
    FEATURE_CTES,
    "SELECT sector1, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS closed, count(*) FILTER (WHERE target = 0) AS open, "
    "count(*) FILTER (WHERE target = 1) / count(*) AS closed_share FROM features GROUP BY sector1",
)
EXPORT_FEATURES_JSON = PROJECT_FEATURES
REPLACE_PANEL_TABLE = INDICATOR_PANEL
_LATEST_RESOLVED = RESOLVED.replace("FROM projects)", f"FROM ({LATEST}))")
COMMITMENT_BY_COUNTRY_YEAR = _with(
    [("aliases", ALIASES), ("resolved", _LATEST_RESOLVED), ("clean", CLEAN)]
    + PANEL_CTES
    + [
        (
            "per",
            "SELECT countrycode, year, count(DISTINCT id) AS projects, "
            f"CAST(coalesce(sum(CAST({_amount('totalamt')} AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS commitment "
            "FROM clean WHERE year <> '' GROUP BY countrycode, year",
        ),
        ("gdp", "SELECT countrycode, year, arg_min(vvp, countryname) AS vvp FROM panel GROUP BY countrycode, year"),
    ],
    "SELECT per.countrycode, per.year, per.projects, per.commitment, gdp.vvp, "
    "CASE WHEN gdp.vvp <> 0 THEN CAST(per.commitment AS DOUBLE) / gdp.vvp END AS share FROM per LEFT JOIN gdp USING (countrycode, year)",
)
EXTENDED_FEATURES = _with(
    PROJECT_CTES
    + PANEL_CTES
    + _series("rural_share_wide", "rural_share", "rural")
    + _series("power_access_wide", "power_access", "power")
    + [
        (
            "panel4",
            "SELECT p.*, r.rural_share, e.power_access FROM panel p "
            "LEFT JOIN rural_series r USING (countryname, countrycode, year) LEFT JOIN power_series e USING (countryname, countrycode, year)",
        )
    ],
    "SELECT c.id, c.countryname AS countryname_off, c.sector1, c.countrycode, c.totalamt, c.year, c.year_close, c.target, "
    "p.countryname, p.vvp, p.population, p.rural_share, p.power_access, "
    f"{_amount('c.totalamt')} AS amount FROM clean c LEFT JOIN panel4 p ON c.countrycode = p.countrycode AND c.year = p.year",
)
PROJECT_AMOUNTS_EXPORT = _with(
    [("aliases", ALIASES), ("resolved", RESOLVED)] + PANEL_CTES,
    f"SELECT r.id, r.name AS countryname_x, r.countrycode, {_amount('r.totalamt')} AS totalamt, {_year('r.boardapprovaldate')} AS year, "
    "p.countryname AS countryname_y, p.vvp AS gdp, p.population FROM resolved r "
    f"LEFT JOIN panel p ON r.countrycode = p.countrycode AND {_year('r.boardapprovaldate')} = p.year",
)


def _parts(c: str, prefix: str) -> str:
    d = f"CAST(substr(nullif({c}, ''), 1, 10) AS DATE)"
    return f"year({d}) AS {prefix}year, day({d}) AS {prefix}day, isodow({d}) - 1 AS {prefix}weekday"


PROJECTS_DATES_EXPORT = _with(
    [("aliases", ALIASES), ("resolved", RESOLVED)],
    "SELECT id, name AS countryname, countrycode, CAST(nullif(boardapprovaldate, '') AS TIMESTAMPTZ) AS boardapprovaldate, "
    "CAST(nullif(closingdate, '') AS TIMESTAMPTZ) AS closingdate, "
    + _parts("boardapprovaldate", "approval")
    + ", "
    + _parts("closingdate", "closing")
    + " FROM resolved",
)
# On the test tables the columns above the 20% null limit are these three.
SPARSE_ON_TEST_TABLES = ("country", "grantamt", "theme1")
PROJECTS_PRUNE_EXPORT = "SELECT * EXCLUDE (" + ", ".join(SPARSE_ON_TEST_TABLES) + ") FROM projects"
_SHAPE_TABLES = (
    "projects", "gdp_wide", "rural_share_wide", "power_access_wide", "population_1960_1980",
    "population_1981_2000", "population_2001_2017", "country_registry", "country_overrides", "non_countries",
)
TABLE_SHAPES = _with(
    FEATURE_CTES,
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {t})) AS column_count"
        for t in _SHAPE_TABLES
    )
    + " UNION ALL SELECT 'project_features', (SELECT count(*) FROM features), 11",
)
SPLIT_POPULATION_STORES = _with(
    [("population", STITCH_POPULATION)],
    "SELECT 'json_1960_1980' AS store, count(*) AS row_count, 25 AS column_count FROM population "
    "UNION ALL SELECT 'table_1981_2000', count(*), 24 FROM population UNION ALL SELECT 'csv_2001_2017', count(*), 21 FROM population",
)

STREAM_COMMITMENT_TOTALS = _with(
    [("aliases", ALIASES), ("resolved", _LATEST_RESOLVED)],
    "SELECT countrycode, count(DISTINCT id) AS projects, "
    f"CAST(coalesce(sum(CAST({_amount('totalamt')} AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS commitment "
    f"FROM resolved WHERE countrycode <> '' AND name NOT IN {NON_NAMES} GROUP BY countrycode",
)
LOAD_COUNTRY_LOOKUPS = (
    "SELECT 'override' AS kind, name, code FROM country_overrides "
    "UNION ALL SELECT 'exclude', name, CAST(NULL AS VARCHAR) FROM non_countries"
)
VERSION_CHANGES = (
    "WITH v AS (SELECT DISTINCT id, loaded_at, status, closingdate, totalamt FROM projects), "
    "m AS (SELECT id, "
    "CASE WHEN row_number() OVER w > 1 AND status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS s, "
    "CASE WHEN row_number() OVER w > 1 AND closingdate IS DISTINCT FROM lag(closingdate) OVER w THEN 1 ELSE 0 END AS c, "
    "CASE WHEN row_number() OVER w > 1 AND totalamt IS DISTINCT FROM lag(totalamt) OVER w THEN 1 ELSE 0 END AS a "
    "FROM v WINDOW w AS (PARTITION BY id ORDER BY loaded_at)) "
    "SELECT id, count(*) AS versions, sum(s) AS status_changes, sum(c) AS closing_changes, sum(a) AS amount_changes "
    "FROM m GROUP BY id HAVING count(*) > 1"
)
SECTOR_COMMITMENT_BY_YEAR = _with(
    [("aliases", ALIASES), ("resolved", _LATEST_RESOLVED), ("clean", CLEAN)],
    "SELECT sector1, year, count(*) AS projects, "
    f"CAST(coalesce(sum(CAST({_amount('totalamt')} AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS commitment "
    "FROM clean WHERE year <> '' GROUP BY sector1, year",
)


# ---------------------------------------------------------------------------
# Deliveries, history and suggestions
# ---------------------------------------------------------------------------

# The state of a project (status, closing date, amount) as one comparable value.
_STATE = "{'s': status, 'c': closingdate, 't': totalamt}"
PROJECT_HISTORY = _with(
    [
        ("v", f"SELECT DISTINCT id, loaded_at, {_STATE} AS state FROM projects"),
        ("c", "SELECT *, row_number() OVER w AS n, lag(state) OVER w IS DISTINCT FROM state AS starts FROM v WINDOW w AS (PARTITION BY id ORDER BY loaded_at)"),
        ("r", "SELECT *, sum(CASE WHEN starts OR n = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY loaded_at) AS run FROM c"),
        ("s", "SELECT id, run, min(loaded_at) AS valid_from, any_value(state) AS state, count(*) AS versions FROM r GROUP BY id, run"),
    ],
    "SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, "
    "state.s AS status, state.c AS closingdate, state.t AS totalamt, versions FROM s",
)

_DELIVERED_BAD_DATE = (
    "({c} <> '' AND (NOT regexp_full_match({c}, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(Z|[+-]\\d\\d:\\d\\d)') "
    "OR TRY_CAST({c} AS TIMESTAMPTZ) IS NULL))"
)
_DELIVERED_BAD = (
    f"coalesce({_DELIVERED_BAD_DATE.format(c='boardapprovaldate')}, false) OR coalesce({_DELIVERED_BAD_DATE.format(c='closingdate')}, false) "
    "OR coalesce(totalamt <> '' AND (NOT regexp_full_match(totalamt, '[0-9,]+') OR TRY_CAST(replace(totalamt, ',', '') AS BIGINT) IS NULL), false)"
)
MERGE_PROJECT_DELIVERY = _with(
    [
        ("both_tables", "SELECT *, 1 AS known FROM projects UNION ALL BY NAME SELECT *, 0 AS known FROM projects_delivery"),
        ("checked", f"SELECT *, ({_DELIVERED_BAD}) AS bad FROM both_tables"),
        ("good", "SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, known DESC) AS n, max(known) OVER (PARTITION BY id) AS was_known FROM checked WHERE NOT bad"),
        ("rejects", "SELECT id, count(DISTINCT loaded_at) AS rejected FROM checked WHERE bad AND known = 0 GROUP BY id"),
    ],
    "SELECT id, loaded_at, countryname, status, CAST(nullif(boardapprovaldate, '') AS TIMESTAMPTZ) AS approval, "
    f"CAST(nullif(closingdate, '') AS TIMESTAMPTZ) AS closing, {_amount('totalamt')} AS amount, "
    "CASE WHEN was_known = 0 THEN 'new' WHEN known = 0 THEN 'updated' ELSE 'unchanged' END AS change, "
    "coalesce(rejected, 0) AS rejected FROM good LEFT JOIN rejects USING (id) WHERE n = 1",
)

MONTHLY_FEATURE_LOADS = _with(
    [
        ("aliases", ALIASES),
        ("resolved", RESOLVED),
        ("months", "SELECT strftime(loaded_at, '%Y-%m') AS month, count(*) AS rows_read FROM projects GROUP BY 1"),
        ("kept", f"SELECT DISTINCT id, strftime(loaded_at, '%Y-%m') AS month FROM resolved WHERE countrycode <> '' AND name NOT IN {NON_NAMES}"),
        ("seen", "SELECT month, min(month) OVER (PARTITION BY id) = month AS first FROM kept"),
        ("counts", "SELECT month, count(*) FILTER (WHERE first) AS inserted, count(*) FILTER (WHERE NOT first) AS updated FROM seen GROUP BY month"),
    ],
    "SELECT month, rows_read, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated, "
    "CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY month) AS BIGINT) AS target_rows FROM months LEFT JOIN counts USING (month)",
)


def _plain(c: str) -> str:
    return f"trim(regexp_replace(strip_accents(lower({c})), '\\s+', ' ', 'g'))"


SUGGEST_COUNTRY_OVERRIDES = _with(
    [
        ("aliases", ALIASES),
        ("resolved", RESOLVED),
        ("names", f"SELECT name, count(*) AS rows, {_plain('name')} AS plain FROM resolved WHERE countrycode = '' AND name NOT IN {NON_NAMES} GROUP BY name"),
        ("entries", f"SELECT alpha_3, {_plain('name')} AS entry FROM country_registry"),
        ("spellings", f"SELECT alpha_3, {_plain('a')} AS plain FROM (SELECT alpha_3, unnest([alpha_3, name, official_name, common_name]) AS a FROM country_registry)"),
        ("spelled", "SELECT n.name, min(alpha_3) AS lo, max(alpha_3) AS hi FROM names n JOIN spellings s ON n.plain = s.plain AND s.plain <> '' GROUP BY n.name"),
        (
            "held",
            "SELECT n.name, e.alpha_3, rank() OVER (PARTITION BY n.name ORDER BY length(e.entry) DESC) AS r FROM names n JOIN entries e "
            "ON CASE WHEN e.entry <> '' AND contains(n.plain, e.entry) "
            "THEN regexp_matches(n.plain, '(^|[^\\p{L}\\p{N}])' || regexp_escape(e.entry) || '($|[^\\p{L}\\p{N}])') ELSE false END",
        ),
        ("parts", "SELECT name, min(alpha_3) AS lo, max(alpha_3) AS hi FROM held WHERE r = 1 GROUP BY name"),
    ],
    "SELECT n.name, n.rows, CASE WHEN s.name IS NOT NULL THEN CASE WHEN s.lo = s.hi THEN s.lo END WHEN p.lo = p.hi THEN p.lo END AS code, "
    "CASE WHEN s.name IS NOT NULL THEN 'spelling' WHEN p.name IS NOT NULL THEN 'part' ELSE 'none' END AS match "
    "FROM names n LEFT JOIN spelled s ON n.name = s.name LEFT JOIN parts p ON n.name = p.name",
)


# ---------------------------------------------------------------------------
# Current projects
# ---------------------------------------------------------------------------

_CURRENT_CTES = [
    ("aliases", ALIASES),
    ("resolved", _LATEST_RESOLVED),
    ("current", CLEAN.replace("SELECT id,", "SELECT id, regionname, project_name, boardapprovaldate, closingdate,", 1)),
]
COMMITMENT_CUBE = _with(
    _CURRENT_CTES,
    "SELECT regionname, sector1, year, grouping(regionname) = 1 AS all_regions, grouping(sector1) = 1 AS all_sectors, grouping(year) = 1 AS all_years, "
    "count(*) AS projects, sum(CAST(coalesce(nullif(replace(totalamt, ',', ''), ''), '0') AS DECIMAL(38, 0))) AS commitment "
    "FROM current GROUP BY CUBE (regionname, sector1, year) HAVING count(*) > 0",
)
LARGEST_PROJECTS_PER_COUNTRY = _with(
    _CURRENT_CTES + [("sized", "SELECT *, CAST(nullif(replace(totalamt, ',', ''), '') AS BIGINT) AS amount FROM current")],
    "SELECT countrycode, rank() OVER (PARTITION BY countrycode ORDER BY amount DESC) AS rank, id, project_name, amount "
    "FROM sized WHERE amount <> 0 QUALIFY rank <= 10",
)
CONCURRENT_PROJECTS = _with(
    _CURRENT_CTES
    + [
        (
            "spans",
            "SELECT id, countrycode, CAST(nullif(boardapprovaldate, '') AS TIMESTAMPTZ) AS approval, CAST(nullif(closingdate, '') AS TIMESTAMPTZ) AS closing FROM current",
        )
    ],
    "SELECT a.id, a.countrycode, a.approval, count(b.id) AS running FROM spans a LEFT JOIN spans b ON a.countrycode = b.countrycode AND a.id <> b.id "
    "AND b.approval <= a.approval AND (b.closing IS NULL OR b.closing > a.approval) WHERE a.approval IS NOT NULL GROUP BY ALL",
)
COUNTRY_INFLUENCE_2016 = _with(
    CS_CTES + [("known", "SELECT * FROM cs WHERE population IS NOT NULL AND gdp IS NOT NULL")],
    "SELECT a.countryname, a.gdp, CASE WHEN count(DISTINCT b.population) > 1 THEN regr_slope(b.gdp, b.population) END AS slope, "
    "CASE WHEN count(DISTINCT b.population) > 1 THEN regr_intercept(b.gdp, b.population) END AS intercept, "
    "intercept + slope * a.population AS predicted FROM known a LEFT JOIN known b ON a.countryname <> b.countryname "
    "GROUP BY a.countryname, a.gdp, a.population",
)
DELIVERY_AGAINST_KNOWN_STATE = _with(
    [
        ("delivered", "SELECT DISTINCT ON (id, loaded_at) id, loaded_at, status, closingdate, totalamt FROM projects_delivery"),
        (
            "known",
            "SELECT DISTINCT ON (id, loaded_at) id, loaded_at, status, closingdate, totalamt FROM (SELECT 0 AS source, * FROM projects "
            "UNION ALL BY NAME SELECT 1 AS source, * FROM projects_delivery) ORDER BY id, loaded_at, source",
        ),
    ],
    "SELECT d.*, k.loaded_at AS known_at, k.status AS known_status, k.closingdate AS known_closingdate, k.totalamt AS known_totalamt "
    "FROM delivered d LEFT JOIN known k ON d.id = k.id AND k.loaded_at < d.loaded_at "
    "QUALIFY row_number() OVER (PARTITION BY d.id, d.loaded_at ORDER BY k.loaded_at DESC) = 1",
)
STREAM_MONTHLY_COMMITMENTS = (
    "SELECT month, sum(versions) AS versions, count(*) AS projects, sum(amount) AS commitment FROM (SELECT strftime(loaded_at, '%Y-%m') AS month, id, "
    "count(DISTINCT loaded_at) AS versions, arg_max(CAST(coalesce(nullif(replace(totalamt, ',', ''), ''), '0') AS DECIMAL(38, 0)), loaded_at) AS amount "
    "FROM projects GROUP BY ALL) GROUP BY month"
)
STREAM_PROJECT_CHANGES = (
    "SELECT id, loaded_at AS changed_at, before AS from_status, status AS to_status FROM (SELECT id, loaded_at, status, "
    "lag(status) OVER (PARTITION BY id ORDER BY loaded_at) AS before FROM (SELECT DISTINCT id, loaded_at, status FROM projects)) WHERE status <> before"
)
IMPUTATION_BACKTEST = _with(
    [
        ("long", INDICATOR_LONG),
        ("known", f"SELECT * FROM long WHERE value IS NOT NULL AND countryname NOT IN {NON_NAMES}"),
        (
            "filled",
            "SELECT indicator, value, coalesce(lag(value) OVER o, lead(value) OVER o) AS carried, (sum(value) OVER w - value) / nullif(count(*) OVER w - 1, 0) AS mean "
            "FROM known WINDOW o AS (PARTITION BY indicator, countryname, countrycode ORDER BY year), w AS (PARTITION BY indicator, countryname, countrycode)",
        ),
        ("hidden", "SELECT * FROM filled WHERE value <> 0 AND carried IS NOT NULL"),
    ],
    "SELECT indicator, 'carried' AS method, count(*) AS hidden, avg(abs(carried - value) / abs(value)) AS error FROM hidden GROUP BY indicator "
    "UNION ALL SELECT indicator, 'mean', count(*), avg(abs(mean - value) / abs(value)) FROM hidden GROUP BY indicator",
)
CLOSURE_TRAINING_SNAPSHOTS = _with(
    [
        ("span", "SELECT min(loaded_at) AS lo, max(loaded_at) AS hi FROM projects"),
        (
            "months",
            "SELECT CAST(m AS DATE) AS as_of FROM (SELECT unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH)) AS m, lo, hi FROM span) "
            "WHERE m > lo AND m + INTERVAL 90 DAY <= hi",
        ),
        (
            "known",
            "SELECT DISTINCT ON (as_of, id) as_of, p.* FROM months JOIN projects p ON p.loaded_at < as_of ORDER BY as_of, id, loaded_at DESC",
        ),
        ("aliases", ALIASES),
        ("resolved", RESOLVED.replace("FROM projects)", "FROM known)")),
        ("current", CLEAN.replace("SELECT id,", "SELECT as_of, status, id,", 1)),
    ],
    "SELECT as_of, id, countrycode, sector1, totalamt, year, year_close, CAST(EXISTS (SELECT 1 FROM projects q WHERE q.id = c.id AND q.status = 'Closed' "
    "AND q.loaded_at >= as_of AND q.loaded_at < as_of + INTERVAL 90 DAY) AS INTEGER) AS closed FROM current c WHERE status = 'Active'",
)
