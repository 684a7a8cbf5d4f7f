"""Jobs whose result is not fixed exactly: approximate counts and quantiles against the
exact ones, one-hot matrices against a brute-force count, and the loads against the
feature table."""

import os

from pyspark.sql import functions as F

from tessera.plans import analysis, features, jobs, projects, reference_sql as sql
from tests.compare import diff, duck_connection


def _folder(data_dir, scale="sf0.01"):
    return os.path.join(data_dir, scale)


def test_approx_projects_per_country(spark, data_dir):
    folder = _folder(data_dir)
    exact = {r[0]: r for r in duck_connection(folder).sql(sql.PROJECTS_PER_COUNTRY).fetchall()}
    got = {r["countrycode"]: r for r in projects.approx_projects_per_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for code, r in got.items():
        e = exact[code]
        assert r["rows"] == e[1]
        for i, k in ((2, "projects"), (3, "names")):
            tol = 1 if e[i] < 20 else 0.05 * e[i]
            assert abs(r[k] - e[i]) <= tol, (code, k, r[k], e[i])


def test_approx_sector_cardinality(spark, data_dir):
    folder = _folder(data_dir)
    exact = {r[0]: r for r in duck_connection(folder).sql(sql.SECTOR_CARDINALITY).fetchall()}
    for r in projects.approx_sector_cardinality(spark, folder).collect():
        e = exact[r["stage"]]
        assert abs(r["distinct_values"] - e[1]) <= 0.05 * e[1]
        assert abs(r["null_pct"] - e[2]) < 1e-9


def test_approx_fences_rank_error(spark, data_dir):
    folder = _folder(data_dir)
    con = duck_connection(folder)
    values = {}
    for ind, year, v in con.sql(
        sql._with(sql.BY_YEAR_CTES, "SELECT indicator, year, value FROM sty WHERE value IS NOT NULL")
    ).fetchall():
        values.setdefault((ind, year), []).append(v)
    for r in analysis.approx_fences_by_year(spark, folder).collect():
        vals = sorted(values.get((r["indicator"], r["year"]), []))
        assert r["n"] == len(vals)
        if not vals:
            assert r["q1"] is None
            continue
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            target = (len(vals) - 1) * p
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * len(vals))
        assert abs(r["lower"] - (r["q1"] - 1.5 * (r["q3"] - r["q1"]))) <= 1e-6 * abs(r["q3"]) + 1e-6


def test_one_hot_matrix_counts(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    m = features.feature_matrix_one_hot(spark, folder)
    sectors = [c for c in m.columns if c not in ("id", "amount", "year", "vvp", "population", "target")]
    total = m.select(sum(F.col(f"`{c}`") for c in sectors).alias("ones")).groupBy("ones").count().collect()
    assert {r["ones"] for r in total} <= {0, 1}
    f = features.project_features(spark, folder)
    expect = {r["sector1"]: r["count"] for r in f.where("sector1 <> ''").groupBy("sector1").count().collect()}
    got = m.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in sectors]).first().asDict()
    assert got == expect


def test_sector_dummies_one_per_known_sector(spark, data_dir):
    folder = _folder(data_dir, "odd")
    m = features.sector_dummy_features(spark, folder)
    sectors = [c for c in m.columns if c not in ("id", "loaded_at", "totalamt", "year")]
    ones = m.select(sum(F.col(f"`{c}`") for c in sectors).alias("ones")).groupBy("ones").count().collect()
    assert {r["ones"] for r in ones} <= {0, 1}
    assert m.count() == spark.read.parquet(f"{folder}/projects.parquet").count()


def test_append_rows_are_the_features(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    got = jobs.feature_etl_append(spark, folder)
    n = got.count()
    assert sorted(r[0] for r in got.select("index").collect()) == list(range(n))
    assert diff(got.drop("index"), duck_connection(folder), sql.PROJECT_FEATURES) is None


_UPSERT_SQL = sql._with(
    sql.PROJECT_CTES[:2]
    + [("clean", sql.CLEAN.replace("SELECT id,", "SELECT id, loaded_at,"))]
    + sql.PANEL_CTES,
    "SELECT c.id AS project_id_alt, c.countryname AS countryname_off, p.countryname, c.countrycode, c.sector1, c.year, "
    "c.year_close, c.totalamt, p.vvp, p.population, c.target FROM (SELECT * FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM clean) WHERE rn = 1) c "
    "LEFT JOIN panel p ON c.countrycode = p.countrycode AND c.year = p.year",
)


def test_upsert_and_incremental_match_latest_rows(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    con = duck_connection(folder)
    full = jobs.feature_etl_upsert(spark, folder)
    assert diff(full.drop("id"), con, _UPSERT_SQL) is None
    inc = jobs.incremental_feature_upsert(spark, folder)
    assert diff(inc.drop("id"), con, _UPSERT_SQL) is None
    ids = [r[0] for r in inc.select("id").collect()]
    assert len(ids) == len(set(ids))
