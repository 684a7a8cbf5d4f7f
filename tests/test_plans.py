"""Plan checks: the jobs stay on built-in expressions and prune their scans."""

import io
import os
from contextlib import redirect_stdout

from tessera.plans import analysis, features, indicators, projects

# Jobs that compare the spelling of names.
SPELLING_JOBS = ("suggest_country_overrides",)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (features.project_features, indicators.gdp_series_reference_fill, analysis.fences_by_year, projects.resolve_country_codes):
        text = _plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_projects_scan_is_pruned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = _plan(projects.closure_labels(spark, folder))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and "project_name" not in scan[0]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, features.project_features(spark, folder).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, features.project_features(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_no_cross_joins_or_python_in_any_job(spark, data_dir):
    from tessera.__main__ import available_jobs
    from tessera.plans import jobs as sink_jobs

    folder = os.path.join(data_dir, "sf0.001")
    for name, job in sorted(available_jobs().items()):
        if job.__module__ == sink_jobs.__name__:
            continue  # the sink jobs write while they run; their plans are covered by the jobs they wrap
        text = _plan(job(spark, folder))
        python = ("BatchEvalPython", "ArrowEvalPython")
        if name in SPELLING_JOBS:
            # Spark has no function for canonical decomposition; it runs on distinct names, so above their aggregation.
            assert text.index("ArrowEvalPython") < text.index("HashAggregate")
            python = python[:1]
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", *python):
            assert bad not in text, (name, bad)


def test_results_do_not_depend_on_the_broadcast_budget(spark, data_dir, monkeypatch):
    from tessera.operators import lookup

    folder = os.path.join(data_dir, "odd")
    picked = (features.project_features, features.extended_features, features.commitment_by_country_year)
    want = [sorted(map(tuple, job(spark, folder).collect()), key=str) for job in picked]
    monkeypatch.setattr(lookup, "BROADCAST_BUDGET_BYTES", 0)
    for job, rows in zip(picked, want):
        assert sorted(map(tuple, job(spark, folder).collect()), key=str) == rows
