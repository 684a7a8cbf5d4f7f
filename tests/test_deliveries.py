"""Deliveries, monthly loads, code suggestions and the closure model on rows made up for the tests."""

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.plans.closure import closure_model, closure_probability, fit_closure_model
from tessera.plans.jobs import feature_etl_upsert, read_target
from tessera.plans.projects import project_history
from tessera.plans.suggestions import suggest_codes
from tessera.sources.tables import PROJECTS_SCHEMA


def day(n):
    return dt.datetime(2020, 1, n)


def projects(spark, rows):
    """Projects from (id, day, status, approval, closing, amount)."""
    full = [
        {"id": i, "loaded_at": day(d), "countryname": "X", "status": s, "boardapprovaldate": a, "closingdate": c, "totalamt": t}
        for i, d, s, a, c, t in rows
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in PROJECTS_SCHEMA.names) for r in full], PROJECTS_SCHEMA)


def test_history_spans(spark, scratch):
    rows = [("a", 1, "x", None, None, "1"), ("a", 2, "x", "new", None, "1"), ("a", 2, "x", "new", None, "1"), ("a", 3, "y", None, None, "1"), ("a", 4, "x", None, None, "1")]
    projects(spark, rows).write.parquet(f"{scratch}/s/projects.parquet")
    got = sorted(map(tuple, project_history(spark, f"{scratch}/s").collect()))
    assert got == [
        ("a", day(1), day(3), "x", None, "1", 2),
        ("a", day(3), day(4), "y", None, "1", 1),
        ("a", day(4), None, "x", None, "1", 1),
    ]


def test_code_suggestions(spark):
    registry = spark.createDataFrame(
        [("CIV", "Côte d'Ivoire", None, None), ("GIN", "Guinea", None, None), ("GNB", "Guinea-Bissau", None, None), ("AAA", "Twin", None, None), ("BBB", "TWÍN", None, None), ("PAR", "Isle (Upper)", None, None)],
        "alpha_3 string, name string, official_name string, common_name string",
    )
    expected = {
        " COTE  d'ivoire": ("CIV", "spelling"),
        "Republic of Guinea-Bissau": ("GNB", "part"),
        "Guineas": (None, "none"),
        "Twín ": (None, "spelling"),
        "Old Twin": (None, "part"),
        "The Isle (Upper) and more": ("PAR", "part"),
        "The Isle Upper": (None, "none"),
        " ": (None, "none"),
        "": (None, "none"),
        "--": (None, "none"),
    }
    names = spark.createDataFrame([(n,) for n in expected], "name string")
    assert {r["name"]: (r["code"], r["match"]) for r in suggest_codes(names, registry, 6).collect()} == expected


def test_closure_model_beats_the_share(spark, data_dir, scratch):
    scored = closure_model(spark, os.path.join(data_dir, "sf0.01"), f"{scratch}/model").collect()
    learned = [r["target"] for r in scored if not r["held_out"]]
    share = sum(learned) / len(learned)
    held = [r for r in scored if r["held_out"]]
    loss = lambda chance: -sum(math.log(chance(r) if r["target"] else 1 - chance(r)) for r in held) / len(held)
    assert loss(lambda r: r["probability"]) < 0.95 * loss(lambda r: share)
    # A later project with nothing known, and one of an unseen country, are scored as well.
    later = spark.createDataFrame([(None,) * 6, ("new", "new", "1,000", "1999", 0.0, float("nan"))], "countrycode string, sector1 string, totalamt string, year string, vvp double, population double")
    chances = [r["probability"] for r in closure_probability(later, PipelineModel.load(f"{scratch}/model")).collect()]
    assert len(chances) == 2 and all(0 <= c <= 1 for c in chances)


def test_closure_model_of_one_kind(spark):
    rows = spark.createDataFrame([("A", "s", "1", "1999", 1.0, 1.0)] * 3, "countrycode string, sector1 string, totalamt string, year string, vvp double, population double")
    for target in (0, 1):
        known = rows.withColumn("target", F.lit(target))
        assert {round(r["probability"], 3) for r in closure_probability(rows, fit_closure_model(known)).collect()} == {float(target)}
    with pytest.raises(ValueError):
        fit_closure_model(known.limit(0))
