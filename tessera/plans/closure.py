"""Which projects close: a model learned from the feature table, and training rows without hindsight."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.jobs import feature_upsert_rows
from tessera.plans.projects import LOAD_TIME, clean
from tessera.session import run_dir
from tessera.sources.snapshots import latest_per_key
from tessera.sources.tables import Sources

# What the model sees of a project, each as a category: missing and unseen values need no special case,
# and numbers count by their order of magnitude.
CATEGORIES = {
    "in_country": "coalesce(countrycode, '')",
    "in_sector": "coalesce(sector1, '')",
    "in_year": "coalesce(year, '')",
    "in_amount": "cast(length(replace(coalesce(totalamt, ''), ',', '')) as string)",
    "in_gdp": "coalesce(cast(floor(log10(vvp)) as string), '')",
    "in_population": "coalesce(cast(floor(log10(population)) as string), '')",
}
HASHED_FEATURES = 1 << 16
# Shrinks the weights of rare categories towards no effect.
PENALTY = 5e-4


def fit_closure_model(projects: DataFrame) -> PipelineModel:
    """Learn the probability that ``target`` is 1 from rows of the feature table."""
    if projects.isEmpty():
        raise ValueError("no projects to learn from")
    categories = ", ".join(f"{sql} AS {name}" for name, sql in CATEGORIES.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {categories} FROM __THIS__"),
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(labelCol="target", family="binomial", regParam=PENALTY, standardization=False, probabilityCol="chances"),
    ]
    return Pipeline(stages=stages).fit(projects)


def closure_probability(projects: DataFrame, model: PipelineModel) -> DataFrame:
    """``projects`` with the ``probability`` that each has a closing date."""
    scored = model.transform(projects).withColumn("probability", vector_to_array("chances")[1])
    return scored.select(*projects.columns, "probability")


def closure_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn which projects have a closing date, save the model, and score every project.

    Projects whose id ends in 0 or 5 are held out from learning. The model is saved at ``model_dir``
    (default: a new folder) and scored from there, as ``PipelineModel.load`` and
    ``closure_probability`` do for later projects.
    """
    root = run_dir(spark, "closure_model")
    rows = latest_per_key(feature_upsert_rows(Sources(spark, source_dir)), "project_id_alt", "_loaded_at")
    rows.withColumn("held_out", F.col("project_id_alt").rlike(r"[05]\z")).write.parquet(f"{root}/projects")
    projects = spark.read.parquet(f"{root}/projects")
    path = model_dir or f"{root}/model"
    fit_closure_model(projects.where("not held_out")).save(path)
    scored = closure_probability(projects, PipelineModel.load(path))
    return scored.select("project_id_alt", "held_out", "target", "probability")


# A project counts as closed if it is reported so within this many days.
CLOSING_DAYS = 90


def training_months(earliest: dt.datetime, latest: dt.datetime, days: int = CLOSING_DAYS) -> list[dt.date]:
    """The first days of months that have rows before them and ``days`` of rows after them."""
    month, found = dt.datetime(earliest.year, earliest.month, 1), []
    while month + dt.timedelta(days=days) <= latest:
        if month > earliest:
            found.append(month.date())
        month = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    return found


def closure_training_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every active project as it was known at the start of each month, and whether it closed within 90 days.

    Nothing that was loaded later enters a row, except for its label. Each version of a project is
    repeated for the months in which it was the newest, so no month scans the table again.
    """
    s = Sources(spark, source_dir)
    ends = s.projects.agg(F.min(LOAD_TIME), F.max(LOAD_TIME)).first()
    months = training_months(*ends) if ends[0] else []
    back = Window.partitionBy("id").orderBy(F.desc(LOAD_TIME))
    after = back.rowsBetween(Window.unboundedPreceding, -1)
    versions = s.projects.dropDuplicates(["id", LOAD_TIME]).withColumns(
        {"_until": F.lag(LOAD_TIME).over(back), "_closed": F.min(F.when(F.col("status") == "Closed", F.col(LOAD_TIME))).over(after)}
    )
    cleaned = clean(s, versions.where("status = 'Active'"), keep=[LOAD_TIME, "_until", "_closed"])
    midnight = lambda month: month.cast("timestamp_ntz")
    known = lambda month: (midnight(month) > F.col(LOAD_TIME)) & (F.col("_until").isNull() | (F.col("_until") >= midnight(month)))
    dated = cleaned.withColumn("as_of", F.explode(F.filter(F.array(*map(F.lit, months)).cast("array<date>"), known)))
    closed = F.col("_closed") < midnight(F.date_add("as_of", CLOSING_DAYS))
    return dated.select("as_of", "id", "countrycode", "sector1", "totalamt", "year", "year_close", F.coalesce(closed, F.lit(False)).cast("int").alias("closed"))
