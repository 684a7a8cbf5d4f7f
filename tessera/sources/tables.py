"""The source tables of the feature jobs, from a folder of parquet files or given as DataFrames."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tessera.operators.reshape import WIDE_KEYS, YEAR_COLUMN, stitch_shards

# The tables a source folder holds, one parquet file or folder each.
SOURCE_TABLES = (
    "projects",
    "gdp_wide",
    "rural_share_wide",
    "power_access_wide",
    "population_1960_1980",
    "population_1981_2000",
    "population_2001_2017",
    "country_registry",
    "country_overrides",
    "non_countries",
)


# Columns of the projects extract: text throughout, plus the extraction time.
PROJECT_TEXT_COLUMNS = (
    "id", "regionname", "countryname", "country", "status", "project_name", "lendinginstr",
    "boardapprovaldate", "board_approval_month", "closingdate", "lendprojectcost", "totalamt",
    "grantamt", "sector1", "sector", "mjsector", "theme1", "borrower", "impagency",
    "ibrdcommamt", "idacommamt",
)
PROJECTS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PROJECT_TEXT_COLUMNS] + [StructField("loaded_at", TimestampNTZType())]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def delivered_indicator(df: DataFrame) -> DataFrame:
    """A wide indicator table from a file as its publisher delivers it.

    Headers like ``Country Name`` and ``1960`` become ``country_name`` and ``y1960``; year values
    become doubles (a text that is no number fails the read, an empty one is null). Other columns,
    such as the unnamed one after a trailing comma, are dropped. Headers that already have the
    table's own names stay.
    """
    out = []
    for c in df.columns:
        name = re.sub(r"\W+", "_", c.strip().lower())
        name = f"y{name}" if re.fullmatch(r"\d{4}", name) else name
        column = F.col("`" + c.replace("`", "``") + "`")
        if YEAR_COLUMN.match(name):
            text = F.trim(column.cast("string"))
            out.append(F.when(text != "", text).cast("double").alias(name))
        elif name in WIDE_KEYS:
            out.append(column.alias(name))
    return df.select(*out)


class Sources:
    """Lazy access to the source tables, with cheap row counts.

    Tables come from ``folder``, or from ``tables``, a mapping of table names to DataFrames of any
    origin (CSV, JSON or a database). ``save`` writes them all as a source folder, which every
    job can then read.

    Row counts of parquet sources come from the file footers, so they cost no scan;
    the jobs use them to prove the size of lookup sides before broadcasting them.
    Counts and the registry's check are remembered by this object only, so a later run
    sees a later delivery.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.given = dict(tables or {})
        if unknown := set(self.given) - set(SOURCE_TABLES):
            raise ValueError(f"not source tables: {sorted(unknown)}")
        self._row_counts: dict[str, int] = {}
        self._registry_is_sound = False

    def checked_registry(self) -> DataFrame:
        """The registry, after checking once that no alias belongs to two codes
        (such an alias would multiply the rows it resolves)."""
        if not self._registry_is_sound:
            from tessera.operators.lookup import assert_registry_sound

            assert_registry_sound(self.registry)
            self._registry_is_sound = True
        return self.registry

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self.folder is None:
            raise ValueError(f"no source given for {name}")
        return read_table(self.spark, self.folder, name)

    def save(self, folder: str) -> str:
        """Write every source table as parquet under ``folder``, a new folder; returns it."""
        for name in SOURCE_TABLES:
            self.table(name).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
        return folder

    def rows(self, name: str) -> int:
        """Row count of a source table (counted once; parquet files give it without a scan)."""
        if name not in self._row_counts:
            self._row_counts[name] = self.table(name).count()
        return self._row_counts[name]

    @property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @property
    def gdp_wide(self) -> DataFrame:
        return self.table("gdp_wide")

    @property
    def rural_share_wide(self) -> DataFrame:
        return self.table("rural_share_wide")

    @property
    def power_access_wide(self) -> DataFrame:
        return self.table("power_access_wide")

    @property
    def registry(self) -> DataFrame:
        return self.table("country_registry")

    @property
    def overrides(self) -> DataFrame:
        return self.table("country_overrides")

    @property
    def non_countries(self) -> DataFrame:
        return self.table("non_countries")

    def population_shards(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self.table("population_1960_1980"),
            self.table("population_1981_2000"),
            self.table("population_2001_2017"),
        )

    def population_wide(self) -> DataFrame:
        """The three population shards stitched into one wide table."""
        return stitch_shards(*self.population_shards(), third_rows=self.rows("population_2001_2017"))
