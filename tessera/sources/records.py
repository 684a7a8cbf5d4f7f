"""JSON records whose fields are not known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Objects within objects are taken apart down to this depth; what lies deeper stays JSON text.
DEPTH = 4


def _pairs(entries: Column, depth: int) -> Column:
    """Field and value pairs, with the fields of inner objects named like ``outer.inner``."""
    if not depth:
        return entries

    def parts(entry: Column) -> Column:
        inner = F.map_entries(F.try_variant_get(entry["value"], "$", "map<string,variant>"))
        named = F.transform(inner, lambda i: F.struct(F.concat(entry["field"], F.lit("."), i["key"]).alias("field"), i["value"].alias("value")))
        is_object = F.schema_of_variant(entry["value"]).startswith("OBJECT")
        return F.when(is_object, named).otherwise(F.array(entry))

    return _pairs(F.flatten(F.transform(entries, parts)), depth - 1)


def read_open_records(spark: SparkSession, path: str, known: dict[str, str]) -> DataFrame:
    """One row per line of JSON: the ``known`` fields with their types, null if absent, and ``others``.

    ``others`` holds every further field that the record has, as pairs of ``field`` and ``value`` in
    order of their names. Values are text as it stands; a field that holds null has a pair
    without value. A line that is no JSON object fails the read, so none is lost.
    """
    record = spark.read.text(path).select(F.parse_json("value").alias("record"))
    entries = F.map_entries(F.col("record").cast("map<string,variant>"))
    entries = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value")))
    others = F.filter(entries, lambda e: ~e["field"].isin(list(known)))
    text = F.transform(_pairs(others, DEPTH), lambda e: F.struct(e["field"].alias("field"), e["value"].cast("string").alias("value")))
    fields = [F.variant_get("record", f"$.{name}", "string").cast(kind).alias(name) for name, kind in known.items()]
    return record.select(*fields, F.array_sort(text).alias("others"))


def field_counts(records: DataFrame) -> DataFrame:
    """How many records have each further ``field``."""
    return records.select(F.explode("others.field").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("records"))


def new_fields(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The further fields that ``later`` records have and ``earlier`` ones lack, with the number of records."""
    return field_counts(later).join(field_counts(earlier).select("field"), "field", "left_anti")
