"""Lookups against small reference tables: name resolution and exclusion lists.

Every lookup side is broadcast only behind a row-count check; beyond the bound the
join is left to the planner (sort-merge join, which AQE may still turn into a
broadcast at run time and whose skewed partitions it splits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, that a lookup side may have to be broadcast.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024
# Registry columns that a project country name may be matched against.
REGISTRY_ALIAS_COLUMNS = ("alpha_3", "name", "official_name", "common_name")


def broadcast_small(
    df: DataFrame,
    row_bound: int | None = None,
    row_bytes: int = 128,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Broadcast hint for ``df`` when its size is proven to fit the budget.

    ``row_bound`` is an upper bound on the rows of ``df`` that the caller derived from
    its sources (for example a parquet row count, which Spark reads from the file
    footers). Without one the rows are counted, so pass a bound for derived frames.
    """
    rows = df.count() if row_bound is None else row_bound
    budget = BROADCAST_BUDGET_BYTES if budget_bytes is None else budget_bytes
    return F.broadcast(df) if rows * row_bytes <= budget else df


def registry_aliases(registry: DataFrame, code_col: str = "alpha_3") -> DataFrame:
    """(alias, code) pairs: every non-null alias column value in lower case, once per code."""
    pairs = registry.select(
        F.col(code_col).alias("code"),
        F.explode(F.array(*[F.col(c) for c in REGISTRY_ALIAS_COLUMNS if c in registry.columns])).alias("alias"),
    )
    return (
        pairs.where(F.col("alias").isNotNull())
        .select(F.lower("alias").alias("alias"), "code")
        .distinct()
    )


def alias_conflicts(registry: DataFrame) -> DataFrame:
    """Aliases (lower case) that belong to two or more codes; empty for a sound registry."""
    return (
        registry_aliases(registry)
        .groupBy("alias")
        .agg(F.count_distinct("code").alias("codes"))
        .where(F.col("codes") >= 2)
    )


def assert_registry_sound(registry: DataFrame) -> None:
    """Fail when an alias maps to several codes, since it would multiply project rows."""
    bad = alias_conflicts(registry).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['alias']!r} ({r['codes']} codes)" for r in bad)
        raise ValueError(f"country registry has aliases with several codes: {listed}")


def resolve_codes(
    df: DataFrame,
    name_col: str,
    registry: DataFrame,
    overrides: DataFrame,
    registry_rows: int | None = None,
    overrides_rows: int | None = None,
    code_col: str = "countrycode",
    source_col: str | None = None,
) -> DataFrame:
    """Add the code of ``name_col``: the exact override, else the registry alias
    (ignoring case), else ``''``. Optionally add where the code came from.

    The override join is on the raw text, the registry join on its lower case; both
    lookups are at most one row per key, so rows never multiply.
    """
    reg_rows = None if registry_rows is None else registry_rows * len(REGISTRY_ALIAS_COLUMNS)
    aliases = registry_aliases(registry).select(F.col("alias").alias("_alias"), F.col("code").alias("_reg_code"))
    ovr = overrides.select(F.col("name").alias("_ovr_name"), F.col("code").alias("_ovr_code"))
    if overrides_rows is None:
        overrides_rows = overrides.count()
    joined = lookup_join(df, ovr, F.col(name_col) == F.col("_ovr_name"), overrides_rows)
    joined = lookup_join(joined, aliases, F.lower(F.col(name_col)) == F.col("_alias"), reg_rows)
    out = joined.withColumn(code_col, F.coalesce("_ovr_code", "_reg_code", F.lit("")))
    if source_col:
        out = out.withColumn(
            source_col,
            F.when(F.col("_ovr_code").isNotNull(), F.lit("override"))
            .when(F.col("_reg_code").isNotNull(), F.lit("registry"))
            .otherwise(F.lit("none")),
        )
    return out.drop("_ovr_name", "_ovr_code", "_alias", "_reg_code")


def registry_code(
    df: DataFrame, name_col: str, registry: DataFrame, registry_rows: int | None = None, out_col: str = "registry_code"
) -> DataFrame:
    """Add the registry's code for ``name_col`` (ignoring case), null when it has none."""
    reg_rows = None if registry_rows is None else registry_rows * len(REGISTRY_ALIAS_COLUMNS)
    aliases = broadcast_small(registry_aliases(registry), row_bound=reg_rows).select(
        F.col("alias").alias("_alias"), F.col("code").alias(out_col)
    )
    return df.join(aliases, F.lower(F.col(name_col)) == F.col("_alias"), "left").drop("_alias")


def exclude_names(df: DataFrame, name_col: str, names: DataFrame, names_rows: int | None = None) -> DataFrame:
    """Drop rows whose ``name_col`` equals one of ``names.name`` exactly; null names stay."""
    small = broadcast_small(names.select(F.col("name").alias("_excluded")), row_bound=names_rows)
    return df.join(small, F.col(name_col) == F.col("_excluded"), "left_anti")


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Column,
    row_bound: int | None,
    row_bytes: int = 128,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Left join ``big`` to a lookup side on the condition ``on``.

    While the lookup's size (``row_bound`` rows of ``row_bytes``) fits the budget it is
    broadcast and ``big`` is not shuffled at all. Beyond it, or without a bound, both sides
    are shuffled by key. Spark's adaptive execution then measures the shuffled partitions and
    splits one that a hot key has swollen into as many tasks as its size needs; keys of
    ordinary size cost nothing extra.
    """
    budget = BROADCAST_BUDGET_BYTES if budget_bytes is None else budget_bytes
    fits = row_bound is not None and row_bound * row_bytes <= budget
    return big.join(F.broadcast(small) if fits else small, on, "left")
