"""Wide <-> long reshaping of per-country, per-year indicator tables, and encoding."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Wide indicator tables name their year columns "y" plus the four-digit year.
YEAR_COLUMN = re.compile(r"^y(\d{4})$")
# The four key columns of every wide indicator table.
WIDE_KEYS = ("country_name", "country_code", "indicator_name", "indicator_code")
PAIR_KEYS = ("country_name", "country_code")


def year_columns(df: DataFrame) -> list[str]:
    """The year columns of a wide table, in year order."""
    return sorted((c for c in df.columns if YEAR_COLUMN.match(c)), key=lambda c: int(c[1:]))


def stitch_shards(first: DataFrame, second: DataFrame, third: DataFrame, keys=WIDE_KEYS, third_rows: int | None = None) -> DataFrame:
    """Join year-range shards back into one wide table: ``first LEFT (second LEFT third)``.

    The nesting matters: a key missing from the second shard loses the third shard's
    years too. Keys match null-safely. Each side's keys are renamed before the join,
    so shards cut from one table can be stitched without ambiguity. With
    ``third_rows`` (the last shard's row count) the last shard is broadcast while its
    size fits the budget.
    """
    from tessera.operators.lookup import broadcast_small

    keys = list(keys)

    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"_{tag}{i}") for i, k in enumerate(keys)], *year_columns(df))

    def on(a: str, b: str):
        cond = None
        for i in range(len(keys)):
            c = F.col(f"_{a}{i}").eqNullSafe(F.col(f"_{b}{i}"))
            cond = c if cond is None else cond & c
        return cond

    last = tagged(third, "c")
    if third_rows is not None:
        last = broadcast_small(last, row_bound=third_rows, row_bytes=64 + 8 * len(year_columns(third)))
    tail = tagged(second, "b").join(last, on("b", "c"), "left")
    tail = tail.drop(*[f"_c{i}" for i in range(len(keys))])
    joined = tagged(first, "a").join(tail, on("a", "b"), "left")
    years = year_columns(first) + year_columns(second) + year_columns(third)
    return joined.select(*[F.col(f"_a{i}").alias(k) for i, k in enumerate(keys)], *years)


def split_years(df: DataFrame, ranges: list[tuple[int, int]], keys=WIDE_KEYS) -> list[DataFrame]:
    """Cut a wide table into year-range shards that each repeat the key columns."""
    years = year_columns(df)
    return [df.select(*keys, *[c for c in years if lo <= int(c[1:]) <= hi]) for lo, hi in ranges]


# Forward carry of a double array as one SQL expression: each null takes the latest
# earlier value. {arr} is replaced by the array expression.
_CARRY_SQL = (
    "aggregate({arr}, named_struct('a', cast(array() as array<double>), 'last', cast(null as double)), "
    "(acc, x) -> named_struct('a', array_append(acc.a, coalesce(x, acc.last)), 'last', coalesce(x, acc.last)), "
    "acc -> acc.a)"
)


def fill_array_sql(arr: str, backward: bool = True) -> str:
    """SQL for the gaps of a double array filled from the same array.

    Forward first (latest earlier known value); with ``backward`` a leading gap then
    takes the earliest later known value. An array with no known value stays null.
    """
    ahead = _CARRY_SQL.format(arr=arr)
    if not backward:
        return ahead
    behind = "reverse(" + _CARRY_SQL.format(arr=f"reverse({arr})") + ")"
    return f"zip_with({ahead}, {behind}, (a, b) -> coalesce(a, b))"


def fill_array(arr, backward: bool = True):
    """Column version of ``fill_array_sql`` for an array column given by name."""
    return F.expr(fill_array_sql(f"`{arr}`" if isinstance(arr, str) else arr, backward))


def series_array_sql(cols: list[str]) -> str:
    """SQL for a wide row's year values as one array of doubles, NaN as null."""
    return "array(" + ", ".join(f"nanvl(cast(`{c}` as double), cast(null as double))" for c in cols) + ")"


def series_array(cols: list[str]):
    """A wide row's year values as one array of doubles, NaN as null."""
    return F.expr(series_array_sql(cols))


def year_labels(cols: list[str]) -> list[str]:
    """Four-digit year texts of year columns (``y1960`` gives ``'1960'``)."""
    return [YEAR_COLUMN.match(c).group(1) for c in cols]


def series_frame(
    wide: DataFrame,
    value: str,
    fill: str | None = "both",
    keys=PAIR_KEYS,
    dedupe: str | None = "keys",
) -> DataFrame:
    """Keys plus one array column ``value`` holding the row's years in order.

    A wide row already holds one entity's whole series, so filling needs no shuffle
    and no window: ``fill`` is ``'both'`` (earlier value first, then later),
    ``'forward'`` or None. ``dedupe='keys'`` keeps one row per key (rows repeating
    the keys are identical copies).
    """
    keys = list(keys)
    cols = year_columns(wide)
    # Copies are removed on the plain double columns, so the aggregate keeps
    # fixed-width buffers (hash aggregation), before the years become an array.
    base = wide.select(*keys, *cols)
    if dedupe == "keys":
        base = base.dropDuplicates(keys)
    base = base.select(*keys, series_array(cols).alias(value))
    if fill:
        base = base.select(*keys, F.expr(fill_array_sql(f"`{value}`", backward=(fill == "both"))).alias(value))
    return base


def explode_series(df: DataFrame, ids: list[str], years: list[str], values: list[str], year_name: str = "year") -> DataFrame:
    """Long rows from aligned series arrays: one row per id tuple and year.

    ``values`` are array columns with one element per entry of ``years``; null
    elements give null values (rows are never dropped).
    """
    labels = F.expr("array(" + ", ".join(f"'{y}'" for y in years) + ")")
    labelled = df.select(*ids, labels.alias(year_name), *values)
    return labelled.select(*ids, F.inline(F.arrays_zip(year_name, *values)))


def melt_years(
    df: DataFrame,
    ids: list[str],
    value_name: str = "value",
    year_name: str = "year",
    cols: list[str] | None = None,
) -> DataFrame:
    """Wide to long: one row per id tuple and year column, year as four-digit text.

    Null cells are kept as null rows.
    """
    cols = cols or year_columns(df)
    long = df.unpivot(ids, cols, "_ycol", value_name)
    return long.select(*ids, F.substring("_ycol", 2, 4).alias(year_name), value_name)


def one_hot(
    df: DataFrame,
    col: str,
    keep: list[str],
    categories: list[str] | None = None,
) -> DataFrame:
    """One 0/1 column per category of ``col``, sorted by code point, none dropped.

    A null value gives zeros everywhere. Categories default to the distinct non-null
    values, which are made distinct in Spark; only they reach the driver, since each one
    becomes a column of the plan. Names that differ only in case would collide in Spark and are
    refused.
    """
    if categories is None:
        categories = sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())
    else:
        categories = sorted(categories)
    lowered = [c.lower() for c in categories]
    taken = {k.lower() for k in keep}
    if len(set(lowered)) != len(lowered) or taken & set(lowered):
        raise ValueError(f"categories of {col} collide when case is ignored")
    def literal(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def name(v: str) -> str:
        return "`" + v.replace("`", "``") + "`"

    src = name(col)
    # One projection, written as SQL text: one expression per category.
    return df.selectExpr(
        *[name(k) for k in keep],
        *[f"CAST(coalesce({src} = {literal(v)}, false) AS INT) AS {name(v)}" for v in categories],
    )
