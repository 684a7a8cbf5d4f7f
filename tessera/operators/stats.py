"""Statistics over groups: Tukey fences, outliers, box figures and least-squares lines.

All are grouped aggregates, so they run as partial aggregates on every partition and
merge after one shuffle on the (small) group key. Per-group results are tiny and are
broadcast back when rows need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tukey's fence multiplier.
TUKEY_K = 1.5


# Groups up to this many known values use in-memory exact quantiles; larger ones are
# ranked with a distributed sort.
IN_MEMORY_QUANTILE_LIMIT = 5_000_000
QUARTILE_PROBS = (0.25, 0.5, 0.75)


def sorted_quantiles(df: DataFrame, value: str, group_cols: list[str], probs=QUARTILE_PROBS) -> DataFrame:
    """Exact, linearly interpolated quantiles per group without holding a group in one task.

    The known values are numbered in one global, range-bucketed order (group, value);
    each group's first number and size give the ranks (n-1)p needed, and only the rows
    at those ranks are fetched (a broadcast of at most 2 * len(probs) ranks per group).
    Returns the group columns and one column ``_q`` with the quantiles as an array.
    """
    from tessera.operators.lookup import broadcast_small
    from tessera.operators.ordering import row_index

    known = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"))
    ranked = row_index(known, [*group_cols, "_v"], index_col="_idx", split_ties=True)
    starts = ranked.groupBy(*group_cols).agg(F.min("_idx").alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = starts.select(
        *group_cols,
        "_start",
        "_n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_k", "_p"),
    ).withColumn("_pos", (F.col("_n") - 1).cast("double") * F.col("_p"))
    wanted = wanted.withColumn("_lo", F.floor("_pos").cast("long")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1)
    )
    ends = wanted.select(
        *group_cols, "_k", "_pos", "_lo", "_start", F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_rank")
    ).withColumn("_idx", F.col("_start") + F.col("_rank"))
    picked = ranked.select("_idx", "_v").join(broadcast_small(ends), "_idx", "inner")
    per_p = picked.groupBy(*group_cols, "_k", "_pos", "_lo").agg(
        F.min_by("_v", "_rank").alias("_vlo"), F.max_by("_v", "_rank").alias("_vhi")
    )
    q = per_p.select(
        *group_cols,
        "_k",
        # The same arithmetic as Spark's percentile, so that both methods agree to the last digit.
        F.when((F.col("_pos") == F.col("_lo")) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo"))
        .otherwise((F.col("_lo") + 1 - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi"))
        .alias("_qv"),
    )
    arr = q.groupBy(*group_cols).agg(F.sort_array(F.collect_list(F.struct("_k", "_qv"))).alias("_qs"))
    return arr.select(*group_cols, F.transform("_qs", lambda x: x["_qv"]).alias("_q"))


def _largest_group(df: DataFrame, value: str, group_cols: list[str]) -> int:
    counts = (df.groupBy(*group_cols) if group_cols else df).agg(F.count(value).alias("n"))
    return int(counts.agg(F.max("n")).first()[0] or 0)


def quartile_fences(
    df: DataFrame,
    value: str,
    group_cols: list[str] | None = None,
    k: float = TUKEY_K,
    exact: bool = True,
    accuracy: int = 10_000,
    method: str = "auto",
    group_bound: int | None = None,
) -> DataFrame:
    """n, q1, median, q3, iqr, lower and upper fences of ``value`` per group.

    Exact quartiles interpolate linearly between order statistics (position (n-1)p).
    ``method`` picks how: ``'memory'`` (Spark's ``percentile``, which keeps a group's
    distinct values in one task), ``'sort'`` (``sorted_quantiles``, a distributed sort)
    or ``'auto'`` (memory while the largest group has at most
    ``IN_MEMORY_QUANTILE_LIMIT`` values; ``group_bound``, an upper bound on a group's
    size known to the caller, saves the pass that measures it). ``exact=False`` uses the Greenwald-Khanna
    sketch of ``percentile_approx``: an observed value with rank error about
    n / ``accuracy``. Nulls are ignored; a group without values gives n 0 and nulls.
    """
    group_cols = group_cols or []
    v = F.col(value)
    probs = F.array(*[F.lit(p) for p in QUARTILE_PROBS])
    if not exact:
        agg = (df.groupBy(*group_cols) if group_cols else df).agg(
            F.count(value).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_q")
        )
    else:
        if method == "auto":
            largest = group_bound if group_bound is not None else _largest_group(df, value, group_cols)
            method = "memory" if largest <= IN_MEMORY_QUANTILE_LIMIT else "sort"
        if method == "memory":
            agg = (df.groupBy(*group_cols) if group_cols else df).agg(F.count(value).alias("n"), F.percentile(v, probs).alias("_q"))
        else:
            keyed = df if group_cols else df.withColumn("_g", F.lit(0))
            keys = group_cols or ["_g"]
            counts = keyed.groupBy(*keys).agg(F.count(value).alias("n"))
            agg = counts.join(sorted_quantiles(keyed, value, keys), keys, "left").drop("_g")
    has = F.col("n") > 0
    base = agg.select(
        *group_cols,
        "n",
        F.when(has, F.col("_q")[0]).cast("double").alias("q1"),
        F.when(has, F.col("_q")[1]).cast("double").alias("median"),
        F.when(has, F.col("_q")[2]).cast("double").alias("q3"),
    )
    return base.select(
        *group_cols,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )


def outside_fences(value: str):
    """True when ``value`` lies strictly outside [lower, upper]; null is never outside."""
    v = F.col(value)
    return (v < F.col("lower")) | (v > F.col("upper"))


def tukey_outliers(
    df: DataFrame, value: str, fences: DataFrame, group_cols: list[str] | None = None, fence_rows: int | None = None
) -> DataFrame:
    """Rows of ``df`` strictly outside their group's fences, with the fences attached.

    ``fences`` has one row per group, so it is broadcast; ``fence_rows`` bounds it
    when the caller knows the number of groups.
    """
    from tessera.operators.lookup import broadcast_small

    if not group_cols:
        df, fences, group_cols, fence_rows = df.withColumn("_g", F.lit(0)), fences.withColumn("_g", F.lit(0)), ["_g"], 1
    f = broadcast_small(fences.select(*group_cols, "lower", "upper"), row_bound=fence_rows)
    return df.join(f, group_cols, "inner").where(outside_fences(value)).drop("_g")


def box_summary(
    df: DataFrame, value: str, group_cols: list[str] | None = None, k: float = TUKEY_K, group_bound: int | None = None
) -> DataFrame:
    """q1, median, q3, whiskers (most extreme values within the fences) and outlier count.

    The fences are joined to the values (broadcast when there is one group); the per-group result
    is joined back to them so that a group without values still appears.
    """
    plain = not group_cols
    if plain:
        df, group_cols = df.withColumn("_g", F.lit(0)), ["_g"]
    fences = quartile_fences(df, value, group_cols, k, group_bound=group_bound)
    bounds = fences.select(*group_cols, "lower", "upper")
    v = F.col(value)
    inside = (v >= F.col("lower")) & (v <= F.col("upper"))
    figures = (
        df.join(F.broadcast(bounds) if plain else bounds, group_cols, "inner")
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(inside, v)).alias("low_whisker"),
            F.max(F.when(inside, v)).alias("high_whisker"),
            F.count_if(outside_fences(value)).alias("outliers"),
        )
    )
    out = fences.join(figures, group_cols, "left").select(
        *group_cols,
        "q1",
        "median",
        "q3",
        "low_whisker",
        "high_whisker",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )
    return out.drop("_g") if plain else out


def fit_line(df: DataFrame, x: str, y: str, group_cols: list[str] | None = None, keep=None) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group over pairs with both known.

    pairs is the number of such pairs. With fewer than two distinct x the line is
    undefined and slope and intercept are null. ``keep`` optionally restricts the
    rows of a fit without a separate pass (a boolean Column).
    """
    group_cols = group_cols or []
    xs, ys = F.col(x), F.col(y)
    if keep is not None:
        xs = F.when(keep, xs)
        ys = F.when(keep, ys)
    both = xs.isNotNull() & ys.isNotNull()
    xk = F.when(both, xs)
    agg = (df.groupBy(*group_cols) if group_cols else df).agg(
        F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_intercept"),
        F.count_if(both).alias("pairs"),
        F.min(xk).alias("_xmin"),
        F.max(xk).alias("_xmax"),
    )
    defined = F.col("_xmin") < F.col("_xmax")
    return agg.select(
        *group_cols,
        F.when(defined, F.col("_slope")).cast("double").alias("slope"),
        F.when(defined, F.col("_intercept")).cast("double").alias("intercept"),
        F.col("pairs").cast("bigint").alias("pairs"),
    )


def leave_one_out_lines(df: DataFrame, x: str, y: str, key: str) -> DataFrame:
    """Each row's least-squares line through all others: adds ``slope`` and ``intercept``.

    Rows without ``x`` or ``y`` are left out; ``key`` is unique. The sums over all rows, less the row's
    own part, give its line, so one pass serves all. A row that holds nearly all the spread of
    ``x`` (there is one at most) would leave little but rounding errors, and gets a fit of
    its own. If the others have fewer than two distinct ``x``, both are null.
    """
    known = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    sums = {"n": F.count(F.lit(1)), "lo": F.min(x), "hi": F.max(x)}
    sums |= {name: getattr(F, f"regr_{name}")(F.col(y), F.col(x)) for name in ("avgx", "avgy", "sxx", "sxy")}
    t = known.agg(*[c.alias(name) for name, c in sums.items()]).first()
    if t["n"] < 3 or t["lo"] == t["hi"]:
        return known.withColumns({c: F.lit(None).cast("double") for c in ("slope", "intercept")})
    ends = known.agg(F.count_if(F.col(x) == t["lo"]).alias("lo"), F.count_if(F.col(x) == t["hi"]).alias("hi")).first()
    # The others are all alike if only this row differs from them.
    alone = [F.col(x) == t[end] for end in ("lo", "hi") if ends[end] == 1 and ends["lo"] + ends["hi"] == t["n"]]
    defined = ~alone[0] if alone else F.lit(True)

    n, dx, dy = t["n"], F.col(x) - t["avgx"], F.col(y) - t["avgy"]
    spread = t["sxx"] - dx * dx * (n / (n - 1))
    slope = (t["sxy"] - dx * dy * (n / (n - 1))) / spread
    intercept = (t["avgy"] - dy / (n - 1)) - slope * (t["avgx"] - dx / (n - 1))
    heavy = known.where(defined & (spread < 0.01 * t["sxx"])).select(key).first()
    if heavy:
        own, of_own = fit_line(known.where(F.col(key) != heavy[0]), x, y).first(), F.col(key) == heavy[0]
        slope, intercept = F.when(of_own, own["slope"]).otherwise(slope), F.when(of_own, own["intercept"]).otherwise(intercept)
    return known.withColumns({"slope": F.when(defined, slope), "intercept": F.when(defined, intercept)})


def linspace_rows(df: DataFrame, lo: float, hi: float, n: int, index_col: str = "i", x_col: str = "x") -> DataFrame:
    """Attach ``n`` evenly spaced points from ``lo`` to ``hi`` (both included) to every row.

    The points are generated on each row with ``sequence`` and ``explode``, so no cross
    join is involved.
    """
    out = df.withColumn(index_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    span = F.col(index_col).cast("double") * F.lit(float(hi - lo))
    return out.withColumn(x_col, F.lit(float(lo)) + (span / F.lit(float(max(n - 1, 1)))))


def predict_grid(fit: DataFrame, lo: float = 1.0, hi: float = 2e9, n: int = 50) -> DataFrame:
    """Predictions ``intercept + slope * x`` at ``n`` evenly spaced x for every fit row."""
    grid = linspace_rows(fit, lo, hi, n)
    return grid.withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("x"))
