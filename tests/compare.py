"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tessera.sources.tables import SOURCE_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every source table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*SOURCE_TABLES, "projects_delivery"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((2, ""))
        elif isinstance(v, float):
            out.append((0, float(f"{v:.9g}")))
        elif isinstance(v, (int, bool)):
            out.append((0, float(v)))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or a == b
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6, ignore_columns=()) -> str | None:
    """None when equal, else a short description of the first difference."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    if ignore_columns:
        keep = [i for i, c in enumerate(scols) if c not in ignore_columns]
        srows = [tuple(r[i] for i in keep) for r in srows]
        drows = [tuple(r[i] for i in keep) for r in drows]
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs reference {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return f"first differing row: spark {a} vs reference {b}"
    return None
