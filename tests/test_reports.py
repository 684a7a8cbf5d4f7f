"""Spans, lines, known states, misspelt names and open records on rows made up for the tests."""

import datetime as dt
import io
import random
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tessera.operators.intervals import count_running
from tessera.operators.stats import fit_line, leave_one_out_lines
from tessera.plans.suggestions import match_misspelt, pairs_to_compare
from tessera.sources.records import new_fields, read_open_records
from tessera.streaming.reports import STATUS_ROWS, changes_brought, read_project_changes, start_project_changes


def test_running_spans(spark):
    rng = random.Random(5)
    day = lambda n: dt.datetime(1999, 1, 1) + dt.timedelta(days=n)
    spans = [(i, rng.choice("aaab"), rng.randint(0, 900), rng.choice([None, rng.randint(0, 900)])) for i in range(300)]
    spans += [(900, None, 5, None), (901, "c", 10, 10), (902, "c", 10, None), (903, "c", 10, 5)]
    rows = [(i, k, day(a), None if b is None else day(b)) for i, k, a, b in spans]
    got = count_running(spark.createDataFrame(rows, "id long, k string, a timestamp, b timestamp"), "k", "a", "b")
    runs = lambda x, at: x[2] <= at and (x[3] is None or x[3] > at)
    want = {i: sum(o[0] != i and o[1] == k and runs(o, a) for o in spans) for i, k, a, _ in spans if k is not None}
    assert {r["id"]: r["running"] for r in got.collect()} == want
    assert want[901] == 1 and want[902] == 0


@pytest.mark.parametrize(
    "points",
    [
        [(1, 3), (2, 5), (3, 7), (4, 1)],
        [(1, 1), (1, 2), (1, 3), (9, 4)],
        [(1, 1), (2, 2)],
        [(5, 1), (5, 2), (5, 3)],
        [(i, 2.0 * i + i % 3) for i in range(40)] + [(1.5e9, 7.0e12)],
        [],
    ],
)
def test_line_without_each_row(spark, points):
    rows = [(str(i), float(x), float(y)) for i, (x, y) in enumerate(points)] + [("null", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = {r["k"]: (r["slope"], r["intercept"]) for r in leave_one_out_lines(df, "x", "y", "k").collect()}
    assert got.keys() == {str(i) for i in range(len(points))}
    for k in list(got)[::7] + list(got)[-1:]:
        line = fit_line(df.where(F.col("k") != k), "x", "y").first()
        want = (line["slope"], line["intercept"])
        assert got[k] == want or got[k] == pytest.approx(want, rel=1e-6, abs=1e-6)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
    entries = [(f"C{i:02}", word(), rng.choice([None, word()]), None) for i in range(30)] + [("ZZZ", "Île  d'Or", None, ""), ("YYY", "𝒳y", None, None)]
    registry = spark.createDataFrame(entries, "alpha_3 string, name string, official_name string, common_name string")
    names = sorted({word() for _ in range(60)} | {"", "  ", "ILE D'O", "ile dor", "unlike any of them", "𝒳"})
    got = match_misspelt(spark.createDataFrame([(n,) for n in names], "name string"), registry, len(entries))
    plain = lambda s: {"Île  d'Or": "ile d'or", "ILE D'O": "ile d'o", "  ": ""}.get(s, s)
    for row in got.collect():
        near = {}
        for code, *aliases in entries:
            found = [edits(plain(row["name"]), plain(a)) for a in aliases if a and plain(row["name"])]
            near.setdefault(min(found, default=9), set()).add(code)
        least = min(near)
        want = (None, None, 0) if least > 2 else (min(near[least]) if len(near[least]) == 1 else None, least, len(near[least]))
        assert (row["code"], row["distance"], row["entries"]) == want, row
    assert got.count() == len(names)


def test_common_words_bring_no_pairs(spark):
    rng = random.Random(3)
    names = ["united republic of " + "".join(rng.choice("abcdefghijklmnop") for _ in range(9)) for _ in range(200)]
    texts = spark.createDataFrame([(n[:-1],) for n in names], "plain string")
    pairs = pairs_to_compare(texts, spark.createDataFrame([(n,) for n in names], "entry string"), 2)
    assert sorted(map(tuple, pairs.collect())) == sorted((n[:-1], n) for n in names)


def test_records_with_other_fields(spark, scratch):
    lines = ['{"id":"1","z":"","a":{"c":{"d":" é"},"b":"2","e":{}},"n":1.50}', '{"z":null}', "{}"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/r")
    records = read_open_records(spark, f"{scratch}/r", {"id": "long", "gone": "string"})
    got = [(r["id"], r["gone"], [tuple(p) for p in r["others"]]) for r in records.collect()]
    assert got == [(1, None, [("a.b", "2"), ("a.c.d", " é"), ("n", "1.5"), ("z", "")]), (None, None, [("z", None)]), (None, None, [])]
    assert {tuple(r) for r in new_fields(records.where("id is null"), records).collect()} == {("a.b", 1), ("a.c.d", 1), ("n", 1)}


def test_late_rows_correct_reported_changes(spark):
    known, reported = [], {}

    def arrive(*rows):
        new = [("p", dt.datetime(2020, 1, int(at)), status) for at, status in rows]
        out = changes_brought(spark.createDataFrame(known, STATUS_ROWS), spark.createDataFrame(new, STATUS_ROWS)).collect()
        known.extend(new)
        reported.update({str(r.changed_at.day): (r.from_status, r.to_status) if r.holds else None for r in out})
        assert all(r.revision == len(known) for r in out)
        return len(out)

    assert arrive(("3", "Closed"), ("1", "Active"), ("1", "Active")) == 1 and reported == {"3": ("Active", "Closed")}
    assert arrive(("3", "Closed")) == 0
    assert arrive(("2", "Closed")) == 2 and reported == {"3": None, "2": ("Active", "Closed")}
    assert arrive(("4", "Active")) == 1 and reported["4"] == ("Closed", "Active")


def test_status_changes_need_no_python_per_project(spark, scratch):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [("a", day(1), "Active"), ("a", day(2), "Closed"), ("b", day(1), "Active"), ("b", day(3), "Active")]
    spark.createDataFrame(rows, STATUS_ROWS).write.parquet(f"{scratch}/stream")
    query = start_project_changes(spark, f"{scratch}/stream", f"{scratch}/t", f"{scratch}/checkpoint")
    query.awaitTermination()
    plan = io.StringIO()
    with redirect_stdout(plan):
        query.explain()
    assert "Scan" in plan.getvalue() and "Pandas" not in plan.getvalue()
    assert list(map(tuple, read_project_changes(spark, f"{scratch}/t").collect())) == [("a", day(2), "Active", "Closed")]
