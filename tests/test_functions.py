import pytest
from pyspark.sql import functions as F

from tessera.functions import clean_sector, date_parts, first_token, nan_to_null, parse_amount, year_text


def _col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_first_token_keeps_text_untrimmed(spark):
    df = _col(spark, ["A;B", "A", None, ";B", " A ;B"])
    assert [r[0] for r in df.select(first_token("v")).collect()] == ["A", "A", None, "", " A "]


def test_clean_sector_cases(spark):
    df = _col(spark, ["!$!0", None, "(Historic)Roads!$!49!$!EP", "Roads!", "X !$!1!$!AB", "(Historic)(Historic)A!$!1"])
    got = [r[0] for r in df.select(clean_sector("v", blank_missing=True)).collect()]
    assert got == [None, "", "Roads", "Roads!", "X ", "(Historic)A"]
    raw = [r[0] for r in df.select(clean_sector("v")).collect()]
    assert raw[1] is None


def test_parse_amount(spark):
    df = _col(spark, ["103,101", None, "", "0", "1,000,000,000"])
    assert [r[0] for r in df.select(parse_amount("v")).collect()] == [103101, None, None, 0, 1000000000]


def test_year_text_and_parts(spark):
    df = _col(spark, ["2014-11-30T00:00:00Z", None, "", "2000-01-03T00:00:00Z"])
    assert [r[0] for r in df.select(year_text("v")).collect()] == ["2014", "", "", "2000"]
    parts = df.select(*date_parts("v", "d")).collect()
    # 2014-11-30 is a Sunday (6); 2000-01-03 is a Monday (0).
    assert tuple(parts[0]) == (2014, 30, 6)
    assert tuple(parts[1]) == (None, None, None)
    assert tuple(parts[3]) == (2000, 3, 0)


def test_date_parts_are_those_of_the_utc_instant(spark):
    df = _col(spark, ["2014-12-31T23:30:00-05:00", "2015-01-01T00:30:00+01:00"])
    assert [tuple(r) for r in df.select(*date_parts("v", "d")).collect()] == [(2015, 1, 3), (2014, 31, 2)]
    assert [r[0] for r in df.select(year_text("v")).collect()] == ["2015", "2014"]


def test_text_after_a_date_is_refused(spark):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|CANNOT_PARSE"):
        _col(spark, ["2014-12-31 and more"]).select(year_text("v")).collect()


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "v double")
    assert [r[0] for r in df.select(nan_to_null(F.col("v"))).collect()] == [None, None, 1.5]


def test_one_hot_awkward_names(spark):
    from tessera.operators.reshape import one_hot

    # Made-up categories with quotes, a backslash and a backtick in them.
    vals = ["it's", "a\\b", "x`y", None, "it's"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, c string")
    out = one_hot(df, "c", keep=["id"])
    assert out.columns == ["id", "a\\b", "it's", "x`y"]
    rows = {r["id"]: tuple(r)[1:] for r in out.collect()}
    assert rows[0] == (0, 1, 0) and rows[1] == (1, 0, 0) and rows[2] == (0, 0, 1) and rows[3] == (0, 0, 0)
