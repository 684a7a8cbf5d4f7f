import datetime as dt

from tessera.plans.projects import validated


def test_reasons_and_typed_values(spark):
    # Made-up rows with deliberately malformed dates and amounts.
    t = dt.datetime(2019, 1, 1)
    rows = [
        ("good", "2014-11-30T00:00:00Z", None, "1,000", t),
        ("empty", "", "", "", t),
        ("bad_approval", "30/11/2014", "not a date", "x", t),
        ("bad_closing", "2014-11-30T00:00:00Z", "2015-13", "12", t),
        ("bad_amount", None, "2015-01-01T00:00:00Z", "1,00", t),
        ("bad_amount_text", None, None, "12 000", t),
        ("impossible_date", "2015-13-45T00:00:00Z", None, "1", t),
    ]
    df = spark.createDataFrame(rows, "id string, boardapprovaldate string, closingdate string, totalamt string, loaded_at timestamp_ntz")
    got = {r["id"]: r for r in validated(df).collect()}
    assert got["good"]["reason"] is None and got["good"]["amount"] == 1000
    assert got["good"]["approval"] == dt.datetime(2014, 11, 30)
    assert got["empty"]["reason"] is None and got["empty"]["amount"] is None
    assert got["bad_approval"]["reason"] == "boardapprovaldate"  # the first bad field is named
    assert got["bad_approval"]["approval"] is None and got["bad_approval"]["amount"] is None
    assert got["bad_closing"]["reason"] == "closingdate" and got["bad_closing"]["amount"] == 12
    assert got["bad_amount"]["reason"] == "totalamt" and got["bad_amount"]["closing"] == dt.datetime(2015, 1, 1)
    assert got["bad_amount_text"]["reason"] == "totalamt"
    assert got["impossible_date"]["reason"] == "boardapprovaldate" and got["impossible_date"]["approval"] is None
