import pytest


def test_short_history_reported(spark):
    # made-up panel: one ticker with 40 clean rows, one with 10
    import datetime as dt

    from panelspark.operators import windows as W
    from panelspark.schema import FEATURES

    rows = []
    for t, n in (("LONG3", 40), ("SHRT4", 10)):
        for i in range(n):
            rows.append({"ticker": t, "date": dt.date(2021, 1, 1) + dt.timedelta(days=i), "label": "hold",
                         **{f: float(i % 7 + 1) for f in FEATURES}})
    df = spark.createDataFrame(rows)
    got = W.latest_windows(df).collect()
    assert [r["ticker"] for r in got] == ["LONG3"] and len(got[0]["seq"]) == 32
    assert got[0]["end_date"] == dt.date(2021, 1, 1) + dt.timedelta(days=39)
