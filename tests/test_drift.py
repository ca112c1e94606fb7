"""Quarterly drift from day sketches, against the exact distance of the raw values."""

import datetime as dt
import math

import numpy as np
import pytest

from panelspark.operators import drift as D
from panelspark.plans import quotes as Q
from panelspark.schema import FEATURES


def exact(a: list[float], b: list[float]) -> float | None:
    if not len(a) or not len(b):
        return None
    at = np.union1d(a, b)
    share = lambda v: np.searchsorted(np.sort(v), at, side="right") / len(v)
    return float(np.abs(share(a) - share(b)).max())


def quarter(day: dt.date) -> dt.date:
    return day.replace(month=day.month - (day.month - 1) % 3, day=1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel(spark, request, folder):
    base, values = request.getfixturevalue(folder), {}
    for r in Q.quotes_curate(spark, base).collect():
        for f in FEATURES:
            usable = r[f] is not None and math.isfinite(r[f])
            values.setdefault((f, quarter(r["date"])), []).extend([r[f]] if usable else [])
    got = {(r["feature"], r["quarter"]): r for r in Q.feature_drift(spark, base).collect()}
    pairs = {(f, q): (values[f, p], v) for (f, q), v in values.items() if (f, p := quarter(q - dt.timedelta(days=1))) in values}
    assert set(got) == set(pairs)
    for key, (before, now) in pairs.items():
        r, told = got[key], exact(before, now)
        assert (r["n_before"], r["n"]) == (len(before), len(now))
        assert r["distance"] == (None if told is None else pytest.approx(told, abs=0.01))


def test_large_periods(spark):
    rng = np.random.default_rng(2)
    before, now = rng.normal(size=60_000), np.concatenate([rng.normal(0.1, 1.2, 40_000), np.zeros(9000)])
    day = lambda month, i: dt.date(2024, month, 1 + i % 28)
    rows = spark.createDataFrame([(day(1, i), float(x)) for i, x in enumerate(before)] + [(day(4, i), float(x)) for i, x in enumerate(now)],
                                 "date date, close double")
    r = D.quarterly_drift(D.day_sketches(rows, ["close"])).first()
    assert r["distance"] == pytest.approx(exact(before, now), abs=0.01)
