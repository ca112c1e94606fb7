"""Null/NaN/infinity aware column expressions.

Spark keeps NaN and NULL apart and orders NaN above every number, so
`NaN > 70` is true. Every test here is written so that NULL, NaN and +-inf
answer the question the panel rules ask, never by accident.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.schema import FLOAT32_MAX

_INF = float("inf")


def is_finite(c: Column | str) -> Column:
    """True when the value is a real number: not NULL, not NaN, not +-inf.

    `abs(x) < inf` is NULL for NULL (filtered out), false for NaN (NaN sorts
    above infinity) and false for +-inf, so one comparison covers all cases.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def all_finite(cols: Iterable[str]) -> Column:
    """True when every listed column is finite."""
    return reduce(lambda a, b: a & b, (is_finite(c) for c in cols))


def clip_for_scoring(c: Column | str) -> Column:
    """Missing or infinite -> 0.0, anything else clipped to the float32 range."""
    c = F.col(c) if isinstance(c, str) else c
    clipped = F.least(F.greatest(c, F.lit(-FLOAT32_MAX)), F.lit(FLOAT32_MAX))
    return F.when(is_finite(c), clipped).otherwise(F.lit(0.0))


def gt(c: Column | str, v: float) -> Column:
    """`c > v` that is false (never NULL, never true) for NULL and NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c > F.lit(v)) & ~F.isnan(c), F.lit(False))


def lt(c: Column | str, v: float) -> Column:
    """`c < v` that is false for NULL and NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c < F.lit(v)) & ~F.isnan(c), F.lit(False))


def utc_day(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
