"""Compare a Spark result with a DuckDB cross-check query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "featured_quotes",
    "asset_payloads",
    "prediction_log",
    "api_activity",
    "training_requests",
    "training_epochs",
    "evaluation_events",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, date_cols: set[int] = frozenset(), int_cols: set[int] = frozenset()) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        vals = [_norm(x) for x in rec]
        for i in int_cols:
            vals[i] = None if vals[i] in ("NaN", None) else int(vals[i])
        for i in date_cols:
            if hasattr(vals[i], "date") and callable(vals[i].date):
                vals[i] = vals[i].date()
        out.append(tuple(vals))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(r):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in r)


def assert_matches(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> int:
    """Row multisets must match (column order as in the Spark result)."""
    from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

    cols = spark_df.columns
    int_cols = {i for i, f in enumerate(spark_df.schema.fields)
                if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType))}
    got = rows(spark_df.toPandas(), int_cols=int_cols)
    con = duck(base_dir)
    want_pdf = con.execute(sql).df()
    assert list(want_pdf.columns) == cols, f"columns differ: {list(want_pdf.columns)} vs {cols}"
    from pyspark.sql.types import DateType

    date_cols = {i for i, f in enumerate(spark_df.schema.fields) if isinstance(f.dataType, DateType)}
    want = rows(want_pdf, date_cols, int_cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs cross-check {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n   ref {w}"
    return len(got)


def explain_text(df) -> str:
    """The formatted physical plan, as `DataFrame.explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
