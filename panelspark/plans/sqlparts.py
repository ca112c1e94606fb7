"""Cross-check SQL fragments (DuckDB dialect) shared by the cross-check queries.

The cross-check queries state each job's result in plain SQL over the same
tables; tests run them in DuckDB and compare with the Spark job.
"""

from panelspark.schema import FEATURES

ALL_FINITE = " AND ".join(f"isfinite({f})" for f in FEATURES)

# Newest load first; ties between differing rows go to the greatest feature
# values in panel order, the same choice the Spark job makes.
CURATED_ORDER = "loaded_at DESC, " + ", ".join(f"{f} DESC" for f in FEATURES)

CURATED_SQL = f"""SELECT * FROM featured_quotes WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {CURATED_ORDER}) = 1"""

# Curated panel (one row per ticker and date, newest load) restricted to
# complete rows, with the rule label.
CLEAN_PANEL_CTE = f"""
curated AS (
  {CURATED_SQL}
),
clean AS (
  SELECT *,
    CASE WHEN rsi_14 < 30 AND macd > 0 AND volume_change > 0 THEN 'buy'
         WHEN rsi_14 > 70 AND price_momentum_5 < 0 AND volume_change < 0 THEN 'sell'
         ELSE 'hold' END AS label
  FROM curated WHERE {ALL_FINITE}
)"""

PROCESSED_CTE = f"""
processed AS (
  SELECT *,
    coalesce(rsi_14 < 30 AND macd > 0 AND volume_change > 0, false) AS buy_signal,
    coalesce(rsi_14 > 70 AND price_momentum_5 < 0 AND bollinger_upper IS NOT NULL
             AND volume_change < 0, false) AS sell_signal
  FROM featured_quotes WHERE {ALL_FINITE}
)"""
