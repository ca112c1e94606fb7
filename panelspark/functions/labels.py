"""Indicator rules that label panel rows, and action-label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import gt, lt
from panelspark.schema import ACTION_IDS

# Rule thresholds: RSI oversold / overbought levels, and zero for MACD, volume
# change and 5-day momentum.
RSI_OVERSOLD = 30.0
RSI_OVERBOUGHT = 70.0


def buy_signal(rsi_low: float = RSI_OVERSOLD) -> Column:
    """rsi_14 < 30 and macd > 0 and volume_change > 0 (never NULL)."""
    return lt("rsi_14", rsi_low) & gt("macd", 0.0) & gt("volume_change", 0.0)


def sell_signal(rsi_high: float = RSI_OVERBOUGHT, require_bollinger: bool = True) -> Column:
    """rsi_14 > 70 and price_momentum_5 < 0 and volume_change < 0, and bollinger_upper present."""
    sig = gt("rsi_14", rsi_high) & lt("price_momentum_5", 0.0) & lt("volume_change", 0.0)
    if require_bollinger:
        sig = sig & F.col("bollinger_upper").isNotNull()
    return sig


def target_label(buy: Column | None = None, sell: Column | None = None) -> Column:
    """'buy_target' if buy, else 'sell_target' if sell, else 'hold'."""
    buy = buy_signal() if buy is None else buy
    sell = sell_signal() if sell is None else sell
    return F.when(buy, "buy_target").when(sell, "sell_target").otherwise("hold")


def rule_label() -> Column:
    """The same rule as `target_label`, spelled buy / sell / hold."""
    return F.when(buy_signal(), "buy").when(sell_signal(), "sell").otherwise("hold")


def normalize_action(c: Column | str, missing: str | None = None) -> Column:
    """Lower-case and drop every literal '_target'; NULL becomes `missing`."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.replace(F.lower(c), F.lit("_target"), F.lit(""))
    return F.coalesce(out, F.lit(missing)) if missing is not None else out


def encode_action(c: Column | str, none_label: str = "none") -> Column:
    """buy -> 0, sell -> 1, hold -> 2, `none_label` -> NULL; anything else fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c == none_label, F.lit(None).cast("int"))
    for name, idx in ACTION_IDS.items():
        expr = expr.when(c == name, F.lit(idx))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unknown action label: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("int")
