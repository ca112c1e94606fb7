"""Column expressions: finiteness tests, clipping, rule signals, action labels."""

from panelspark.functions.columns import all_finite, clip_for_scoring, is_finite, utc_day
from panelspark.functions.labels import (
    buy_signal,
    encode_action,
    normalize_action,
    rule_label,
    sell_signal,
    target_label,
)
from panelspark.functions.text import is_json, parse_json, parse_number, parse_object

__all__ = [
    "all_finite",
    "buy_signal",
    "clip_for_scoring",
    "encode_action",
    "is_finite",
    "is_json",
    "normalize_action",
    "parse_json",
    "parse_number",
    "parse_object",
    "rule_label",
    "sell_signal",
    "target_label",
    "utc_day",
]
