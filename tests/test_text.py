"""Documents and numbers kept as text: only whole ones count, in every job that reads them."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelspark.functions import parse_json, parse_number
from panelspark.operators import panel as P
from panelspark.schema import FEATURES

DOCUMENTS = ['{"a": 1}', ' {"a": null}\n', "[1, 2]", "null", '"x"', "", "{", '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "1],[2", '{"a": 1}]', None]


def test_only_whole_documents_are_json(spark):
    def parses(text):
        try:
            return text is not None and (json.loads(text) or True)
        except ValueError:
            return False

    got = spark.createDataFrame([(t,) for t in DOCUMENTS], "text string").select("text", F.to_json(parse_json("text")).alias("json")).collect()
    for r in got:
        assert (r["json"] is not None) == bool(parses(r["text"])), r
        assert r["json"] is None or json.loads(r["json"]) == json.loads(r["text"])


@pytest.mark.parametrize("text,number", [("12.5", 12.5), (" -3 ", -3.0), ("1e3", 1000.0), (".5", 0.5), ("+7.", 7.0), ("5d", None), ("5f", None), ("NaN", None),
                                         ("Infinity", None), ("0x1p3", None), ("", None), (".", None), ("1 2", None), (None, None)])
def test_numbers(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t"))).first()[0] == number


def test_text_features(spark):
    rows = spark.createDataFrame([("1.5", "a"), ("5d", "a"), ("Infinity", "a"), ("nan", "a"), ("2", None)], "close string, label string")
    assert [r["close"] for r in P.coerce_numeric(rows, ["close"], "label").collect()] == [1.5, float("inf")]


def test_profile_of_huge_values_and_of_nothing(spark):
    rows = spark.createDataFrame([(1.5e308,)] * 3, "v double").select(*[F.col("v").alias(f) for f in FEATURES])
    for r in P.quality_profile(rows).collect():
        assert r["mean"] == pytest.approx(1.5e308) and r["beyond_float32_count"] == 3
    empty = P.quality_profile(rows.limit(0)).collect()
    assert [r["feature"] for r in empty] == FEATURES and all(r["null_count"] == r["finite_count"] == 0 and r["mean"] is None for r in empty)
