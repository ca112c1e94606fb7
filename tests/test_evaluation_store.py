"""The stored evaluation log equals a replay of the whole feed, whatever arrives when."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelspark.operators import evaluation_store as ST
from panelspark.schema import TABLE_SCHEMAS


def made_up_events(n: int, ids: int, seed: int) -> list[tuple]:
    rng, out = np.random.default_rng(seed), []
    documents = ['{"accuracy": %d, "x": [1, null]}', '{"b": {"c": %d}}', '{"x": null}', "{}", '{"cut off', None, "[1]"]
    for i in range(n):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=int(rng.integers(0, 400)))
        op = str(rng.choice(["save", "merge", "merge", "merge", "delete"], p=[0.3, 0.2, 0.2, 0.2, 0.1]))
        text = documents[rng.integers(0, len(documents))]
        text = text % i if text and "%d" in text else text
        named = (f"model {i % 3}", "test", at, None) if op == "save" else (None,) * 4
        out.append((i, f"id {rng.integers(0, ids)}", op, *named, None if op == "delete" else text, at))
    return out


def told(df) -> dict:
    """Records with their documents parsed, so that key order doesn't matter."""
    def document(text):
        try:
            return json.loads(text) if text else None
        except ValueError:
            return ("text", text)

    return {r["evaluation_id"]: (r["model_name"], r["dataset_type"], r["evaluation_timestamp"], r["saved_at"], document(r["metrics_json"]))
            for r in df.collect()}


def test_reads_only_new_files_and_touched_buckets(spark, tmp_path):
    feed, store = str(tmp_path / "feed"), str(tmp_path / "store")
    write = lambda rows: spark.createDataFrame(rows, TABLE_SCHEMAS["evaluation_events"]).coalesce(1).write.mode("append").parquet(feed)
    write(made_up_events(300, 100, 5))
    ST.refresh(spark, feed, store, buckets=16)
    manifest = ST._manifest(spark, store)
    write([(1000, "id 1", "delete", None, None, None, None, None, dt.datetime(2025, 1, 1))])
    new = ST._new_files(spark, feed, manifest)
    assert new.count() == 1
    scan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "DataFilters: [(file_modification_time" in scan(new)
    one = ST._stored(spark, manifest, [7])  # of 16 buckets
    assert "PartitionFilters: [isnotnull(bucket" in scan(one) or "PartitionFilters: [bucket" in scan(one)
    assert 0 < one.count() < ST._stored(spark, manifest).count() / 5
    ST.refresh(spark, feed, store, buckets=16)
    assert len(ST._manifest(spark, store).parts) == 1 and ST._manifest(spark, store).base == manifest.base
    assert ST.stored_log(spark, store).where(F.col("evaluation_id") == "id 1").count() == 0
