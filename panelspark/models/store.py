"""Versioned model storage.

A model is saved to a new version folder and marked complete afterwards;
loading takes the newest complete version. Saving never overwrites, so a
reader never sees a half-written model and older versions stay available.

Which model serves is a decision of its own: `serve` and `roll_back` write a record
of each change, and scoring loads what the newest one names. A model that is only
trained and saved doesn't serve.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import latest_snapshot, write_snapshot

MARKER = "_MODEL_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(root: str) -> str:
    return f"{root}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, path: str, info: dict) -> None:
    jvm, fs, _ = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}"), False)
    out.write(bytearray(json.dumps(info).encode()))
    out.close()


def read_info(spark: SparkSession, path: str) -> dict:
    """The JSON written by `mark_complete` (read through the Hadoop filesystem API)."""
    jvm, fs, _ = _fs(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}"))
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def is_complete(spark: SparkSession, path: str) -> bool:
    _, fs, marker = _fs(spark, f"{path}/{MARKER}")
    return fs.exists(marker)


def latest_version(spark: SparkSession, root: str) -> str | None:
    jvm, fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.isDirectory() and s.getPath().getName().startswith("version="))
    for n in reversed(names):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/{MARKER}")):
            return f"{root}/{n}"
    return None


@dataclass(frozen=True)
class Serving:
    """The model that serves, and the one kept for a rollback."""

    version: str
    path: str
    kept_version: str | None = None
    kept_path: str | None = None


_SERVING = "version string, path string, kept_version string, kept_path string, since timestamp"


def serve(spark: SparkSession, root: str, chosen: Serving) -> Serving:
    """Record that `chosen` serves from now on."""
    record = (*astuple(chosen), dt.datetime.now())
    write_snapshot(spark.createDataFrame([record], _SERVING).coalesce(1), f"{root}/serving")
    return chosen


def serving(spark: SparkSession, root: str) -> Serving | None:
    path = latest_snapshot(spark, f"{root}/serving")
    return Serving(*spark.read.schema(_SERVING).parquet(path).first()[:4]) if path else None


def roll_back(spark: SparkSession, root: str) -> Serving:
    """Let the kept model serve, and keep the one that served. Doing it twice restores the first."""
    now = serving(spark, root)
    if now is None or now.kept_path is None:
        raise ValueError("no other model is kept")
    return serve(spark, root, Serving(now.kept_version, now.kept_path, now.version, now.path))


def serving_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the serving model, with its time."""
    return spark.read.schema(_SERVING).parquet(f"{root}/serving/*")
