"""The evaluation log kept between runs, brought up to date with the events that are new.

What the log needs to know is small: per evaluation the newest save or delete,
and per key of its metrics document the newest merge that carries it. Both are
maxima over (event_time, event_id), so events may come late, twice or in any
order, and two parts of the log join by taking maxima again.

The store is a base, bucketed by evaluation id, and the small parts that later
runs added. A run reads the feed's new files, those parts, and of the base only
the buckets with an evaluation that the new events name; now and then it folds
all of it into a new base. A manifest written last says what belongs to the log, so
a run that stops midway changes nothing. Files are never altered; those of older
manifests can be removed once nobody reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import parse_json, parse_object
from panelspark.operators.evaluation_log import RECORD_COLUMNS
from panelspark.schema import TABLE_SCHEMAS
from panelspark.session import latest_snapshot, write_and_read, write_snapshot

BUCKETS = 32
#: Parts beside the base after which a run folds them in.
MOST_PARTS = 8
#: Files that appear so long after they were written are still noticed.
OVERLAP = dt.timedelta(days=1)

_SAVED = ["op", "model_name", "dataset_type", "evaluation_timestamp", "visualization_path", "metrics_json"]
_ENTRY = ["evaluation_id", "turn", "key", "at", "saved", "value"]


@dataclass(frozen=True)
class Manifest:
    """What the stored log consists of, and which files of the feed it has read."""

    base: str
    buckets: int
    parts: list[str]
    #: When the newest file read so far was written, and the files read that are hardly older.
    until: dt.datetime
    recent: list[str]


_MANIFEST = "base string, buckets int, parts array<string>, until timestamp, recent array<string>"


def entries(events: DataFrame) -> DataFrame:
    """What events leave to remember: a `turn` (save or delete), or a merge's value per `key` of its document.

    A merge also gives an entry without key, as an empty document counts too. A
    merge of something other than a JSON object gives none.
    """
    at = F.struct("event_time", "event_id").alias("at")
    turns = events.where(F.col("op").isin("save", "delete")).select(
        "evaluation_id", F.lit(True).alias("turn"), F.lit(None).cast("string").alias("key"), at,
        F.struct(*_SAVED).alias("saved"), F.lit(None).cast("string").alias("value"))
    document = parse_object("metrics_json")
    pairs = F.transform(F.map_entries(document), lambda e: F.struct(e["key"].alias("key"), F.to_json(e["value"]).alias("value")))
    empty = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))
    merges = events.where((F.col("op") == "merge") & document.isNotNull()).select(
        "evaluation_id", F.lit(False).alias("turn"), at, F.lit(None).cast(turns.schema["saved"].dataType).alias("saved"),
        F.inline(F.concat(F.array(empty), pairs)))
    return newest(turns.unionByName(merges))


def newest(found: DataFrame) -> DataFrame:
    """The newest entry per evaluation, kind and key. Grouping also by key spreads an evaluation with many merges."""
    return found.groupBy("evaluation_id", "turn", "key").agg(
        F.max("at").alias("at"), F.max_by(F.struct("saved", "value"), "at").alias("v")).select(
        "evaluation_id", "turn", "key", "at", "v.saved", "v.value")


def records(known: DataFrame) -> DataFrame:
    """The live records that `newest` entries describe, as `evaluation_log.apply_events` gives them."""
    merge = F.when(~F.col("turn"), F.struct("at", "key", "value"))
    per_id = known.groupBy("evaluation_id").agg(
        F.max(F.when(F.col("turn"), F.col("at"))).alias("at"),
        F.first(F.when(F.col("turn"), F.col("saved")), ignorenulls=True).alias("saved"), F.collect_list(merge).alias("merges"))
    live = per_id.where("saved.op = 'save'").withColumn("merges", F.filter("merges", lambda m: m["at"] > F.col("at")))
    new = F.map_from_entries(F.transform(F.filter("merges", lambda m: m["key"].isNotNull()),
                                         lambda m: F.struct(m["key"], F.try_parse_json(m["value"]))))
    old = F.coalesce(parse_object("saved.metrics_json"), F.create_map().cast("map<string,variant>"))
    merged = F.to_json(F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(new, k)), new))
    return live.select(
        "evaluation_id", *[F.col(f"saved.{c}").alias(c) for c in _SAVED[1:-1]],
        F.when(F.size("merges") > 0, merged).otherwise(F.col("saved.metrics_json")).alias("metrics_json"),
        F.col("at.event_time").alias("saved_at"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per evaluation whose record differs: `change` (added, removed, changed) and the record in `after`.

    Documents are compared as JSON, so key order and spacing don't matter.
    """
    def told(side: str) -> Column:
        document = F.coalesce(F.to_json(parse_json(f"{side}.metrics_json")), F.col(f"{side}.metrics_json"))
        return F.struct(*[F.col(f"{side}.{c}") for c in RECORD_COLUMNS if c != "metrics_json"], document.alias("metrics_json"))

    missing = lambda side: F.col(f"{side}.evaluation_id").isNull()
    change = F.when(missing("b"), "added").when(missing("a"), "removed").otherwise("changed")
    return before.alias("b").join(after.alias("a"), F.col("b.evaluation_id") == F.col("a.evaluation_id"), "full").where(
        missing("a") | missing("b") | ~told("a").eqNullSafe(told("b"))).select(
        F.coalesce("a.evaluation_id", "b.evaluation_id").alias("evaluation_id"), change.alias("change"),
        *[F.col(f"a.{c}").alias(c) for c in RECORD_COLUMNS[1:]])


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("evaluation_id"), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, store: str) -> Manifest | None:
    path = latest_snapshot(spark, f"{store}/manifest")
    return Manifest(*spark.read.schema(_MANIFEST).parquet(path).first()) if path else None


def _stored(spark: SparkSession, manifest: Manifest | None, buckets: list[int] | None = None) -> DataFrame:
    """All entries of the log, or those that `buckets` of the base and the parts hold."""
    schema = entries(spark.createDataFrame([], TABLE_SCHEMAS["evaluation_events"])).schema
    if manifest is None:
        return spark.createDataFrame([], schema)
    base = spark.read.schema(f"{schema.toDDL()}, bucket int").parquet(manifest.base)
    if buckets is not None:
        base = base.where(F.col("bucket").isin(buckets))
    parts = spark.read.schema(schema).parquet(*manifest.parts) if manifest.parts else spark.createDataFrame([], schema)
    return base.select(*_ENTRY).unionByName(parts)


def version(spark: SparkSession, store: str) -> str:
    """A name of the stored log's present state."""
    return latest_snapshot(spark, f"{store}/manifest").rsplit("=", 1)[1]


def stored_log(spark: SparkSession, store: str) -> DataFrame:
    """All records of the stored log."""
    return records(newest(_stored(spark, _manifest(spark, store))))


def _new_files(spark: SparkSession, feed: str, manifest: Manifest | None) -> DataFrame:
    """Events of the files that the log hasn't read. Both conditions are met from the file listing alone."""
    events = spark.read.schema(TABLE_SCHEMAS["evaluation_events"]).parquet(feed)
    if manifest is None:
        return events
    return events.where((F.col("_metadata.file_modification_time") > F.lit(manifest.until - OVERLAP))
                        & ~F.col("_metadata.file_path").isin(manifest.recent))


def refresh(spark: SparkSession, feed: str, store: str, most_parts: int = MOST_PARTS, buckets: int = BUCKETS) -> DataFrame:
    """Bring the log in the folder `store` up to date with the change feed in the folder `feed`.

    Returns every record that changed (see `changes`), written in `store` before
    the log itself moves on: after a stop the next run gives them again. Without
    new events there are no rows and nothing is written. `buckets` counts for the
    next base, which is written after `most_parts` runs.
    """
    manifest = _manifest(spark, store)
    events = _new_files(spark, feed, manifest)
    files = events.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("written")).groupBy(
        "file").agg(F.max("written").alias("written")).collect()
    if not files:
        nothing = _stored(spark, None)
        return changes(records(nothing), records(nothing))
    run = uuid.uuid4().hex
    found = entries(events)
    part = write_snapshot(found, f"{store}/parts/{run}")
    new = spark.read.schema(found.schema).parquet(part)
    ids = new.select("evaluation_id").distinct()
    touched = [b for b, in ids.select(_bucket(manifest.buckets)).distinct().collect()] if manifest else []
    old = newest(_stored(spark, manifest, touched).join(ids, "evaluation_id", "left_semi"))
    changed = write_and_read(spark, changes(records(old), records(newest(old.unionByName(new)))), f"{store}/changes/{run}")

    parts = (manifest.parts if manifest else []) + [part]
    base, of_base = (manifest.base, manifest.buckets) if manifest else (None, buckets)
    if base is None or len(parts) > most_parts:
        whole = newest(_stored(spark, manifest).unionByName(new)).withColumn("bucket", _bucket(buckets))
        base, parts = write_snapshot(whole.repartition("bucket"), f"{store}/base/{run}", ["bucket"]), []
        of_base = buckets
    until = max([f["written"] for f in files] + ([manifest.until] if manifest else []))
    recent = [f["file"] for f in files if f["written"] > until - OVERLAP] + (manifest.recent if manifest else [])
    write_snapshot(spark.createDataFrame([(base, of_base, parts, until, recent)], _MANIFEST), f"{store}/manifest")
    return changed
