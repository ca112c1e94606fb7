from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelspark.plans import logs as L
from panelspark.plans import quotes as Q
from panelspark.schema import TABLE_SCHEMAS
from panelspark.session import job_dir
from panelspark.streaming import jobs as SJ
from tests.test_logs import canon


def staged(spark, base_dir, tmp_path, name, split_col):
    """Copy a table into a folder of Parquet files in two loads; returns (folder, load_second)."""
    src = spark.read.parquet(f"{base_dir}/{name}.parquet")
    folder = str(tmp_path / "src")
    target = f"{folder}/{name}.parquet"
    h = F.pmod(F.xxhash64(F.col(split_col).cast("string")), F.lit(2))
    src.filter(h == 0).repartition(3).write.parquet(target)

    def second():
        src.filter(h == 1).repartition(2).write.mode("append").parquet(target)

    return folder, second


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_activity_stream_restart(spark, sf001, tmp_path):
    folder, second = staged(spark, sf001, tmp_path, "api_activity", "log_id")
    first = SJ.activity_log_stream(spark, folder, max_files_per_trigger=1).count()
    second()
    out = SJ.activity_log_stream(spark, folder, max_files_per_trigger=1)
    again = SJ.activity_log_stream(spark, folder)
    src = spark.read.parquet(f"{sf001}/api_activity.parquet").filter(F.col("status").isin("success", "error"))
    assert 0 < first < out.count()
    assert out.groupBy("log_id").count().filter("count > 1").count() == 0
    same_rows(out.drop("day"), src)
    same_rows(again, out)


def test_quotes_stream_matches_batch(spark, odd, tmp_path):
    folder, second = staged(spark, odd, tmp_path, "featured_quotes", "ticker")
    SJ.quotes_stream_label(spark, folder)
    second()
    out = SJ.quotes_stream_label(spark, folder)
    same_rows(out, Q.quotes_preprocess_label(spark, odd))


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_evaluation_stream_matches_batch(spark, request, base, tmp_path):
    d = request.getfixturevalue(base)
    # late halves: the second load holds events older than ones already applied
    folder, second = staged(spark, d, tmp_path, "evaluation_events", "event_id")
    SJ.evaluation_log_stream(spark, folder, max_files_per_trigger=1)
    second()
    out = {r["evaluation_id"]: r for r in SJ.evaluation_log_stream(spark, folder, max_files_per_trigger=1).collect()}
    want = {r["evaluation_id"]: r for r in L.evaluation_log_apply(spark, d).collect()}
    assert set(out) == set(want)
    for i, r in want.items():
        assert canon(out[i]["metrics_json"]) == canon(r["metrics_json"])
        assert out[i]["model_name"] == r["model_name"] and out[i]["saved_at"] == r["saved_at"]


def test_evaluation_stream_forgets_what_cannot_matter(spark, tmp_path):
    """Made-up events: only the newest save and what follows it are looked at again."""
    schema = TABLE_SCHEMAS["evaluation_events"]

    def arrive(*events):
        rows = [{f: None for f in schema.names} | {"evaluation_id": "a", "event_id": i, "op": op, "metrics_json": text,
                                                  "event_time": datetime(2030, 1, 1, 0, 0, i, 7)} for i, op, text in events]
        spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/evaluation_events.parquet")
        return SJ.evaluation_log_stream(spark, str(tmp_path)).collect()

    arrive((1, "save", '{"x": 1}'), (4, "merge", '{"y": 4}'))
    assert [canon(r["metrics_json"]) for r in arrive((3, "save", '{"x": 3}'))] == [canon('{"x": 3, "y": 4}')]
    late = arrive((2, "delete", None))
    assert [canon(r["metrics_json"]) for r in late] == [canon('{"x": 3, "y": 4}')]
    assert late[0]["saved_at"].microsecond == 7
    written = spark.read.parquet(job_dir(spark, "evaluation_log_stream", f"{tmp_path}/evaluation_events.parquet") + "/events")
    assert written.where("batch = 2").count() == 2
    assert arrive((5, "delete", None)) == []


def test_daily_actions_stream(spark, odd, tmp_path):
    folder, second = staged(spark, odd, tmp_path, "prediction_log", "prediction_id")
    SJ.prediction_stream_daily_actions(spark, folder)
    second()
    out = SJ.prediction_stream_daily_actions(spark, folder)
    from panelspark.functions import normalize_action, utc_day

    log = spark.read.parquet(f"{odd}/prediction_log.parquet")
    want = log.groupBy(
        "model_name", utc_day("requested_at").alias("day"), normalize_action("predicted_action", "none").alias("action")
    ).agg(F.count_distinct("prediction_id").alias("predictions"))
    same_rows(out, want)


RUNNER = """
import sys
from pyspark.sql import SparkSession
from panelspark.streaming import jobs as SJ
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
out = SJ.activity_log_stream(spark, sys.argv[1])
print("ROWS", out.count(), out.select("log_id").distinct().count())
"""


def test_stream_resumes_in_a_new_process(spark, sf001, tmp_path):
    import os
    import subprocess
    import sys

    folder, second = staged(spark, sf001, tmp_path, "api_activity", "log_id")
    ckpt = str(tmp_path / "shared")
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}

    def run():
        res = subprocess.run([sys.executable, "-c", RUNNER, folder, ckpt], capture_output=True, text=True,
                             env=env, timeout=600)
        line = [x for x in res.stdout.splitlines() if x.startswith("ROWS")]
        assert line, res.stderr[-2000:]
        _, rows, ids = line[0].split()
        return int(rows), int(ids)

    first = run()
    second()
    after = run()
    again = run()
    total = spark.read.parquet(f"{sf001}/api_activity.parquet").filter(F.col("status").isin("success", "error")).count()
    assert first[0] < after[0] == after[1] == total
    assert again == after
