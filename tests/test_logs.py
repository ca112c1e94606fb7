import json
import math

import duckdb
import pandas as pd
import pytest

from panelspark.plans import logs as L
from tests.oracle import assert_matches

BASES = ["sf001", "odd"]


def replay(base_dir):
    """Brute-force replay of the evaluation change feed, one event at a time."""
    ev = duckdb.sql(f"select * from '{base_dir}/evaluation_events.parquet'").df()
    ev = ev.drop_duplicates("event_id").sort_values(["event_time", "event_id"])
    state, saved_report = {}, {}
    for e in ev.itertuples(index=False):
        i = e.evaluation_id
        mj = None if e.metrics_json is None or (isinstance(e.metrics_json, float)) else e.metrics_json
        if e.op == "save":
            state[i] = dict(model_name=e.model_name, dataset_type=e.dataset_type,
                            evaluation_timestamp=e.evaluation_timestamp, visualization_path=e.visualization_path,
                            metrics_json=mj, saved_at=e.event_time)
            saved_report[i] = mj
        elif e.op == "delete":
            state.pop(i, None)
            saved_report.pop(i, None)
        elif e.op == "merge" and i in state:
            try:
                extra = json.loads(mj) if mj is not None else None
            except ValueError:
                extra = None
            if not isinstance(extra, dict):
                continue
            try:
                cur = json.loads(state[i]["metrics_json"]) if state[i]["metrics_json"] else {}
            except ValueError:
                cur = {}
            if not isinstance(cur, dict):
                cur = {}
            cur.update(extra)
            state[i]["metrics_json"] = json.dumps(cur)
    return state, saved_report


def canon(text):
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except ValueError:
        return "RAW:" + text


@pytest.mark.parametrize("base", BASES)
def test_evaluation_log_apply(spark, request, base):
    d = request.getfixturevalue(base)
    state, _ = replay(d)
    got = {r["evaluation_id"]: r for r in L.evaluation_log_apply(spark, d).collect()}
    assert set(got) == set(state)
    for i, s in state.items():
        g = got[i]
        assert canon(g["metrics_json"]) == canon(s["metrics_json"]), i
        assert g["model_name"] == s["model_name"] and g["dataset_type"] == s["dataset_type"]
        assert g["visualization_path"] == s["visualization_path"]


@pytest.mark.parametrize("base", BASES)
def test_evaluation_metrics(spark, request, base):
    d = request.getfixturevalue(base)
    state, saved = replay(d)
    ext = {r["evaluation_id"]: r for r in L.evaluation_metrics_extract(spark, d).collect()}
    assert set(ext) == set(state)
    for i, rep in saved.items():
        try:
            obj = json.loads(rep) if rep else {}
        except ValueError:
            obj = {}
        obj = obj if isinstance(obj, dict) else {}
        for c in ("buy", "sell", "hold"):
            if isinstance(obj.get(c), dict):
                assert ext[i][f"precision_{c}"] == pytest.approx(float(obj[c].get("precision", 0.0)))
            else:
                assert ext[i][f"precision_{c}"] is None
        acc = obj.get("accuracy", 0.0)
        assert ext[i]["accuracy"] == pytest.approx(float(acc) if isinstance(acc, (int, float)) else 0.0)
    long = L.evaluation_metrics_long(spark, d).collect()
    keys = [(r["evaluation_id"], r["metric"]) for r in long]
    assert len(keys) == len(set(keys))
    for r in long:
        doc = json.loads(state[r["evaluation_id"]]["metrics_json"])
        if r["metric"].endswith("_accuracy"):
            assert r["value"] == pytest.approx(doc["accuracy"])
    summ = {r["model_name"]: r for r in L.evaluation_summary(spark, d).collect()}
    assert sum(r["total_evaluations"] for r in summ.values()) == len(state)
    latest = L.latest_evaluation_per_model(spark, d).collect()
    for r in latest:
        cands = [(s["evaluation_timestamp"], i) for i, s in state.items() if s["model_name"] == r["model_name"]
                 and not pd.isna(s["evaluation_timestamp"])]
        if cands:
            assert r["evaluation_id"] == max(cands)[1]


@pytest.mark.parametrize("base", BASES)
def test_training_and_activity_sql(spark, request, base):
    d = request.getfixturevalue(base)
    assert_matches(L.training_request_summary(spark, d), L.TRAINING_SUMMARY_SQL, d)
    assert_matches(L.training_request_lookup(spark, d), L.TRAINING_LOOKUP_ALL_SQL, d)
    assert_matches(L.training_queue(spark, d), L.TRAINING_QUEUE_SQL, d)
    assert_matches(L.training_requests_by_date(spark, d, "2021-01-01", "2021-06-30"),
                   L.requests_by_date_sql("2021-01-01", "2021-06-30"), d)
    assert_matches(L.latest_training_request_per_model(spark, d), L.LATEST_REQUEST_SQL, d)
    assert_matches(L.training_run_summary(spark, d), L.RUN_SUMMARY_SQL, d)
    assert_matches(L.activity_endpoint_daily(spark, d), L.ENDPOINT_DAILY_SQL, d)
    assert_matches(L.activity_predict_requests(spark, d), L.PREDICT_REQUESTS_SQL, d)


def test_lookup_filters(spark, sf001):
    one = L.training_request_lookup(spark, sf001, status="failed").collect()
    assert one and all(r["status"] == "failed" for r in one)


def test_config_validate(spark, sf001):
    rows = {r["request_id"]: r for r in L.training_config_validate(spark, sf001).collect()}
    src = duckdb.sql(f"select request_id, request_payload from '{sf001}/training_requests.parquet'").fetchall()
    known = {"model_type", "test_size", "val_size", "n_jobs", "epochs", "batch_size", "lr", "lookback",
             "horizon", "units", "dropout"}

    def expect(p):
        try:
            o = json.loads(p) if p is not None else None
        except ValueError:
            o = None
        if not isinstance(o, dict):
            return "no_payload"
        if set(o) - known:
            return "unknown_key"
        if "model_type" in o and o["model_type"] not in ("random_forest", "rf", "lstm"):
            return "bad_model_type"

        def num(v):
            return isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v)

        for k in ("test_size", "val_size"):
            if k in o and not (num(o[k]) and 0 < o[k] < 1):
                return "bad_value"
        for k in ("n_jobs", "epochs", "batch_size", "lookback", "horizon", "units"):
            if k in o and not (isinstance(o[k], int) and not isinstance(o[k], bool) and o[k] > 0):
                return "bad_value"
        if "lr" in o and not (num(o["lr"]) and o["lr"] > 0):
            return "bad_value"
        if "dropout" in o and not (num(o["dropout"]) and 0 <= o["dropout"] < 1):
            return "bad_value"
        return None

    assert len(rows) == len(src)
    for rid, p in src:
        assert rows[rid]["reason"] == expect(p), (rid, p)
        assert rows[rid]["valid"] == (expect(p) is None)


def test_model_comparison(spark, sf001):
    from panelspark.plans import predictions as PP

    rows = {r["model_name"]: r for r in L.model_comparison(spark, sf001).collect()}
    summ = {r["model_name"]: r for r in L.evaluation_summary(spark, sf001).collect()}
    rep = {r["model_name"]: r for r in PP.prediction_class_report(spark, sf001).filter("label = 'macro avg'").collect()}
    assert set(rows) == set(summ) | set(rep)
    for m, r in rows.items():
        if m in summ and m in rep:
            assert r["gap"] == pytest.approx(rep[m]["accuracy"] - summ[m]["avg_accuracy"])
        else:
            assert r["gap"] is None


def test_evaluation_lookup(spark, sf001):
    whole = {r["evaluation_id"]: r["model_name"] for r in L.evaluation_log_apply(spark, sf001).collect()}
    got = lambda **lists: sorted(r["evaluation_id"] for r in L.evaluation_lookup(spark, sf001, **lists).collect())
    names = lambda *n: spark.createDataFrame([(x,) for x in n], "name string")
    some = sorted(whole)[:3]
    model = whole[some[0]]
    assert got() == sorted(whole)
    assert got(evaluation_ids=[*some, some[0], "none such"]) == some and got(evaluation_ids=[]) == [] == got(models=names())
    assert got(models=names(model, None, model.upper() + " ")) == sorted(i for i, m in whole.items() if m == model)
    assert got(evaluation_ids=some, models=names(model)) == [i for i in some if whole[i] == model]
    serving = {r[0] for r in spark.read.parquet(f"{sf001}/prediction_log.parquet").where("model_type = 'lstm'").select("model_name").distinct().collect()}
    found = L.serving_sequence_evaluations(spark, sf001)
    assert sorted(r["evaluation_id"] for r in found.collect()) == sorted(i for i, m in whole.items() if m in serving)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
