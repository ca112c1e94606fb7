import os

from panelspark.llm import toxicity as T


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = T.score_documents(spark, base).where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    toxic, plain = ([r["score"] for r in rows if r["toxic"] == y] for y in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in plain) / (len(toxic) * len(plain))
    assert above > 0.85
    assert sum(x >= 0.5 for x in plain) < 0.05 * len(plain)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "a word " * 50000, 0.5), (3, "a", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, toxic int")
    for model in (T.train([]), T.train(T.training_rows(docs, labels)), T.train([("nice day", 0), ("bad day", 1)] * 20)):
        scores = [r["score"] for r in T.score(docs, model, ["doc_id", "score"]).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert T.score(docs.limit(0), T.train([]), ["doc_id"]).count() == 0
