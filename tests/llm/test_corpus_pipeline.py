import corpus_pipeline as C


def test_stages_keep_columns_and_decide(spark, odd):
    docs = before = spark.read.parquet(f"{odd}/documents.parquet")
    counts = []
    for name, stage in C.STAGES[:-1]:
        docs = C.stored(stage(spark, docs, odd), f"test_{name}")
        assert docs.dtypes == before.dtypes
        counts.append(docs.count())
    assert before.count() > counts[0] > counts[1] > counts[2] > 0.5 * before.count()
    last = C.STAGES[-1][1](spark, docs, odd)
    assert last.count() == counts[-1] and last.columns == [*before.columns, "shard"]


def test_empty_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in C.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() == 0
