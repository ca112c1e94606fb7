import glob
import struct

import pytest
from pyspark.sql import functions as F

from panelspark.llm import training_order as T


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 1023, 5000])
def test_permutation_is_one(spark, n):
    got = [r[0] for r in spark.range(n).select(T.permuted(F.col("id"), n)).collect()]
    assert sorted(got) == list(range(n))
    assert n < 50 or got != sorted(got)
    assert n < 50 or got != [r[0] for r in spark.range(n).select(T.permuted(F.col("id"), n, key=1)).collect()]


def test_round_trip(spark, tmp_path):
    texts = {i: "é" * i + "\nline " * (i % 9) for i in range(120)} | {500: "x" * 5000, 501: "", 502: None}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, slot int")
    rows = T.write_in_order(docs, str(tmp_path / "out"), tokens=64, shard_sequences=50).collect()
    shards = [list(T.read_shard(f, tokens=64)) for f in sorted(glob.glob(f"{tmp_path}/out/shards/part-*"))]
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert [len(s) for s in shards[:-1]] == [50] * (len(shards) - 1) and sum(map(len, shards)) == len(rows)
    pieces = {}
    for r in rows:
        assert r["offset"] == r["slot"] % 50 * 65
        pieces[r["doc_id"], r["piece"]] = shards[r["shard"]][r["offset"] // 65]
    for i, text in texts.items():
        whole = b"".join(pieces[key] for key in sorted(pieces) if key[0] == i)
        assert whole.rstrip(bytes([T.PADDING])) == (text or "").encode() + bytes([T.END])
    file = sorted(glob.glob(f"{tmp_path}/out/shards/part-*"))[0]
    assert list(T.read_shard(file, first=47, tokens=64)) == shards[0][47:]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert T.write_in_order(docs, str(tmp_path / "out")).count() == 0


def test_tokenizer_of_the_caller(spark, tmp_path):
    # ids include 10, a line feed's byte, and more than two bytes hold
    coder = T.Tokenizer(lambda texts: [[10 + 70_000 * len(w) for w in t.split()] for t in texts], end=1, padding=2)
    texts = {1: "a bb " * 9, 2: "", 3: None, 4: "ccc " * 7}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = T.write_in_order(docs, str(tmp_path / "out"), tokens=8, shard_sequences=4, tokenizer=coder).collect()
    shards = [list(T.read_shard(f, tokens=8, tokenizer=coder)) for f in sorted(glob.glob(f"{tmp_path}/out/shards/part-*"))]
    for i, text in texts.items():
        pieces = sorted((r["piece"], shards[r["shard"]][r["offset"] // 33]) for r in rows if r["doc_id"] == i)
        ids = [x for _, piece in pieces for x in struct.unpack("<8I", piece)]
        told = [*coder.encode([text or ""])[0], 1]
        assert ids == told + [2] * (-len(told) % 8)
