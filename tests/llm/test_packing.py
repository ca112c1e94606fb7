import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import packing as P


def letters(text: str) -> np.ndarray:
    """A plain stand-in for a tokenizer: one id a character."""
    return np.array([ord(c) for c in text], np.uint32)


def unpacked(rows, capacity: int) -> tuple[dict, int]:
    """Ids of every document put together again, and the padding; checks each sequence on the way."""
    pieces, padding = defaultdict(list), 0
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for r in rows:
        ids, at = np.frombuffer(r["tokens"], "<u4"), 0
        for p in r["pieces"]:
            assert p["offset"] == at and p["length"] > 0
            pieces[p["doc_id"]].append((p["start"], p["doc_tokens"], ids[at: at + p["length"]].tolist()))
            at += p["length"]
        assert len(ids) == capacity or (len(ids) == at and at & (at - 1) == 0 and at < capacity)
        assert not ids[at:].any()
        padding += len(ids) - at
    return pieces, padding


@pytest.mark.parametrize("capacity", [64, 1024])
def test_every_id_lies_in_one_piece(spark, tmp_path, capacity):
    rng = np.random.default_rng(5)
    texts = {i: "".join(map(chr, rng.integers(97, 123, n))) for i, n in enumerate([*rng.integers(0, 900, 300), 20_000, 1023, 1024, 511])}
    texts |= {1000: "", 1001: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, tokens string").repartition(3)
    pieces, padding = unpacked(P.write_packed(docs, str(tmp_path / "out"), letters, capacity).collect(), capacity)
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        told = [*letters(text or "").tolist(), P.END]
        got = sorted(pieces[i])
        assert [s for s, *_ in got] == np.cumsum([0] + [len(x) for *_, x in got[:-1]]).tolist()
        assert [x for *_, ids in got for x in ids] == told and {n for _, n, _ in got} == {len(told)}
    assert padding < 0.02 * sum(len(t or "") + 1 for t in texts.values())


def test_a_class_is_full_with_its_count():
    packer = P.Packer()
    filled = [s for i in range(9) for s in packer.add(i, np.ones(341, np.uint32))]
    assert [[i for i, *_ in s] for s in filled] == [[0, 1, 2], [3, 4, 5], [6, 7, 8]] and not list(packer.rest())
    for i in range(5):
        assert not list(packer.add(i, np.ones(100, np.uint32)))
    assert [sum(len(x) for *_, x in s) for s in packer.rest()] == [256, 128, 64, 32, 16, 4]


def test_cuts_leave_no_small_pieces():
    first = P.cuts()
    for n in range(1, P.CAPACITY + 1):
        left = n
        while first[left]:
            assert first[left] >= P.LEAST_PIECE
            left -= first[left]
        assert left >= min(n, P.LEAST_PIECE)


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "ab"), (7, "same"), (7, "same")], "doc_id long, text string")
    pieces, _ = unpacked(P.write_packed(docs, str(tmp_path / "odd"), letters).collect(), P.CAPACITY)
    assert sum(len(x) for *_, x in pieces[None]) == 3 and sum(len(x) for *_, x in pieces[7]) == 10
    assert P.write_packed(docs.limit(0), str(tmp_path / "none"), letters).count() == 0
    with pytest.raises(ValueError):
        P.write_packed(docs, str(tmp_path / "bad"), letters, capacity=1000)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    with open(path, encoding="utf-8") as text:
        encode = P.ByteLevelEncoder(text.read())
    told = Tokenizer.from_file(path)
    assert (encode._fast is None) == (file == "word_bpe_49k.json")
    for text in ["", "It's 12 o'clock.\n\n  Já são três horas… 中文 \U0001F600", " " * 50 + "x", "a<|endoftext|>b", "\t\r\n \x00\x7f", " " * 700_000]:
        assert encode(text).tolist() == told.encode(text, add_special_tokens=False).ids


def test_documents(spark, sf0001):
    rows = P.pack_documents(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    per_doc = rows.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("doc_tokens"))
    assert per_doc.where("n = doc_tokens").count() == docs.count()
    sizes = [r[0] for r in rows.groupBy("sequence_id").agg(F.sum("length")).select("sum(length)").collect()]
    assert sum(P.CAPACITY - n for n in sizes if n & (n - 1)) < 0.02 * sum(sizes)
