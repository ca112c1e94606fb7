import random
from itertools import combinations

from panelspark.llm import decontaminate as D


def test_finds_copied_and_altered_passages_only(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "the of and in re un ma to".split() for b in "ka lo mi sen ter dra vu pon".split()]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(14 + 3 * i)) for i in range(15)] + [(90, "too short to tell"), (91, None), (None, text(30)), (3, None)]
    docs, leaked = [], set()
    for i in range(60):
        before, after = text(rng.randrange(200)), text(rng.randrange(200))
        if i < 30:
            passage = items[i % 15][1].split()
            if i >= 15:  # one word in seven replaced
                for at in range(rng.randrange(7), len(passage), 7):
                    passage[at] = "replaced"
            docs.append((i, f"{before} {' '.join(passage).upper()}! {after}", 1))
            leaked.add((i, i % 15))
        else:
            docs.append((i, f"{before} {after} too short to tell", 1))
    docs += [(70, None, 1), (71, "", 1), (None, items[0][1], 1), (0, docs[0][1], 1)]
    leaked.add((None, 0))
    table = spark.createDataFrame(docs, "doc_id long, text string, seed int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = D.overlaps(table, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == leaked
    exact = next(r for r in found if r["doc_id"] == 2)
    assert exact["matched_words"] == 20 and docs[2][1].split()[exact["doc_word"]] == items[2][1].split()[0].upper()
    kept = D.keep_clean(table, bench)
    assert kept.dtypes == table.dtypes
    assert {r["doc_id"] for r in kept.collect()} == {*range(30, 60), 70, 71}
    assert D.overlaps(table.limit(0), bench).count() == 0 and D.keep_clean(table, bench.limit(0)).count() == len(docs)


def test_a_large_benchmark_is_joined_by_a_shuffle(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a b {passage}"), (2, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    monkeypatch.setattr(D, "MAX_SENT_KEYS", 0)
    assert [tuple(r)[:4] for r in D.overlaps(docs, bench).collect()] == [(1, 5, 2, 20)]


def test_rows_without_an_id_are_searched(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(20)) for w in "vw")
    docs = spark.createDataFrame([(None, f"a b {first}"), (None, f"a b {second}"), (None, "clean"), (1, second), (1, "clean too"), (2, None), (None, None)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(None, second), (5, first), (None, None)], "item_id long, text string")
    found = {tuple(r)[:4] for r in D.overlaps(docs, bench).collect()}
    assert found == {(None, 5, 2, 20), (None, None, 2, 20), (1, None, 0, 20)}
    assert sorted(map(str, (tuple(r) for r in D.keep_clean(docs, bench).collect()))) == sorted(
        map(str, [(None, "clean"), (1, "clean too"), (2, None), (None, None)]))


def test_finds_a_passage_wherever_its_words_are_replaced(spark):
    rows, items = [], []
    for size, replaced in ((9, 1), (10, 1), (11, 1), (12, 2), (15, 3)):
        passage = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(passage)))
        for places in combinations(range(size), replaced):
            # of twelve words side by side, ten have to agree
            if size < 15 or any(sum(at <= p < at + 12 for p in places) <= 2 for at in range(4)):
                rows.append((len(rows), " ".join("other" if i in places else w for i, w in enumerate(passage))))
    found = D.overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {i for i, _ in rows}


def test_a_shared_instruction_gives_rows_for_documents_and_items_only(spark):
    instruction = " ".join(f"read{i}" for i in range(15))
    docs = [(i, f"d{i} before {instruction} after d{i}") for i in range(80)]
    items = [(i, f"{instruction} " + " ".join(f"item{i}x{k}" for k in range(20))) for i in range(90)]
    docs.append((500, f"start {items[7][1]}"))
    found = D.overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert len(rows) <= 2 * (len(docs) + len(items))
    pairs = {(a["doc_id"], b["item_id"]) for a in rows for b in rows if a["passage"] == b["passage"]}
    assert pairs == {(d, i) for d, _ in docs for i, _ in items}
    own = {r["item_id"]: r["matched_words"] for r in rows if r["doc_id"] == 500}
    assert own[7] == 35


def test_agrees_with_comparing_all_passages(spark):
    rng = random.Random(11)
    vocabulary = "a b c d".split()
    pieces = [[rng.choice(vocabulary) + str(rng.randrange(9)) for _ in range(rng.randrange(6, 14))] for _ in range(12)]

    def text(most):
        made = [w for _ in range(rng.randrange(1, most)) for w in rng.choice(pieces)]
        return [rng.choice(vocabulary) if rng.random() < 0.1 else w for w in made]

    docs, items = [text(7) for _ in range(60)], [text(4) for _ in range(40)]

    def overlap(doc, item):
        n = min(12, len(item))
        least = {9: 8, 10: 9}.get(n, 10)
        return n >= 9 and any(
            sum(0 <= d + k < len(doc) and doc[d + k] == item[i + k] for k in range(n)) >= least
            for d in range(-3, len(doc)) for i in range(len(item) - n + 1))

    table = lambda texts, key: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{key} long, text string")
    rows = D.overlaps(table(docs, "doc_id"), table(items, "item_id")).collect()
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if overlap(doc, item)}
    assert {(a["doc_id"], b["item_id"]) for a in rows for b in rows if a["passage"] == b["passage"]} == expected
    assert {(r["doc_id"], r["item_id"]) for r in rows} <= expected
    clean = {r["doc_id"] for r in D.keep_clean(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert clean == set(range(len(docs))) - {d for d, _ in expected}


def test_other_columns_may_have_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, 1, 2, "x"), (2, "clean", 1, 2, "y")], "doc_id long, text string, _doc int, row int, tokens string")
    bench = spark.createDataFrame([(5, passage, 3, "z")], "item_id long, text string, row int, seed string")
    assert [tuple(r) for r in D.keep_clean(docs, bench).collect()] == [(2, "clean", 1, 2, "y")]
    assert [tuple(r)[:4] for r in D.overlaps(docs, bench).collect()] == [(1, 5, 0, 20)]
