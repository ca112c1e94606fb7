"""Documents that hold passages of benchmark items, also with words replaced.

A spaced seed looks at some of the words of a window and ignores the rest, so a
replaced word at an ignored place doesn't hide a copied passage. Hashes of the
seen words of every window are looked up among those of the benchmark. Around
the hits, passages are compared: two of them are alike if they have a choice of
words in common that is large enough.

Many items can share a passage, such as an instruction, and many documents can
hold it. Documents are therefore matched with the group of items that have the
passage, never with each of them.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import read, stored

#: Places of a nine-word window that each mask looks at. Wherever the words are
#: replaced in a passage that still counts, one mask sees none of them.
MASKS = ((0, 1, 3, 6, 8), (0, 2, 5, 7, 8), (1, 3, 4, 5, 7))
SPAN = 9
#: A passage counts if, of so many words side by side, at least so many agree.
#: An item that is shorter has to agree in the same share of its words.
PASSAGE_WORDS = 12
AGREEING_WORDS = 10
#: Seeds, or numbers of documents, that are sent to every executor; more of them are joined by a shuffle.
MAX_SENT_KEYS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case words without punctuation; null has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """`key`, the text, and a number `row` of both, which tells rows apart whose id is null or repeats."""
    return rows.select(key, "text", F.xxhash64(key, "text").alias("row"))


def hashed(texts: DataFrame) -> DataFrame:
    """Replace the text by `tokens`, its hashed words."""
    return texts.withColumn("tokens", F.transform(words(F.col("text")), lambda w: F.xxhash64(w))).drop("text")


def sent(keys: DataFrame, rows: int) -> DataFrame:
    """`keys`, one number a row, sent to every executor if they are at most `rows` <= MAX_SENT_KEYS."""
    return F.broadcast(keys) if rows <= MAX_SENT_KEYS else keys


def seeds(tokens: Column) -> Column:
    """Hashes of all windows of hashed words, by place and mask: place p, mask m is entry p * masks + m."""
    begins = F.sequence(F.lit(0), F.size(tokens) - SPAN)
    seen = lambda at: F.array(*[F.xxhash64(F.lit(m), *[F.get(tokens, at + k) for k in mask]) for m, mask in enumerate(MASKS)])
    return F.when(F.size(tokens) >= SPAN, F.flatten(F.transform(begins, seen)))


def seed_rows(texts: DataFrame) -> DataFrame:
    """(row, at, seed) for every window and mask."""
    return (hashed(texts).select("row", F.posexplode(seeds(F.col("tokens"))).alias("entry", "seed"))
            .select("row", F.floor(F.col("entry") / len(MASKS)).cast("int").alias("at"), "seed"))


def choices(passage: Column, length: int) -> Column:
    """Hashes of every choice of words that suffices for a passage of `length` words."""
    least = min(AGREEING_WORDS, ceil(length * AGREEING_WORDS / PASSAGE_WORDS))
    return F.array(*[F.xxhash64(F.lit(length), F.lit(i), *[F.get(passage, k) for k in seen])
                     for i, seen in enumerate(combinations(range(length), least))])


def passage_rows(texts: DataFrame, begins: Column, alike: Column, *keep: str) -> DataFrame:
    """(row, at, choice, `keep`) of the passages that begin at `begins`; `alike` makes the choices of the column `passage`."""
    passage = lambda at: F.struct(at.alias("at"), F.array(*[F.get("tokens", at + k) for k in range(PASSAGE_WORDS)]).alias("passage"))
    return (texts.select("row", *keep, F.explode(F.transform(begins, passage)).alias("found")).select("row", *keep, "found.*")
            .select("row", "at", *keep, F.explode(alike).alias("choice")))


def compared(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Numbered documents with a seed of the benchmark, and the choices of words in their passages and in those of the items.

    All three hold only what lies around hits.
    """
    known = stored(seed_rows(items).select("row", "seed").distinct(), "benchmark_seeds")
    wanted = sent(known.select("seed").distinct(), known.count())
    hits = stored(seed_rows(docs).join(wanted, "seed", "left_semi").distinct(), "benchmark_hits")
    places = stored(hits.groupBy("row").agg(F.collect_set("at").alias("places")), "benchmark_places")
    # texts without a hit stay where they are
    met = docs.join(sent(places.select("row"), places.count()), "row", "left_semi")
    near = stored(hashed(met.distinct().join(places, "row")), "documents_near_benchmark")
    around = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at - (PASSAGE_WORDS - SPAN), at))))
    lengths = range(SPAN, PASSAGE_WORDS + 1)
    passage = F.col("passage")
    in_docs = passage_rows(near.withColumn("words", F.size("tokens")), around, F.concat(*[choices(passage, n) for n in lengths]), "words")
    met = known.join(hits.select("seed").distinct(), "seed", "left_semi").select("row").distinct()
    size = F.least(F.size("tokens"), F.lit(PASSAGE_WORDS))
    by_size = F.coalesce(*[F.when(F.col("size") == n, choices(passage, n)) for n in lengths])
    in_items = passage_rows(hashed(items.join(met, "row").distinct()).withColumn("size", size),
                            F.sequence(F.lit(0), F.size("tokens") - F.col("size")), by_size, "size")
    return near, in_docs, in_items.drop("size")


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, doc_word, matched_words, passage): passages of `items` in `docs`.

    doc_word is the document's word at which the item begins (below zero if its
    beginning is missing), matched_words counts the words that agree there. An
    item may be found at several places.

    `passage` numbers the text that is shared: each document with it is listed
    with one of its items, and each of its items with one of the documents.
    Every document and every item of a passage overlap, so a join of the result
    with itself by `passage` gives all pairs, while the result grows with the
    documents and items and not with their product.

    Items under nine words are too short to tell a copy by and are never found.
    Rows with a null id are searched like any other, null and empty texts have
    no passages, repeated rows (same id and text) give one result, and so do
    empty tables: none.
    """
    items = numbered(items, "item_id")
    near, in_docs, in_items = compared(numbered(docs, "doc_id"), items)
    in_items = stored(in_items.select(F.col("row").alias("item"), F.col("at").alias("item_at"), "choice"), "benchmark_passages")
    groups = (in_items.groupBy("choice", "item").agg(F.min("item_at").alias("item_at"))
              .groupBy("choice").agg(F.bit_xor(F.xxhash64("item")).alias("mixed"), F.count("*").alias("items"),
                                     F.min(F.struct("item", "item_at")).alias("first"))
              .select("choice", F.xxhash64("mixed", "items").alias("passage"), "first.*"))
    met = stored(in_docs.withColumnRenamed("row", "doc").join(groups, "choice")
                 .groupBy("doc", "item", (F.col("at") - F.col("item_at")).alias("doc_word"), "passage")
                 .agg(F.min(F.struct("words", "doc", "at", "choice")).alias("example")), "benchmark_meetings")
    columns = ["doc", "item", "doc_word", "passage"]
    # a short document stands for all that have the passage
    others = (met.groupBy("passage").agg(F.min("example").alias("example")).select("passage", "example.*").join(in_items, "choice")
              .withColumn("doc_word", F.col("at") - F.col("item_at")))
    links = stored(met.select(*columns).union(others.select(*columns)).distinct(), "benchmark_links")
    begin = F.greatest("doc_word", F.lit(0))
    there = F.slice("tokens", begin + 1, F.size("item_tokens"))
    agree = F.zip_with(there, F.slice("item_tokens", begin - F.col("doc_word") + 1, F.size("item_tokens")), lambda a, b: F.when(a == b, 1).otherwise(0))
    return (links.join(hashed(items.distinct()).select("item_id", F.col("row").alias("item"), F.col("tokens").alias("item_tokens")), "item")
            .join(near.select("doc_id", F.col("row").alias("doc"), "tokens"), "doc")
            .select("doc_id", "item_id", "doc_word", F.aggregate(agree, F.lit(0), lambda s, x: s + x).alias("matched_words"), "passage"))


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns as they were."""
    _, in_docs, in_items = compared(numbered(docs, "doc_id"), numbered(items, "item_id"))
    found = stored(in_docs.join(in_items.select("choice").distinct(), "choice", "left_semi").select("row").distinct(), "leaked_documents")
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["row"], "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: every benchmark passage in the documents."""
    return overlaps(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
