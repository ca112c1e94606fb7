"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most two bits, cut into two segments, differ
in at most one bit in one of the segments. So every fingerprint is indexed
under each segment with each one of its bits left out, and fingerprints that
share such a variant are compared. Links are made between distinct fingerprints
only: thousands of copies of a text are one of them.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import components
from panelspark.llm.texts import map_texts, read, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer.

    A bit is set if more than half of the shingles' hashes have it. A text with
    fewer words than a shingle is one shingle; no words (or null) give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    begins, ends = begins[: len(words) - width + 1], ends[width - 1:]
    having = np.zeros(64, np.int64)
    for at in range(0, len(begins), _AT_ONCE):
        pieces = [line[a:b] for a, b in zip(begins[at: at + _AT_ONCE].tolist(), ends[at: at + _AT_ONCE].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), ">u8", len(pieces))
        having += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * having > len(begins)).tobytes(), "big", signed=True)


def row_key() -> list[Column]:
    """Two numbers that only rows with the same doc_id and text share."""
    return [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.xxhash64("doc_id", "text").alias("_mark")]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, _id, _mark, print) for every row."""
    return map_texts(docs.select("doc_id", "text", *row_key()), "text", ["doc_id", "_id", "_mark"], "print long",
                     lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _long(bits: int) -> Column:
    """64 bits as a signed literal."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def segments(max_bits: int) -> list[int]:
    """Masks of the segments, so many that one of them holds at most one of `max_bits` differences."""
    width = -(-64 // (max_bits // 2 + 1))
    return [sum(1 << b for b in range(first, min(first + width, 64))) for first in range(0, 64, width)]


def segment_variants(print_: Column, max_bits: int) -> Column:
    """Every segment with each one of its bits left out: which bit, and the rest of the segment."""
    return F.array(*[F.struct(F.lit(b).alias("bit"), print_.bitwiseAND(_long(whole & ~(1 << b))).alias("rest"))
                     for whole in segments(max_bits) for b in range(64) if whole >> b & 1])


def flips(print_: Column) -> Column:
    """The fingerprint itself and all that differ from it in one bit."""
    return F.array(print_, *[print_.bitwiseXOR(_long(1 << b)) for b in range(64)])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct `print`s at most `max_bits` apart.

    An index entry keeps only its count, smallest and largest fingerprint, so
    one that a third of the corpus shares is no larger than any other. With two
    fingerprints in it, these are compared. The fingerprints of fuller entries
    are indexed anew, under every fingerprint one bit away: two of them at most
    two bits apart have one such in common, all that have are linked, and at
    most 65 fingerprints can share one.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    variants = prints.select("print", F.inline(segment_variants(F.col("print"), max_bits)))
    entries = stored(variants.groupBy("bit", "rest").agg(
        F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1"), "simhash_entries")
    pairs = entries.where((F.col("n") == 2) & near).select("a", "b").distinct()
    # an entry's fingerprints have one of two segments: with the left-out bit, or without
    segment_of = F.element_at(F.array(*[F.lit(i) for b in range(64) for i, m in enumerate(segments(max_bits)) if m >> b & 1]), F.col("bit") + 1)
    both = F.array("rest", F.col("rest").bitwiseOR(F.element_at(F.array(*[_long(1 << b) for b in range(64)]), F.col("bit") + 1)))
    full = entries.where("n > 2").select(segment_of.alias("segment"), F.explode(both).alias("value")).distinct()
    cut = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("print").bitwiseAND(_long(m)).alias("value"))
                    for i, m in enumerate(segments(max_bits))])
    crowded = prints.select("print", F.inline(cut)).join(full, ["segment", "value"], "left_semi").select("print").distinct()
    if max_bits < 2:  # one of the two is then the other's flip
        around = crowded.select("print", F.explode(flips(F.col("print"))).alias("at"))
        others = crowded.select(F.col("print").alias("at"))
        return pairs.union(around.join(others, "at").select("print", "at").toDF("a", "b").where((F.col("a") < F.col("b")) & near))
    balls = (crowded.select("print", F.explode(flips(F.col("print"))).alias("at"))
             .groupBy("at").agg(F.collect_set("print").alias("all")).where(F.size("all") > 1))
    stars = balls.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    return pairs.union(stars).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Every row's doc_id, key and fingerprint, its group's `root` fingerprint and component_id."""
    prints = stored(fingerprints(docs, shingle_words), "simhash_prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash_distinct")
    roots = components(links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of = rooted.join(smallest, "root").select(F.col("print").alias("of"), "root", "component_id")
    return prints.join(of, F.col("print") == F.col("of")).drop("of")


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links, the
    row's own included. Null and empty texts share fingerprint 0 and are linked
    like any other. Repeated rows stay repeated. A null doc_id is passed over as
    component_id unless its group has no other. An empty table gives an empty
    result.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "print", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, that with the smallest doc_id, columns as they were.

    A row without doc_id stays only if its whole group has none. Of different
    texts in a group that share the smallest doc_id, one stays; of a row that is
    repeated, any one does.
    """
    firsts = (_grouped(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("root", "_id").agg(F.min("_mark").alias("_mark")).select("_id", "_mark"))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"], docs["text"])
    # repeated rows are reduced before they move, and the join finds its rows where this leaves them
    rows = whole.select("doc", *row_key()).dropDuplicates(["_id", "_mark"])
    return rows.join(firsts, ["_id", "_mark"], "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: fingerprint and group of near copies for every document."""
    return group_documents(read(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
