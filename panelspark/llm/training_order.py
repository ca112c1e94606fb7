"""Token sequences written in training order.

Texts become sequences of tokens of one length. A keyed Feistel network,
walked until it lands in range, maps each sequence's number to its place in the
training order: a random permutation that needs no sort key and no table.
Shards then hold the order's consecutive slots in records of a fixed width, so
a training run reads files in sequence and can go on from any slot.

Token ids are those of the caller's tokenizer, four bytes each. Without one they
are the 256 byte values. UTF-8 never uses 254 and 255; they pad a document's last
sequence and end its text.
"""

from __future__ import annotations

import gzip
import math
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import map_texts, read
from panelspark.session import job_dir

SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 16_384
PADDING, END = 254, 255
ROUNDS = 4
#: Steps after which a walk is given up. With under 1,024 sequences none is
#: longer; beyond, a step misses with a probability under 1/32.
WALK = 32
KEY = 2024


@dataclass(frozen=True)
class Tokenizer:
    #: The token ids of each text of a batch. Runs on the executors.
    encode: Callable[[list[str]], Sequence[Sequence[int]]]
    #: Ids that end a text and pad its last sequence.
    end: int
    padding: int


def id_bytes(tokenizer: Tokenizer | None) -> int:
    """Bytes that each token id takes in a record; ids of a tokenizer are unsigned and little-endian."""
    return 4 if tokenizer else 1


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sequences(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer: Tokenizer | None = None) -> DataFrame:
    """(doc_id, piece, tokens): every whole text, ended and cut to sequences of `tokens` token ids.

    Null and empty texts are one sequence with nothing but the end.
    """
    size = tokens * id_bytes(tokenizer)
    if tokenizer:
        encode, end, padding = tokenizer.encode, packed([tokenizer.end]), packed([tokenizer.padding])
        ended = map_texts(docs, "text", ["doc_id"], "data binary", lambda texts: [[packed(ids) + end for ids in encode([t or "" for t in texts])]])
    else:
        end, padding = bytes([END]), bytes([PADDING])
        ended = docs.select("doc_id", F.concat(F.coalesce("text", F.lit("")).cast("binary"), F.lit(end)).alias("data"))
    piece = F.sequence(F.lit(0), F.floor((F.octet_length("data") - 1) / size).cast("int"))
    return ended.select("doc_id", "data", F.explode(piece).alias("piece")).select(
        "doc_id", "piece", F.rpad(F.substring("data", F.col("piece") * size + 1, F.lit(size)), size, F.lit(padding)).alias("tokens"))


def permuted(number: Column, n: int, key: int = KEY) -> Column:
    """The place of `number` (0 .. n-1) in a permutation of 0 .. n-1 that `key` names.

    The network permutes a rectangle just larger than n: each round shifts the
    row by a hash of the column, then the column by a hash of the row.
    """
    rows = math.isqrt(max(n, 1) - 1) + 1
    columns = -(-max(n, 1) // rows)
    shift = lambda half, by, size, r: F.pmod(half + F.pmod(F.xxhash64(F.lit(key), F.lit(r), by), F.lit(size)), F.lit(size))

    def network(x: Column) -> Column:
        halves = F.array(F.floor(x / columns), F.pmod(x, F.lit(columns)))
        for r in range(ROUNDS):
            halves = F.transform(F.array(halves), lambda h, r=r: F.array(shift(h[0], h[1], rows, 2 * r), h[1]))[0]
            halves = F.transform(F.array(halves), lambda h, r=r: F.array(h[0], shift(h[1], h[0], columns, 2 * r + 1)))[0]
        return F.transform(F.array(halves), lambda h: h[0] * columns + h[1])[0]

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), network(number), lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.transform(F.array(walked), lambda x: F.when(x < n, x).otherwise(
        F.raise_error(F.lit("a walk took too long; use another key")).cast("long")))[0]


def numbered(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The rows of the Parquet files in `path` with a gapless `number` from 0, and how many there are.

    A row's number is its place in its file after those of the files before,
    so no row moves. The driver and every executor get one row per file.
    """
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    begins, n = [], 0
    for name, size in sorted(map(tuple, rows.groupBy("file").count().collect())):
        begins.append((name, n))
        n += size
    files = spark.createDataFrame(begins, "file string, begin long")
    return rows.join(F.broadcast(files), "file").withColumn("number", F.col("begin") + F.col("row")).drop("file", "row", "begin"), n


def write_in_order(docs: DataFrame, path: str, tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                   key: int = KEY, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Write all texts of `docs` (doc_id, text) in training order to the new folder `path`.

    Returns (doc_id, piece, slot, shard, offset) of every sequence: it is the
    record at byte `offset` of the unzipped shard file number `shard` in
    `path`/shards. A record is `tokens` token ids of `id_bytes` each, and a line feed.
    Repeated rows are texts of their own; an empty table gives no records.
    """
    spark = docs.sparkSession
    sequences(docs, tokens, tokenizer).write.option("compression", "zstd").parquet(f"{path}/sequences")
    rows, n = numbered(spark, f"{path}/sequences")
    slot = permuted(F.col("number"), n, key)
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    (rows.select(slot.alias("slot"), "tokens").repartitionById(max(1, -(-n // shard_sequences)), shard)
     .sortWithinPartitions("slot").select(F.col("tokens").cast("string")).write.option("compression", "gzip").text(f"{path}/shards"))
    return rows.select("doc_id", "piece", slot.alias("slot")).select(
        "doc_id", "piece", "slot", shard.alias("shard"), (F.col("slot") % shard_sequences * (tokens * id_bytes(tokenizer) + 1)).alias("offset"))


def read_shard(file: str, first: int = 0, tokens: int = SEQUENCE_TOKENS, tokenizer: Tokenizer | None = None) -> Iterator[bytes]:
    """The sequences of a local shard file, from record `first` on."""
    size = tokens * id_bytes(tokenizer) + 1
    with gzip.open(file) as data:
        data.seek(first * size)
        while record := data.read(size):
            yield record[:-1]


def order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: write all documents in training order and list where each sequence is."""
    return write_in_order(read(spark, base_dir, "documents"), job_dir(spark, "llm/training_order", uuid.uuid4().hex))
