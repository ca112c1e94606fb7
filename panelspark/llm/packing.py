"""Documents packed into training sequences of one length, with hardly any padding.

A length belongs to class k if k documents of it fit into a sequence, and a
sequence of class k is full with k documents: no search for a place, no table of
free room, and every task packs its own documents. What a harmonic packing wastes,
lengths just above a class's bound, is cut: a document falls into a few pieces
that nearly fill their share of a sequence. Pieces left in unfilled sequences at a
task's end are laid end to end.

A sequence whose length is a power of two needs no padding; all others are
padded to the full length.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from panelspark.llm.texts import read
from panelspark.session import job_dir

CAPACITY = 1024
#: Tokens of padding that one more cut through a document must save.
CUT_COST = 8
#: No cut makes a piece shorter than this.
LEAST_PIECE = 32
#: The id that ends a document, and pads a sequence.
END = 0
#: Sequences handed to Spark at a time.
_AT_ONCE = 512
#: How byte-level tokenizers part a text before they merge bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Ids of a byte-level BPE tokenizer, given as the text of its `tokenizers` file.

    The vocabulary runs in tiktoken, which gives the same ids in a sixth of the
    time. A text that it can't part (a million spaces) goes to `tokenizers`.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}  # each task builds its own encoders

    @cached_property
    def _whole(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        """None if the vocabulary isn't one of byte pairs in the order of their merges."""
        file = json.loads(self.definition)
        splits, vocabulary = file["pre_tokenizer"] or {}, file["model"].get("vocab", {})
        # the file writes each byte as a letter: visible ones as they are, the others from U+0100 on
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in file["model"].get("merges", [])]
        order = [vocabulary[m] for m in merged]
        if (splits.get("type"), splits.get("add_prefix_space"), file["normalizer"]) != ("ByteLevel", False, None) or order != sorted(order):
            return None
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if word not in special}
        return tiktoken.Encoding("byte level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)


def cuts(capacity: int = CAPACITY, cut_cost: int = CUT_COST, least: int = LEAST_PIECE) -> list[int]:
    """For every length up to `capacity`, the piece to cut off first, or 0 to leave it whole.

    A piece of class k wastes what it lacks to a k-th of the capacity. The
    cheapest plan of a length is found from those of shorter ones.
    """
    waste = [0.0] + [capacity / (capacity // n) - n for n in range(1, capacity + 1)]
    whole_shares = sorted({capacity // k for k in range(2, capacity // least + 1)})
    cost, first = waste[:], [0] * (capacity + 1)
    for n in range(1, capacity + 1):
        for piece in whole_shares:
            if n - piece >= least and (by_cut := cut_cost + waste[piece] + cost[n - piece]) < cost[n]:
                cost[n], first[n] = by_cut, piece
    return first


class Packer:
    """Packs documents one after the other. A sequence is a list of (document, start, ids)."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity, self.cuts = capacity, cuts(capacity)
        self.open: dict[int, list] = defaultdict(list)

    def add(self, document, ids: np.ndarray) -> Iterator[list]:
        """Take in a document and give the sequences that it fills."""
        start = 0
        while left := len(ids) - start:
            n = self.capacity if left >= self.capacity else self.cuts[left] or left
            k = self.capacity // n
            self.open[k].append((document, start, ids[start: start + n]))
            if len(self.open[k]) == k:
                yield self.open.pop(k)
            start += n

    def rest(self) -> Iterator[list]:
        """What is left, at most one unfilled sequence a class: end to end, the last ones at powers of two."""
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        self.open.clear()
        left, sequence, room = sum(len(ids) for *_, ids in pieces), [], 0
        for document, start, ids in pieces:
            while len(ids):
                room = room or min(self.capacity, 1 << left.bit_length() - 1)
                now, ids = ids[:room], ids[room:]
                sequence.append((document, start, now))
                start, room, left = start + len(now), room - len(now), left - len(now)
                if not room:
                    yield sequence
                    sequence = []


def _is_power_of_two(n: int) -> bool:
    return n & (n - 1) == 0


def write_packed(docs: DataFrame, path: str, encode: Callable[[str], np.ndarray], capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Write all texts of `docs` (doc_id, text) as sequences to the new folder `path`, and read them back.

    Returns (sequence_id, tokens, pieces): `tokens` are unsigned 32-bit
    little-endian ids, padded with `end` unless their number is a power of two.
    `pieces` lists what lies in them without gaps: (doc_id, start, length, offset,
    doc_tokens), where `start` counts the document's ids before the piece and
    `doc_tokens` all of them, the closing `end` included.

    Null and empty texts are documents of that one id. Repeated rows are
    documents of their own, a null doc_id stays null, other columns are ignored,
    and an empty table gives no sequences. `capacity` must be a power of two.
    """
    if capacity < 2 * LEAST_PIECE or not _is_power_of_two(capacity):
        raise ValueError(f"capacity must be a power of two from {2 * LEAST_PIECE} on")
    piece = F.struct("doc_id", *[F.lit(0).cast("long").alias(c) for c in ("start", "length", "offset", "doc_tokens")])
    schema = docs.select(F.lit(0).cast("long").alias("sequence_id"), F.lit(b"").alias("tokens"), F.array(piece).alias("pieces")).schema
    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number, rows = Packer(capacity), TaskContext.get().partitionId() << 33, []

        def row(sequence: list) -> tuple:
            offset, listed = 0, []
            for (doc_id, doc_tokens), start, ids in sequence:
                listed.append({"doc_id": doc_id, "start": start, "length": len(ids), "offset": offset, "doc_tokens": doc_tokens})
                offset += len(ids)
            padding = 0 if _is_power_of_two(offset) else capacity - offset
            ids = np.concatenate([ids for *_, ids in sequence] + [np.full(padding, end)])
            return number + len(rows), ids.astype("<u4").tobytes(), listed

        def handed_over() -> pa.RecordBatch:
            nonlocal number
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)
            number += len(rows)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end))
                for sequence in packer.add((doc_id, len(ids)), ids):
                    rows.append(row(sequence))
                    if len(rows) == _AT_ONCE:
                        yield handed_over()
        for sequence in packer.rest():
            rows.append(row(sequence))
        if rows:
            yield handed_over()

    docs.select("doc_id", "text").mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Job: pack all documents, and list each piece with its place and the checksum of its ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encode = ByteLevelEncoder(file.read())
    packed = write_packed(read(spark, base_dir, "documents"), job_dir(spark, "llm/packing", uuid.uuid4().hex), encode)
    ids = F.substring("tokens", (F.col("offset") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return packed.select("sequence_id", "tokens", F.inline("pieces")).select(
        "doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
