"""WARC archives whose records are compressed one by one with a shared dictionary.

An archive is a row of Zstandard frames: first a skippable frame that holds the
dictionary, then one frame per record, so any record can be read alone. Spark's
text writer stores the frames, which makes archives work on every file system
that Spark writes to and keeps those of failed tasks out. It ends each record
with a separator; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.texts import read, sampled, stored
from panelspark.session import job_dir

#: Payloads from this size on are archived once, and revisited by their copies.
MIN_SHARED_BYTES = 100
DICTIONARY_BYTES = 112_640
#: Records that the dictionary is built from, at most, and the characters used of each payload.
SAMPLE_RECORDS = 2_000
SAMPLE_CHARS = 16_384
LEVEL = 3
#: The format's frame type for dictionaries.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame (type 0x184D2A50, length 0).
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
SAME_PAYLOAD = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, html: str | None,
           date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of `refers_to` with the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (html or "").encode("utf-8", "surrogatepass")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha256:{digest}"]
    if url and url.isprintable():
        fields.append(f"WARC-Target-URI: {url}")
    if refers_to is not None:
        fields += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary of the records, or nothing if they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes() if records else b""
    except zstandard.ZstdError:
        return b""


def with_copies(pages: DataFrame) -> DataFrame:
    """Add payload_digest, payload_bytes and refers_to, the smallest page_id that has the same payload.

    refers_to is null for that page, for payloads under MIN_SHARED_BYTES, and
    where no page with the payload has an id. Ids and digests are matched first; the payloads
    then move once, by page_id.
    """
    data = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest, size = F.sha2(data, 256), F.octet_length(data).cast("long")
    known = stored(pages.select("page_id", digest.alias("_digest"), size.alias("_size")).distinct(), "payload_digests")
    firsts = known.where(F.col("_size") >= MIN_SHARED_BYTES).groupBy(F.col("_digest").alias("_of")).agg(F.min("page_id").alias("first"))
    copies = known.join(firsts, F.col("_digest") == F.col("_of")).where("first is not null and (page_id is null or page_id > first)").select(
        F.col("page_id").alias("_copy"), "_digest", F.col("first").alias("refers_to"))
    return (pages.withColumns({"payload_digest": digest, "payload_bytes": size}).drop("refers_to")
            .join(copies, F.col("page_id").eqNullSafe(F.col("_copy")) & (F.col("payload_digest") == F.col("_digest")), "left")
            .drop("_copy", "_digest"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of `pages` (page_id, url, html) to new archives in the new folder `path`.

    One archive per partition. Null payloads are empty; repeated rows are
    records of their own; other columns are ignored; an empty table gives no
    records. The records carry `date`, so that equal pages give equal archives.
    """
    columns = ["page_id", "url", "payload_digest", "payload_bytes", "refers_to", "html"]
    pages = pages.select("page_id", "url", "html")
    # cut first, so that no whole page is sorted or sent
    sample = sampled(pages.withColumn("html", F.substring("html", 1, SAMPLE_CHARS)), SAMPLE_RECORDS, "page_id", "url").collect()
    dictionary = build_dictionary([record(
        r["page_id"], r["url"], hashlib.sha256((r["html"] or "").encode()).hexdigest(), len(r["html"] or ""), None, r["html"], date)
        for r in sample])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=words)
        made = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            made += [writer.compress(record(*row, date)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])
            made = []

    (with_copies(pages).select(*columns).mapInArrow(frames, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path))


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of one archive."""
    words = None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        words = zstandard.ZstdCompressionDict(data[8: 8 + struct.unpack_from("<I", data, 4)[0]])
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(data, read_across_frames=True), 1 << 16)
    while first := text.readline():
        if first != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while (line := text.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = text.read(int(headers["Content-Length"]))
        text.read(4)
        yield headers, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record in `path`.

    A response's size and digest are taken from its payload, which must match
    the digest it was archived with.
    """
    page = lambda name: int(name[len("<urn:page:"): -1]) if len(name) > len("<urn:page:>") else None

    def facts(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        size = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
        return page(headers["WARC-Record-ID"]), size, digest, kind, page(headers.get("WARC-Refers-To", ""))

    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [facts(*r) for r in read_records(content.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: archive all pages and list the records as read back."""
    path = job_dir(spark, "llm/warc", uuid.uuid4().hex)
    write_archives(read(spark, base_dir, "pages"), path)
    return read_archives(spark, path)
