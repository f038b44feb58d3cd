"""WARC archives whose records are compressed one by one with a shared Zstandard dictionary.

A dictionary is trained on a sample of the pages. Every archive file starts with it in a skippable frame, followed by
one Zstandard frame per record, so that a reader can start at any record and small records still compress well.

Archives are written and read through Spark's own file access, in any storage and with Spark's commit protocol: a task that is lost
and run again leaves no half-written file. Spark's text writer ends every row with a line feed; each row
therefore ends in the header of a one-byte skippable frame, of which the line feed is the content.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

# Frame numbers of the dictionary and of filler, both skipped by plain Zstandard readers.
DICTIONARY_FRAME, FILLER_FRAME = 0x184D2A5D, 0x184D2A50
FRAME_HEADER = "<II"
LINE_FEED_FILLER = struct.pack(FRAME_HEADER, FILLER_FRAME, 1)
DICTIONARY_BYTES = 112 << 10
# The dictionary is learned from records of so many pages, picked by hash, with a stretch of the payload from any place in it.
# All pages are archived whole.
SAMPLED_PAGES, SAMPLED_BYTES = 2000, 16 << 10
LEAST_SHARED_BYTES = 100
LEVEL = 9

HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def sampled(pages: DataFrame) -> DataFrame:
    """Some pages, each once. Only hashes are sorted to pick them; payloads are fetched for the picked ones alone."""
    at = F.xxhash64("page_id", "payload")
    picked = stored(pages.filter(F.length("payload") > 0).select(at.alias("_at")).distinct()
                    .orderBy("_at").limit(SAMPLED_PAGES), "sampled-pages")
    return pages.withColumn("_at", at).join(F.broadcast(picked), "_at").dropDuplicates(["_at"]).drop("_at")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the records of these pages; empty if there is too little to learn from."""
    places = F.greatest(F.length("payload") - SAMPLED_BYTES, F.lit(0)) + 1
    stretch = F.substring("payload", (F.pmod(F.xxhash64("digest"), places) + 1).cast("int"), F.lit(SAMPLED_BYTES))
    samples = [record(**row) for row in pages.withColumn("payload", stretch).toArrow().to_pylist()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def first_pages(pages: DataFrame) -> DataFrame:
    """For each payload of 100 bytes or more that several pages have, its digest and the smallest page_id."""
    return stored(pages.filter(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                  .agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
                  .filter("_first < _last").select("digest", "_first"), "first-pages")


def with_roles(pages: DataFrame, first: DataFrame) -> DataFrame:
    """What a record needs: page_id, url, digest, payload and ``refers_to``, the first page with the same payload if that is another."""
    return (pages.join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") > F.col("_first"), F.col("_first")))
            .select("page_id", "url", "digest", "payload", "refers_to"))


def record(page_id: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit holds no payload, only the digest and the page that has it."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}",
             f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head = "\r\n".join([*lines, "Content-Type: text/html", f"Content-Length: {len(payload)}"])
    return head.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page_id, payload bytes, payload digest, record type, page referred to) of one record."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = {k.decode().lower(): v.decode() for k, v in HEADER.findall(head + b"\r\n")}
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:"):-1]) else None
    payload = body[:int(fields["content-length"])]
    if fields["warc-type"] == "response" and len(payload) != int(fields["x-payload-length"]):
        raise ValueError(f"record of page {number('warc-record-id')} is cut short")
    return (number("warc-record-id"), int(fields["x-payload-length"]),
            fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"], number("warc-refers-to"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Archive one record per page. Null payloads are empty. Pages that repeat id and payload get a record each."""
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha2("payload", 256)
    first = first_pages(rows.withColumn("digest", digest))
    learned = rows.sparkSession.sparkContext.broadcast(
        train_dictionary(with_roles(sampled(rows).withColumn("digest", digest), first)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = learned.value
        packer = zstandard.ZstdCompressor(
            LEVEL, dict_data=zstandard.ZstdCompressionDict(own) if own else None, write_checksum=True)
        begun = False
        for batch in batches:
            for row in batch.to_pylist():
                start = b"" if begun else struct.pack(FRAME_HEADER, DICTIONARY_FRAME, len(own)) + own
                begun = True
                yield pa.RecordBatch.from_arrays([pa.array(
                    [start + packer.compress(record(**row)) + LINE_FEED_FILLER], pa.binary())], ["value"])

    # Rebalancing keeps archives near the advisory partition size, however the join dealt the pages.
    (with_roles(rows.withColumn("digest", digest), first).hint("rebalance", "page_id")
     .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").text(path))


def records_of(archive: bytes) -> Iterator[bytes]:
    """All records of an archive file, in order."""
    at, unpacker = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic, size = struct.unpack_from(FRAME_HEADER, archive, at)
        if magic == DICTIONARY_FRAME and size:
            unpacker = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(archive[at + 8:at + 8 + size]))
        if magic & 0xFFFFFFF0 == FILLER_FRAME:
            at += 8 + size
        else:
            frame = unpacker.decompressobj()
            data = frame.decompress(memoryview(archive)[at:])
            at = len(archive) - len(frame.unused_data)
            yield data


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per archived record: page_id, payload_bytes, payload_digest, record_type and refers_to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found = [parse_record(x) for x in records_of(content.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                             "refers_to long"))
