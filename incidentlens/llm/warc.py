"""Writes pages to dictionary-compressed web archives and reads them back.

An archive is a ``.warc.zst`` file: a skippable Zstandard frame that holds the
dictionary, then one frame per record. Pages with equal payloads are stored
once; the others refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.sampling import sampled_by_key
from incidentlens.session import new_work_dir, stored

DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "<urn:page:%s>"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def file_uri(path: str) -> str:
    """``path`` as Arrow's file systems name it; they know Spark's ``s3a`` as ``s3``."""
    return "s3" + path[3:] if path.startswith("s3a://") else path


def _now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_dictionary(pages: DataFrame, samples: int = 400, most_chars: int = 50_000, size: int = 64_000) -> bytes:
    """A Zstandard dictionary built from at most ``samples`` records of at most ``most_chars`` characters.

    Too few or too uniform records give an empty dictionary, and records are
    then compressed without one.
    """
    records = pages.select(F.col("page_id").alias("__page"), F.encode("html", "utf-8").alias("__raw"), F.length("html").alias("__chars"))
    rows = sampled_by_key(records, "__page", samples, F.col("__chars") <= most_chars).collect()
    try:
        return zstandard.train_dictionary(size, [_record(r["__page"], None, "response", None, "", bytes(r["__raw"]), _now()) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_first_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, raw, digest and refers_to: the smallest page_id with the same payload, if another page has it.

    The smallest page_id per digest is found by partial sums before any
    shuffle, and the pages meet it in a join whose large groups Spark splits.
    """
    raw = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("raw"))
           .withColumn("digest", F.sha1("raw")))
    firsts = raw.groupBy(F.col("digest").alias("__digest")).agg(F.min("page_id").alias("first"))
    refers = F.when((F.length("raw") >= least_bytes) & (F.col("first") < F.coalesce("page_id", F.lit(2**63 - 1))), F.col("first"))
    return raw.join(firsts, F.col("digest") == F.col("__digest")).select("page_id", "url", "raw", "digest", refers.alias("refers_to"))


def _record(page: int | None, url: str | None, kind: str, refers: int | None, digest: str, payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit carries no payload, only its digest and length."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": RECORD_ID % ("" if page is None else page), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": str(len(payload))}
    if refers is not None:
        fields |= {"WARC-Refers-To": RECORD_ID % refers,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = payload if refers is None else b""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(body))}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", least_revisit_bytes: int = 0,
                   level: int = 3) -> DataFrame:
    """Writes one archive per task below ``folder``; returns their list: path, records.

    ``folder`` is a path or URI that all workers reach. Each attempt of a task
    writes a file of its own, and only files of attempts that succeeded are
    listed, so a lost executor leaves nothing wrong behind. All records bear the
    time at which the job was started.
    """
    date = _now()

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(file_uri(folder))
        store.create_dir(root)
        name, records = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page, url, raw, digest, refers in zip(*(c for c in batch.columns), strict=True):
                    refers = refers.as_py()
                    out.write(packer.compress(_record(
                        page.as_py(), url.as_py(), "response" if refers is None else "revisit", refers,
                        base64.b32encode(bytes.fromhex(digest.as_py())).decode(), raw.as_py(), date)))
                    records += 1
        if records:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "records": [records]})

    rows = with_first_copy(pages, least_revisit_bytes)
    return stored(rows.mapInArrow(archive, "path string, records long"), "archive-list")


def _records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        body = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, body


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def read_archives(archives: DataFrame, payload: bool = True, batch_bytes: int = 16_000_000) -> DataFrame:
    """Every record of the listed archives, each archive in a task of its own.

    ``payload`` is null for revisits, or for all if not asked for. A response
    whose payload does not have the digest and length of its header fails the read.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(path: str) -> Iterator[tuple]:
        store, at = fs.FileSystem.from_uri(file_uri(path))
        with store.open_input_stream(at, compression=None) as source:
            magic, size = struct.unpack("<II", source.read(8))
            if magic != DICTIONARY_FRAME:
                raise ValueError(f"{path} does not start with a dictionary frame")
            dictionary = source.read(size)
            unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if size else None)
            for fields, body in _records(io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True), 1 << 20)):
                revisit, page = fields["WARC-Type"] == "revisit", _page(fields["WARC-Record-ID"])
                digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                if not revisit and (len(body), _digest(body)) != (length, digest):
                    raise ValueError(f"{path}: the payload of record {page} is damaged")
                yield (page, fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                       digest, length, body if payload and not revisit else None)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        packed = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in read(path):
                    held.append(row)
                    size += 300 + len(row[-1] or b"")
                    if size > batch_bytes:
                        yield packed()
                        held, size = [], 0
        if held:
            yield packed()

    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(rows, RECORD_SCHEMA)


def archived(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Archives all pages in the shared work folder and returns every record as read back, without payloads.

    Null html is an empty payload. Rows that repeat a page_id with the same
    payload are all responses. An empty table gives no archive and no rows.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    written = write_archives(pages, folder, page_dictionary(pages), least_revisit_bytes)
    return read_archives(written, payload=False).drop("payload", "url")
