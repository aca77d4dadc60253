"""WARC archives with one Zstandard frame per record and a shared dictionary.

Writing: pages with equal payloads are found by digest; the one with the largest id is stored as a
``response``, the others as ``revisit`` records that refer to it. Every archive file starts with a
skippable frame that holds the dictionary, then has one frame per record. Files are written by
Spark's own text writer, so they can go to any store that Spark reaches: its line break is made
the content of a skippable frame between records, which readers pass over.

Reading: the dictionary is loaded from the leading frame, each record's frame is decoded by
itself, and headers, lengths and payload digests are validated. Damaged records are returned with
``problem`` set, and later records of the file are still read where their frames can be found.

A null payload is empty, and so is equal to other empty ones. Null addresses are stored as
``about:blank``. An empty table gives no records. Page ids must be unique; extra columns are left
out of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages looked at, and bytes used of each, to train the dictionary that all files share.
DICTIONARY_PAGES = 400
DICTIONARY_PAGE_BYTES = 16_384
DICTIONARY_BYTES = 65_536

_DICTIONARY_MAGIC, _GAP_MAGIC, _FRAME_MAGIC = 0x184D2A5D, 0x184D2A50, b"\x28\xb5\x2f\xfd"
#: A skippable frame of one byte; the writer's line break is that byte.
_GAP = struct.pack("<II", _GAP_MAGIC, 1)
#: Bytes of an archive given to the decoder at once.
_READ_BYTES = 16_384
_ID = "urn:page:"
_RECORDS = (
    "page_id bigint, record_type string, target_uri string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, problem string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, html: str = "html") -> bytes:
    """A dictionary from a bounded sample of pages; empty when they are too few to learn from."""
    start = F.substring(F.encode(F.col(html), "UTF-8"), 1, DICTIONARY_PAGE_BYTES)
    sample = [bytes(row[0]) for row in pages.where(F.length(html) > 0).select(start).limit(DICTIONARY_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes() if len(sample) > 10 else b""
    except zstandard.ZstdError:  # the sample is too small or too uniform
        return b""


def _record(kind: str, page_id: int, uri: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if kind == "response" else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~-._') if uri else 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        headers[3:3] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, html: str = "html", key: str = "page_id", url: str = "url", min_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes one record per page below ``path``, a new folder."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages, html)
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    own = pages.select(F.col(key).alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    own = own.withColumn("digest", F.unhex(F.sha1("payload")))
    copies = own.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    placed = own.join(copies.where("n > 1").select("digest", "first"), "digest", "left")
    revisit = (F.col("first") != F.col("page_id")) & (F.length("payload") >= min_revisit_bytes)
    rows = placed.select(
        "page_id",
        "url",
        F.length("payload").cast("long").alias("size"),
        "digest",
        F.when(revisit, F.col("first")).alias("refers_to"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        write = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True, write_content_size=True).compress
        head = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        for batch in batches:
            frames = []
            for row in batch.to_pylist():
                kind = "response" if row["refers_to"] is None else "revisit"
                digest = base64.b32encode(row["digest"]).decode()
                record = _record(kind, row["page_id"], row["url"], row["payload"], row["size"], digest, row["refers_to"], stamp)
                frames.append(head + write(record) + _GAP)
                head = b""
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    packed = rows.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string").alias("frame"))
    packed.write.option("lineSep", "\n").option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def _frames(archive: bytes) -> Iterator[tuple[bytes | None, str | None]]:
    """Each record's bytes, or what is wrong with its frame."""
    at, dictionary, view = 0, None, memoryview(archive)
    while at < len(archive):
        magic = struct.unpack_from("<I", archive, at)[0] if at + 8 <= len(archive) else 0
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            size = struct.unpack_from("<I", archive, at + 4)[0]
            if magic == _DICTIONARY_MAGIC and at == 0:
                content = bytes(view[8 : 8 + size])
                if content[:4] == _FRAME_MAGIC:  # the dictionary may itself be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj() if dictionary else zstandard.ZstdDecompressor().decompressobj()
        try:
            pieces, read = [], at
            while not decoder.eof and read < len(archive):  # bytes after the frame are copied, so few are given at once
                pieces.append(decoder.decompress(view[read : read + _READ_BYTES]))
                read = min(read + _READ_BYTES, len(archive))
            if not decoder.eof:
                yield None, "truncated frame"
                return
            at = read - len(decoder.unused_data)
            yield b"".join(pieces), None
        except zstandard.ZstdError:
            yield None, "unreadable frame"
            at = archive.find(_FRAME_MAGIC, at + 4)
            if at < 0:
                return


_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r?$")


def parse_record(record: bytes) -> dict:
    """The record's fields; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    number = lambda name: int(found[1]) if (found := re.fullmatch(rf"<{_ID}(-?\d+)>", headers.get(name, ""))) else None
    out = {"page_id": number("warc-record-id"), "record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri"), "refers_to": number("warc-refers-to")}
    out |= {"payload": None, "payload_bytes": None, "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "problem": None}
    if version not in ("WARC/1.0", "WARC/1.1"):
        return out | {"problem": "no WARC version line"}
    if not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= headers.keys():
        return out | {"problem": "a mandatory header is missing"}
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "the content length is wrong"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _LENGTH.search(http)
    out["payload_bytes"] = int(stated[1]) if stated else None
    if out["record_type"] == "response":
        out["payload"] = payload
        if out["payload_bytes"] != len(payload):
            out["problem"] = "the payload length is wrong"
        elif out["payload_digest"] != payload_digest(payload):
            out["problem"] = "the payload digest is wrong"
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``. Each file is one task's work."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string())]
        )
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record, problem in _frames(archive.as_py()):
                    rows.append(parse_record(record) if record is not None else {"problem": problem})
                    size += len(record or b"")
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(unpack, _RECORDS)
