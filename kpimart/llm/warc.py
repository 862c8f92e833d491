"""Web archives: pages written as individually compressed WARC records, equal payloads stored once.

An archive begins with a skippable frame that holds a Zstandard dictionary built
from its own first records. Every record is a frame of its own, compressed with
that dictionary, so a reader can start at any record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize, scratch_folder
from ..sources.tables import read_table
from .stores import existing_file, new_file

#: Type of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Largest dictionary, and how many bytes of records it is built from.
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 16, 1 << 22
#: Bytes of records after which a task begins a new archive.
ARCHIVE_BYTES = 1 << 28
PAGE = "urn:page:"


def _head(lines: list[tuple[str, str]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in lines), "", ""]).encode()


def record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as a response, or only its HTTP head where another record has the same payload."""
    payload = (html or "").encode()
    revisit = refers_to is not None
    http = _head([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http if revisit else http + payload
    lines = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        lines.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")))
    if revisit:
        lines += [
            ("WARC-Refers-To", f"<{PAGE}{refers_to}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    return _head(lines, "WARC/1.1") + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on records; none if they are too few or too small to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write the records of a task; the paths it returns are those of complete archives."""
    records = (
        record(page, url, html, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to, date)
        for batch in batches
        for page, url, html, sha1, refers_to in zip(*(column.to_pylist() for column in batch.columns))
    )
    waiting = next(records, None)
    while waiting is not None:
        samples, size = [], 0
        while waiting is not None and size < SAMPLE_BYTES:
            samples.append(waiting)
            size += len(waiting)
            waiting = next(records, None)
        dictionary = _dictionary(samples)
        compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        with new_file(path) as out:
            if dictionary:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for sample in samples:
                out.write(compress(sample))
            samples = []
            while waiting is not None and size < ARCHIVE_BYTES:
                out.write(compress(waiting))
                size += len(waiting)
                waiting = next(records, None)
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Archive every page and return the paths of the archives.

    `pages` needs page_id, url and html; a null html is an empty payload, a null
    url is left out. Of pages with equal payloads of `least_bytes` or more, the
    one with the smallest page_id holds the payload and the others refer to it;
    a row that repeats a page_id is archived again under that id. Other columns
    are ignored. An archive of a task that failed is never among the paths.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha1(F.encode(payload, "UTF-8")).alias("sha1"))
    shared = (
        pages.where(F.octet_length(payload) >= least_bytes)
        .select("page_id", F.sha1(F.encode(payload, "UTF-8")).alias("sha1"))
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    linked = lookup_join(known, materialize(shared, "payloads"), "sha1").select(
        "page_id", "url", "html", "sha1", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    )
    moment = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(linked.mapInArrow(partial(_write, folder=folder, date=moment), "path string"), "archives")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(path: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record of an archive, read one after another."""
    with existing_file(path) as file:
        kind, size = struct.unpack("<II", file.read(8))
        dictionary = zstandard.ZstdCompressionDict(file.read(size)) if kind == DICTIONARY_FRAME else None
        if not dictionary:
            file.seek(0)
        frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True)
        lines = io.BufferedReader(frames, 1 << 16)
        while first := lines.readline():
            head = first + b"".join(iter(lines.readline, b"\r\n"))
            fields = _fields(head.rstrip())
            block = lines.read(int(fields["Content-Length"]))
            lines.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            yield fields, _fields(http), payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def page(field: str | None) -> int | None:
        number = (field or "").strip("<>").removeprefix(PAGE)
        return int(number) if number else None

    rows, size = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            for fields, http, payload in records(path):
                response = fields["WARC-Type"] == "response"
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else fields["WARC-Payload-Digest"][5:]
                length = len(payload) if response else int(http["Content-Length"])
                rows.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], length, digest, page(fields.get("WARC-Refers-To")), payload if response else None))
                size += len(payload)
                if size > 1 << 23 or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives: page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload.

    Length and digest are taken from the payload itself; a revisit has none and
    returns what it was written with. Each archive is read by one task.
    """
    spread = paths.select("path").repartition(max(1, paths.count()), "path")
    return spread.mapInArrow(
        _read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back: size, digest and kind of each record."""
    paths = write_archives(read_table(spark, folder, "pages"), scratch_folder(spark, "warc"))
    return read_archives(paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
