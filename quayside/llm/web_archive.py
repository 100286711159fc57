"""WARC archives in Zstandard: one frame per record, one shared dictionary per file.

A file begins with a skippable frame that holds the dictionary; each record
follows as a frame of its own, so a reader can start at any record. Spark's own
file writer stores the frames, each as one row, which works on every file
system and commits a file only when its task has succeeded. That writer puts a
separator after each row; here it is an empty skippable frame, which
Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import fixed_draw, stored

DICTIONARY_MAGIC = 0x184D2A5D
FIRST_SKIPPABLE, LAST_SKIPPABLE = 0x184D2A50, 0x184D2A5F
# An empty skippable frame; all its bytes are ASCII, as the row separator has to be.
SEPARATOR = struct.pack("<II", FIRST_SKIPPABLE, 0)

DICTIONARY_BYTES = 65_536
# Payloads a dictionary is trained on at most, and the bytes read of each.
DICTIONARY_SAMPLES, SAMPLE_BYTES = 1_000, 16_384
# Payloads under this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
# Pages per archive file, on average.
PAGES_PER_FILE = 5_000
CRAWL_DATE = "2024-01-01T00:00:00Z"

_RECORD_ID = "urn:page:"


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A compression dictionary for texts like ``samples``; empty if they are too few or too small for one."""
    if len(samples) < 10 or sum(map(len, samples)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, samples).as_bytes()


def record_bytes(page_id: int | str | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit with the response's headers alone. Without ``page_id`` it gets a random record id."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{uuid.uuid4().urn if page_id is None else f'{_RECORD_ID}{page_id}'}>"),
        ("WARC-Date", CRAWL_DATE),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", "" if refers_to is None else f"<{_RECORD_ID}{refers_to}>"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame of an archive, decoded with its leading dictionary."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"archive ends inside a frame header at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if FIRST_SKIPPABLE <= magic <= LAST_SKIPPABLE:
            if len(view) - at - 8 < size:
                raise ValueError(f"archive ends inside a skippable frame at byte {at}")
            if at == 0 and magic == DICTIONARY_MAGIC and size:
                content = bytes(view[8 : 8 + size])
                # The dictionary may itself be compressed.
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        # Fed in small pieces, so that little is copied beyond the frame's end.
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + 16_384]
            if not len(piece):
                raise ValueError("archive ends inside a record")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


@dataclass(frozen=True)
class Record:
    """A validated record: its headers, its HTTP headers and its payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(raw: bytes) -> Record:
    """Split a record, after checking its version, required headers, lengths and payload digest."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers = _fields(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: block length differs from Content-Length")
    http_head, _, payload = rest[:-4].partition(b"\r\n\r\n")
    http = _fields(http_head.split(b"\r\n")[1:])
    if headers["warc-type"] == "response":
        if int(http.get("content-length", len(payload))) != len(payload):
            raise ValueError(f"{headers['warc-record-id']}: payload length differs from its HTTP header")
        stated = headers.get("warc-payload-digest", "")
        if stated.startswith("sha256:") and stated[7:] != hashlib.sha256(payload).hexdigest():
            raise ValueError(f"{headers['warc-record-id']}: payload differs from its digest")
    return Record(headers, http, payload)


def _record_frames(dictionary: bytes):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=True)
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            rows = zip(batch["page_id"], batch["url"], batch["payload"], batch["digest"], batch["first_page"], batch["again"])
            yield pd.DataFrame({
                "frame": lead + [
                    encoder.compress(record_bytes(page, url, payload, digest, first if again else None))
                    for page, url, payload, digest, first, again in rows
                ]
            })
            lead = []

    return write


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each page row to archive files under the new folder ``path``.

    The payload is the html in UTF-8, empty if null. Among equal payloads of
    at least 100 bytes the one with the smallest ``page_id`` is a response and
    the others revisit it. A row without ``page_id`` is always a response, under
    a random record id. A null url is left out of the record. Rows that repeat a ``page_id`` with an equal payload are all
    written alike. An empty table gives an empty folder.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    # Drawn by page_id, so rows without one would all be drawn together.
    starts = rows.where(F.col("page_id").isNotNull()).select("page_id", F.substring("payload", 1, SAMPLE_BYTES).alias("start"))
    sample = fixed_draw(starts, "page_id", DICTIONARY_SAMPLES).collect()
    dictionary = train_dictionary([bytes(r["start"]) for r in sample if r["start"]])

    digests = stored(
        rows.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")), "payload-digests"
    )
    firsts = digests.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_page"))
    revisits = stored(
        digests.join(firsts, "digest")
        .where(F.col("first_page") < F.col("page_id"))
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first_page")
        .distinct(),
        "revisits",
    )
    files = max(1, -(-digests.count() // PAGES_PER_FILE))
    (
        rows.withColumn("digest", F.sha2("payload", 256))
        .join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
        .repartition(files, F.coalesce("page_id", F.xxhash64("url", "digest")))
        .select(
            # As text, since pandas turns whole numbers with nulls among them into floats.
            F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest",
            F.coalesce("first_page", F.lit(0)).alias("first_page"), F.col("first_page").isNotNull().alias("again"),
        )
        .mapInPandas(_record_frames(dictionary), "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", SEPARATOR.decode("ascii"))
        .text(path)
    )


def _page_of(record_id: str) -> str | None:
    name = record_id.strip("<>")
    return name.removeprefix(_RECORD_ID) if name.startswith(_RECORD_ID) else None


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch["content"]:
            rows = []
            for raw in frames(archive):
                record = parse_record(raw)
                page, refers = (_page_of(record.headers.get(name, "")) for name in ("warc-record-id", "warc-refers-to"))
                rows.append((
                    page,
                    record.headers.get("warc-target-uri"),
                    int(record.http.get("content-length", len(record.payload))),
                    record.headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                    record.headers["warc-type"],
                    refers,
                    record.payload,
                ))
                if len(rows) == 500:
                    yield _record_frame(rows)
                    rows = []
            yield _record_frame(rows)


_COLUMNS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def _record_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"payload_bytes": "int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files under ``path``, validated.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``. Size and digest are those of the full payload, for
    revisits too, whose own ``payload`` is empty. ``page_id`` is null for a page
    written without one. A damaged record fails the
    job and names the fault.
    """
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInPandas(_parsed, schema)
        .withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})
    )
