"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding some whole
records, and ends with a seek table of frame sizes in a skippable frame, so
plain Zstandard tools read it too. The index maps a record to its bundle, its
frame and its offset inside the unpacked frame.

Bundles are written by the tasks to a shared folder under names of their own,
and the index names only those of tasks that finished: a repeated task leaves
no wrong record behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_folder, store_once

# Values set by the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 256 * 1024 * 1024
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.insert(3, f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record that starts at ``at``."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    payload = data.index(b"\r\n\r\n", body, end) + 4
    head["Payload-Length"] = re.search(rb"Content-Length: (\d+)", data[body:payload])[1].decode()
    return head, data[payload:end], end + 4


class BundleWriter:
    """Writes records to one bundle and notes where each lies."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = open_store(self.path)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frame, self.size, self.sizes = bytearray(), 0, []
        self.index: list[tuple] = []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.index.append((page_id, self.path, len(self.sizes), len(self.frame), len(data)))
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.out.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.size += len(packed)
            self.frame = bytearray()

    def close(self) -> list[tuple]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        return self.index


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+|^/", "file:///", path))


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, path: str) -> None:
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, unpacked in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=unpacked)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        """Headers and payload of the record at an index entry's place."""
        return parse_record(self.frame(frame), offset)[:2]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of (page_id, url, html) below ``folder`` and return the index.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page_id is a response and the others are revisits of it. A NULL
    html is an empty payload, a NULL url leaves its header out, and rows
    without page_id are always responses. Other columns are ignored.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(body, 256).alias("digest")
    digests = pages.where(F.octet_length(body) >= least_bytes).select("page_id", digest)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = store_once(digests.join(firsts, "digest").where("page_id > refers_to").select(
        "page_id", "digest", "refers_to").distinct(), "revisits")

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in INDEX.split(", ")]
        writer = None
        for rows in frames:
            for row in rows.itertuples(index=False):
                writer = writer or BundleWriter(folder)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                writer.add(page_id, record(page_id, row.url, (row.html or "").encode(), refers_to, date))
                if writer.size >= BUNDLE_BYTES:
                    yield pd.DataFrame(writer.close(), columns=names)
                    writer = None
        if writer:
            yield pd.DataFrame(writer.close(), columns=names)

    # A page_id may come with different payloads, of which only some are revisits.
    rows = pages.select("page_id", "url", "html", digest).join(revisits, ["page_id", "digest"], "left").drop("digest")
    return store_once(rows.mapInPandas(write, INDEX), "archive_index")


def read_archives(bundles: DataFrame) -> DataFrame:
    """A row per record of the bundles named in column ``bundle``.

    Length and digest are those of the full payload; those of a response are
    taken from what was read, and a difference from its header is an error.
    """
    def number(urn: str | None) -> int | None:
        found = re.search(r"(\d+)>$", urn or "")
        return int(found[1]) if found else None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for paths in frames:
            for path in paths["bundle"]:
                reader = BundleReader(path)
                for i in range(len(reader.frames)):
                    data, at, rows = reader.frame(i), 0, []
                    while at < len(data):
                        head, payload, at = parse_record(data, at)
                        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{path}: {head['WARC-Record-ID']} is damaged")
                        rows.append((number(head["WARC-Record-ID"]), int(head["Payload-Length"]), digest, kind,
                                     number(head.get("WARC-Refers-To"))))
                    out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                    yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    names = store_once(bundles.select("bundle").distinct(), "bundles")
    # Dealt in turn, one bundle to a task: by key or by size, Spark would leave most of the few names together.
    return names.repartition(max(1, names.count())).mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back into a row per record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(pages, run_folder(spark, "archives")))
