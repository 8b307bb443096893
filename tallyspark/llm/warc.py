"""Web archives that can be read record by record.

Pages are written as WARC records into ``.warc.zst`` bundles.  Each bundle is a row of
independent Zstandard frames with a few records each, followed by a seek table in a skippable
frame (the Zstandard seekable format), so ordinary tools read the whole file and this module
reads single frames.  An index maps each record to its bundle, frame and place in the frame.
"""

from __future__ import annotations

import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.token_counts import slices
from tallyspark.session import fresh_path, materialize
from tallyspark.sources.tables import read_table

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 26
SKIPPABLE_FRAME, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records with at least this many payload bytes refer to an equal record instead of repeating it.
REVISIT_BYTES = 0

INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload or, given ``refers_to``, a revisit without."""
    digest = "sha1:" + b32encode(sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_uri(page_id)}"]
    lines += [f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~-._')}", f"WARC-Date: {date}", f"WARC-Payload-Digest: {digest}"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_uri(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers of the record, headers of its HTTP block, and the payload."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the compressed and plain size of each frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_FRAME, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Compressed and plain size of each frame of an open bundle, from its last bytes."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the file")
    file.seek(size - 9 - 8 * count)
    return list(struct.iter_unpack("<II", file.read(8 * count)))


class BundleWriter:
    """Appends records to the bundles of one task and collects their index rows."""

    def __init__(self, folder: str) -> None:
        self.files, self.folder = pa.fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.file, self.frames, self.written = None, [], 0
        self.held, self.held_bytes, self.rows = [], 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        """Take a record; a full frame is compressed and written, a full bundle closed."""
        self.held.append((page_id, record))
        self.held_bytes += len(record)
        if self.held_bytes >= FRAME_BYTES:
            self.end_frame()
            if self.written >= BUNDLE_BYTES:
                self.end_bundle()

    def end_frame(self) -> None:
        if not self.held:
            return
        if self.file is None:
            # A repeated task writes bundles of its own; the index names only those of the one that counts.
            self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
            self.file = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        data = b"".join(r for _, r in self.held)
        packed, at = self.compress(data), 0
        for page_id, record in self.held:
            self.rows.append((page_id, self.name, len(self.frames), self.written, len(packed), at, len(record)))
            at += len(record)
        self.file.write(packed)
        self.frames.append((len(packed), len(data)))
        self.written += len(packed)
        self.held, self.held_bytes = [], 0

    def end_bundle(self) -> None:
        self.end_frame()
        if self.file is not None:
            self.file.write(seek_table(self.frames))
            self.file.close()
        self.file, self.frames, self.written = None, [], 0

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        types = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], [c.split()[0] for c in INDEX.split(", ")]
        )


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` rows as bundles below ``folder``; return the index of records.

    Of pages with the same payload of at least ``revisit_bytes`` bytes, the one with the
    largest id is stored and the others refer to it.  Null pages have an empty payload; rows
    that repeat the largest id are stored each.   All
    executors must reach ``folder``.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = (
        rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Written first: the join can then be broadcast by its true size, or its hot digests split.
    rows = rows.join(materialize(repeated, "repeated-pages"), "digest", "left")
    rows = rows.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder)
        for batch in batches:
            ids, urls, refers = (batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
            for start, texts in slices(batch.column("html")):
                for k, text in enumerate(texts, start):
                    writer.add(ids[k], build_record(ids[k], urls[k], text.encode("utf-8", "replace"), refers[k], date))
        writer.end_bundle()
        yield writer.take_rows()

    return materialize(rows.mapInArrow(run, INDEX), "page-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each from its own frame: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to, payload`` (null for revisits)."""
    uri = re.compile(r"<urn:page:(-?\d+)>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor()
        held, data, file, name = None, b"", None, None
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if (row["bundle"], row["frame"]) != held:
                    if row["bundle"] != name:
                        name = row["bundle"]
                        file = files.open_input_file(f"{base}/{name}")
                    file.seek(row["frame_start"])
                    data, held = unpack.decompress(file.read(row["frame_bytes"])), (name, row["frame"])
                headers, http, payload = parse_record(data[row["record_start"]:row["record_start"] + row["record_bytes"]])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                stored = headers["WARC-Type"] == "response"
                if stored and b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                own, other = uri.match(headers["WARC-Record-ID"]), uri.match(headers.get("WARC-Refers-To", ""))
                rows.append((own and int(own[1]), int(http["Content-Length"]), digest, headers["WARC-Type"], other and int(other[1]), payload if stored else None))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return index.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page under ``folder`` in the shared work folder and read the records back."""
    out = fresh_path(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), out)
    return read_archives(index, out).drop("payload")
