"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own. A skippable frame at the end of
each file, the seek table, gives the size of every frame, so any Zstandard tool reads the whole
file and a reader that knows a frame's place reads one record without the rest. The index that comes
with the files maps every record to its file, frame and offset in the frame."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
import time
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import new_folder, slices, stored, with_representative

FRAME_BYTES = 1 << 18
FILE_BYTES = 1 << 30
#: Magic numbers of the format's skippable frame and of its seek table's last four bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = ("page_id long, file string, frame_start long, frame_bytes long, record_start long, record_bytes long")


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or a plain local path. Spark's names for S3, s3a and s3n, are known."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the response `refers_to`, whose HTTP header keeps
    the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = "none" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:x-page:{name}'}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        header = _fields(data[at:end])
        block = data[end + 4 : end + 4 + int(header["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield header, _fields(http), payload
        at = end + 8 + len(block)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists (compressed, decompressed) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, bytes) of every frame of an open bundle, from its seek table alone."""
    size = file.size()
    file.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    width = 12 if flags & 0x80 else 8
    file.seek(size - 9 - count * width)
    entries, starts, at = file.read(count * width), [], 0
    for k in range(count):
        length = struct.unpack_from("<I", entries, k * width)[0]
        starts.append((at, length))
        at += length
    return starts


def read_frame(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(length))


class _Bundle:
    """A file being written; `rows` holds the index rows of finished frames."""

    def __init__(self, folder: str):
        store, path = store_of(folder)
        store.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.file = f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)
        self.at, self.frames, self.open, self.size, self.rows = 0, [], [], 0, []
        self.codec = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def add(self, page_id: int | None, data: bytes) -> None:
        self.open.append((page_id, data))
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.open:
            return
        frame, at = self.codec.compress(b"".join(d for _, d in self.open)), 0
        self.file.write(frame)
        for page_id, data in self.open:
            self.rows.append((page_id, self.uri, self.at, len(frame), at, len(data)))
            at += len(data)
        self.frames.append((len(frame), at))
        self.at, self.open, self.size = self.at + len(frame), [], 0

    def close(self) -> None:
        self.end_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Writes a record per row of `pages (page_id long, url string, html string, ...)` and returns the
    index: page_id, file, frame_start, frame_bytes, record_start, record_bytes.

    Of rows with equal payloads of at least `least_bytes`, the one with the smallest page_id is a
    response and the others are revisits of it; rows that repeat that page_id are responses too, as
    are rows without one. A null html is an empty payload; a null url becomes a URN of the page. Other
    columns are ignored. `folder` is a URI on storage that all executors share; by default a new
    folder of the session's shared storage. A task that is run again writes new files, and only
    the files of tasks that ended well are in the index."""
    folder = folder or new_folder(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.when((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull(),
                                              F.unhex(F.sha1("payload"))))
    pages = with_representative(pages, "page_id", ["digest"])
    pages = pages.select("page_id", "url", "payload", F.when(F.col("rep") != F.col("page_id"), F.col("rep")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, date = None, time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        for batch in slices(batches):
            bundle = bundle or _Bundle(folder)
            for row in batch.to_pylist():
                bundle.add(row["page_id"], record(row["page_id"], row["url"], row["payload"], row["refers_to"], date))
            if bundle.at >= FILE_BYTES:
                bundle.close()
                yield from _index(bundle)
                bundle = None
        if bundle:
            bundle.close()
            yield from _index(bundle)

    return stored(pages.mapInArrow(write, _INDEX), "archive_index")


def _index(bundle: _Bundle) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _INDEX.split(", ")]
    types = [pa.string() if n == "file" else pa.int64() for n in names]
    for start in range(0, len(bundle.rows), 10_000):
        columns = zip(*bundle.rows[start : start + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types)], names=names)


def read_archives(index: DataFrame) -> DataFrame:
    """One row per record of the indexed archives: page_id, url, payload (null for revisits),
    payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to.

    Frames are read independently, about 64 MB of them per task. Every response is checked against its
    digest."""
    spark = index.sparkSession
    frames = index.select("file", "frame_start", "frame_bytes").distinct()
    total = frames.agg(F.sum("frame_bytes")).first()[0] or 0
    tasks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(total / 2**26))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for place in batch.to_pylist():
                if place["file"] != name:
                    name = place["file"]
                    store, path = store_of(name)
                    file = store.open_input_file(path)
                rows = [_row(*r) for r in records(read_frame(file, place["frame_start"], place["frame_bytes"]))]
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    return (frames.repartition(tasks, "file", "frame_start").sortWithinPartitions("file", "frame_start")
            .mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long"))


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _row(header: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
    page, other = (re.fullmatch(r"<urn:x-page:(-?\d+)>", header.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest, response = header["WARC-Payload-Digest"].removeprefix("sha1:"), header["WARC-Type"] == "response"
    if response and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"record {header['WARC-Record-ID']} does not match its digest")
    return {"page_id": int(page[1]) if page else None, "url": header["WARC-Target-URI"], "payload": payload if response else None,
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "record_type": header["WARC-Type"],
            "refers_to": int(other[1]) if other else None}
