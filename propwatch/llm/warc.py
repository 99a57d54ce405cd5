"""WARC archives as seekable Zstandard bundles.

Records are packed into independent Zstandard frames of about a megabyte. Each archive ends with a seek
table (a skippable frame that lists every frame's packed and unpacked size), so ordinary zstd tools read
the archive and a reader can open any frame by itself. The index maps each record identifier to its
archive, its frame and its offset inside the unpacked frame."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.llm.common import text_or_empty, written
from propwatch.session import work_dir

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable Zstandard format
INDEX = "record_id long, archive string, frame int, offset long, length long"
RECORDS = "record_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system and path behind a Spark path."""
    if uri.startswith("file:/"):
        uri = "/" + uri[5:].lstrip("/")
    return FileSystem.from_uri(uri)


class BundleWriter:
    """Writes one archive: frames of whole records, then the seek table."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = open_store(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)  # the name would else pack it again
        self.frames: list[tuple[int, int]] = []
        self.held, self.size, self.total = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in the unpacked frame."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.flush()
        at = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        return at

    def flush(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.total += len(packed)
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Opens single frames of an archive by its seek table."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((start, packed, size))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, size = self.frames[number]
        data = zstandard.ZstdDecompressor().decompressobj().decompress(self.file.read_at(packed, start))
        if len(data) != size:
            raise ValueError(f"frame {number} is damaged")
        return data


def name_of(record_id: int | None) -> str:
    return f"<urn:record:{'none' if record_id is None else record_id}>"


def id_of(name: str) -> int | None:
    number = name[12:-1]
    return None if number == "none" else int(number)


def build_record(record_id, url, digest: str, size: int, payload: bytes | None, refers_to, date: str) -> bytes:
    """One WARC record holding an HTTP response; a revisit has its headers only, no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if payload is not None else 'revisit'}",
            f"WARC-Record-ID: {name_of(record_id)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if payload is None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {name_of(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record; a payload that misses its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = base64.b32decode(named["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, record_id = named["WARC-Type"], id_of(named["WARC-Record-ID"])
    if kind == "revisit":
        return record_id, kind, id_of(named["WARC-Refers-To"]), size, digest, None
    if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {record_id} is damaged")
    return record_id, kind, None, size, digest, payload


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url",
                   payload: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write a record for every row into archives under ``folder``; returns the index.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest identifier is stored and
    the others become revisits of it; shorter payloads are always stored. A null payload counts as empty,
    a null identifier stays null. Only repeated payloads are looked up, so the pages themselves are moved
    only if those are too many to send to every task. A retried task writes archives of its own, and the
    index names those of the attempt that finished."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = text_or_empty(payload).cast("binary")
    rows = pages.select(F.col(record_id).cast("long").alias("record_id"), F.col(url).alias("url"),
                        body.alias("payload"), F.octet_length(body).cast("long").alias("size"),
                        F.sha1(body).alias("digest"))
    stored = (rows.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max("record_id").alias("stored_id"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "stored_id"))
    rows = rows.join(written(stored, "warc-repeated-payloads"), "digest", "left")
    again = F.col("stored_id").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("stored_id"))
    rows = rows.select("record_id", "url", "digest", "size", F.when(~again, F.col("payload")).alias("payload"),
                       F.when(again, F.col("stored_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            index = []
            for i in range(batch.num_rows):
                r = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                out = out or BundleWriter(folder)
                data = build_record(r["record_id"], r["url"], r["digest"], r["size"], r["payload"], r["refers_to"], date)
                frame, offset = out.add(data)
                index.append((r["record_id"], out.uri, frame, offset, len(data)))
                if out.total > ARCHIVE_BYTES:
                    out.close()
                    out = None
            yield from_rows(index, pa.schema([("record_id", pa.int64()), ("archive", pa.string()),
                                              ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]))
        if out:
            out.close()

    return written(rows.mapInArrow(run, INDEX), "warc-index")


def from_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, a few or all: each needed frame is opened once.

    ``payload`` is null for revisits, and for all if ``with_payload`` is false."""
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = frame = None
        for batch in batches:
            rows, held = [], 0
            for uri, number, offset, length in zip(*(batch.column(c).to_pylist()
                                                     for c in ("archive", "frame", "offset", "length"))):
                if archive != uri:
                    archive, frame, reader = uri, None, BundleReader(uri)
                if frame != number:
                    frame, data = number, reader.frame(number)
                record = parse_record(data[offset:offset + length])
                rows.append(record if with_payload else (*record[:5], None))
                held += length if with_payload else 0
                if held > 8 * FRAME_BYTES:
                    yield from_rows(rows, schema)
                    rows, held = [], 0
            yield from_rows(rows, schema)

    placed = index.select("archive", "frame", "offset", "length").repartition("archive", "frame")
    return placed.sortWithinPartitions("archive", "frame", "offset").mapInArrow(run, RECORDS)


def archive_folder(spark) -> str:
    return work_dir(spark, "warc-archives")
