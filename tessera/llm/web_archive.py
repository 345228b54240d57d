"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file compressed as independent Zstandard frames, each
holding whole records, followed by a seek table in a skippable frame, as in
Zstandard's seekable format.  Any zstd tool can unpack it.  An index maps each
record to its bundle, its frame and its offset within the frame, so reading one
record decompresses one frame.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, scratch_path, ship_package

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
#: Shorter payloads are stored again, as a reference would take more room.
MIN_REVISIT_BYTES = 100

#: Magic numbers of the seekable format: the skippable frame and its footer.
_SEEK_FRAME, _SEEK_FOOTER = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame int, frame_start long, frame_size long, record_offset long, record_size long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; Hadoop's names of S3 stores are known."""
    for scheme in ("s3a://", "s3n://"):
        path = path.replace(scheme, "s3://", 1) if path.startswith(scheme) else path
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, made: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    target = "" if url is None else "WARC-Target-URI: " + " ".join(url.split()) + "\r\n"
    kind = "response" if refers_to is None else "revisit"
    earlier = "" if refers_to is None else (
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>\r\nWARC-Date: {made}\r\n{target}"
        f"WARC-Payload-Digest: sha256:{digest}\r\n{earlier}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


class _Bundle:
    """Writes records to one bundle file and keeps their places."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, name = _open_store(self.path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(name, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.places: list[tuple] = []
        self.waiting, self.waiting_size, self.size = [], 0, 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.waiting.append((page_id, self.waiting_size, record))
        self.waiting_size += len(record)
        if self.waiting_size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, _, r in self.waiting))
        for page_id, offset, record in self.waiting:
            self.places.append((page_id, self.path, len(self.frames), self.size, len(packed), offset, len(record)))
        self.out.write(packed)
        self.frames.append((len(packed), self.waiting_size))
        self.size += len(packed)
        self.waiting, self.waiting_size = [], 0

    def close(self) -> list[tuple]:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEK_FOOTER)
        self.out.write(struct.pack("<II", _SEEK_FRAME, len(table)) + table)
        self.out.close()
        return self.places


def frame_bounds(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, read from the seek table at the end of a bundle."""
    size = file.seek(0, io.SEEK_END)
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_FOOTER:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = accumulate(sizes, initial=0)
    return list(zip(starts, sizes))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of an unpacked frame, as rows of `read_bundles`; digests are verified."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        body, at = end + 4, end + 8 + int(fields["Content-Length"])
        http_end = data.index(b"\r\n\r\n", body)
        length = int(data[body:http_end].rpartition(b"Content-Length: ")[2])
        number = lambda name: int(v) if (v := fields.get(name, "")[10:-1]) else None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        payload = data[http_end + 4 : at - 4] if fields["WARC-Type"] == "response" else None
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), length, digest, payload


def _first_copies(pages: DataFrame) -> DataFrame:
    """Per payload that several pages share: its digest and the smallest page_id."""
    long = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    return long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")


def write_bundles(pages: DataFrame, folder: str, html: str = "html") -> DataFrame:
    """Write a WARC record per page under `folder` and return the index of all records.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    page_id is stored as response and the others as revisits of it.  Null html
    is an empty payload; a null url leaves out the target.  A page without id
    is stored with an empty record id.  Rows that repeat the smallest page_id
    are all responses.

    Every attempt of a task writes files of new names, and the index lists
    only those of the attempts that succeeded.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    placed = rows.join(_first_copies(rows), "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    made = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, payload, digest, refers_to = (column[i].as_py() for column in batch.columns)
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id, _record(page_id, url, payload, digest, refers_to, made))
                if bundle.size >= BUNDLE_BYTES:
                    yield _rows(bundle.close(), _INDEX)
                    bundle = None
        if bundle:
            yield _rows(bundle.close(), _INDEX)

    columns = placed.select("page_id", "url", "payload", "digest", "refers_to")
    return materialize(columns.mapInArrow(write, _INDEX), "archive-index")


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def read_bundles(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read all records of the bundles that an index lists.

    One row per record: page_id, url, record_type, refers_to, payload_bytes and
    payload_digest of the full payload, and the payload itself, which is null
    for revisits and where `payloads` is false.  A response whose payload does
    not match its digest fails the job.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for path in batch.column("bundle").to_pylist():
                store, name = _open_store(path)
                with store.open_input_file(name) as file:
                    for start, size in frame_bounds(file):
                        file.seek(start)
                        records = parse_records(unpack.decompress(file.read(size)))
                        yield _rows([r if payloads else (*r[:-1], None) for r in records], _RECORDS)

    bundles = index.select("bundle").distinct()
    # The list is short but each entry is much work, so it is spread by number, not by size.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, _RECORDS)


def read_record(place: dict) -> tuple:
    """Read one record by its row of the index, unpacking only its frame."""
    store, name = _open_store(place["bundle"])
    with store.open_input_file(name) as file:
        file.seek(place["frame_start"])
        frame = zstandard.ZstdDecompressor().decompress(file.read(place["frame_size"]))
    return next(parse_records(frame[place["record_offset"] :][: place["record_size"]]))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages of a tables folder, read the archives back and describe each record."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    index = write_bundles(pages, scratch_path(spark, "archive"))
    return read_bundles(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
