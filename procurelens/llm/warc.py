"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames of whole records, closed by a seek table in a skippable frame, so any
Zstandard reader can unpack it and a single record costs one frame. An index maps each record to its bundle, its frame and
its place inside the unpacked frame. Pages with the same payload are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import create_file, open_file, saved
from procurelens.session import new_run_dir
from procurelens.sources.tables import read_table

#: Marks of the seekable format: a skippable frame, and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Unpacked bytes after which a frame, and packed bytes after which a bundle, is closed.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
INDEX = "record_id string, bundle string, frame long, offset long, length long"


class BundleWriter:
    """Writes records to ``out``; ``closed`` takes the frame and place of each record whose frame is complete."""

    def __init__(self, out):
        self.out, self.frames, self.held, self.size, self.closed, self.packed = out, [], [], 0, [], 0

    def add(self, record_id: str, record: bytes) -> None:
        self.held.append((record_id, self.size, record))
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.held:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, _, r in self.held))
            self.out.write(frame)
            self.closed += [(name, len(self.frames), at, len(r)) for name, at, r in self.held]
            self.frames.append((len(frame), self.size))
            self.packed += len(frame)
            self.held, self.size = [], 0

    def finish(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class BundleReader:
    """Reads records by frame and place; the last frame stays unpacked for its next records."""

    def __init__(self, file):
        self.file, size = file, file.size()
        frames, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError("not a seekable bundle")
        table = struct.unpack(f"<{2 * frames}I", file.read_at(8 * frames, size - 9 - 8 * frames))
        self.starts = [0]
        for packed in table[::2]:
            self.starts.append(self.starts[-1] + packed)
        self.frame = lru_cache(1)(self._frame)

    def _frame(self, number: int) -> bytes:
        start, end = self.starts[number : number + 2]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(end - start, start))

    def record(self, frame: int, offset: int, length: int) -> bytes:
        return self.frame(frame)[offset : offset + length]


def record_id(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else quote(str(page_id), safe='')}>"


def record_of(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record with the payload, or, with ``refers_to``, a revisit record with its HTTP headers alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or record_id(page_id)[1:-1], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": record_id(refers_to)}
    block = http + (payload if refers_to is None else b"")
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parsed(record: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """Headers, payload size and, of a response, the payload; its digest must be that in the headers."""
    top, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if head["WARC-Type"] != "response":
        return head, size, None
    if head["WARC-Payload-Digest"] != f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}" or len(payload) != size:
        raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
    return head, size, payload


def write_bundles(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to bundles below ``folder``; returns their index.

    Null html is an empty payload. Of rows with the same payload of at least ``least_revisit_bytes``, that with the smallest
    page_id is a response, with any repeats of that id, and the others are revisits of it. A row without an id revisits,
    too, unless none of its copies has an id. A null url is replaced by the record's identifier. Other columns are not
    read. The index has the columns of ``INDEX`` and names only bundles of tasks that succeeded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = pages.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1 and first_id is not null")
    # a payload that very many pages share is split over tasks by the adaptive skew join
    pages = pages.join(first.drop("copies"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = None

        def index() -> pa.RecordBatch:
            names, frames, offsets, lengths = zip(*writer.closed) if writer.closed else ((),) * 4
            writer.closed = []
            long = [pa.array(x, pa.int64()) for x in (frames, offsets, lengths)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([path] * len(names), pa.string()), *long],
                                              ["record_id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for row in zip(*batch.columns):
                if writer is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(create_file(path))
                page_id, url, html, refers_to = (x.as_py() for x in row)
                writer.add(record_id(page_id), record_of(page_id, url, html, refers_to, date))
                if writer.packed >= BUNDLE_BYTES:
                    writer.finish()
                    writer.out.close()
                    yield index()
                    writer = None
            if writer is not None and len(writer.closed) > 10_000:
                yield index()
        if writer is not None:
            writer.finish()
            writer.out.close()
            yield index()

    return saved(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(of, INDEX), "warc_index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read back from their bundles.

    ``(record_id, url, record_type, payload_bytes, payload_digest, refers_to, payload)``: a revisit has the size and digest of
    the payload it stands for, and a null payload.
    """
    names = ["record_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            rows, held = [], 0
            for bundle, frame, offset, length in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "offset", "length"))):
                if bundle != path:
                    path, reader = bundle, BundleReader(open_file(bundle))
                head, size, payload = parsed(reader.record(frame, offset, length))
                rows.append((head["WARC-Record-ID"], head["WARC-Target-URI"], head["WARC-Type"], size,
                             head["WARC-Payload-Digest"].removeprefix("sha1:"), head.get("WARC-Refers-To"), payload))
                held += len(payload or b"")
                if held > 16 * FRAME_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    bundles = max(1, index.select("bundle").distinct().count())
    dealt = index.repartition(bundles, "bundle", F.floor(F.col("frame") / 64)).sortWithinPartitions("bundle", "frame", "offset")
    return dealt.mapInArrow(of, "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to bundles and read back: payload size and digest, and what each page is a copy of."""
    index = write_bundles(read_table(spark, folder, "pages"), new_run_dir(spark, "warc_bundles"))
    page = "cast(nullif(regexp_extract({0}, '^<urn:page:(.*)>$', 1), '') as bigint) as {1}"
    return read_records(index).selectExpr(
        page.format("record_id", "page_id"), "payload_bytes", "payload_digest", "record_type", page.format("refers_to", "refers_to"))
