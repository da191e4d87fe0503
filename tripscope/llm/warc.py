"""Web archives that can be read from the middle.

Pages are written as WARC records into bundles of Zstandard frames.  A frame
holds about a megabyte of whole records and is compressed on its own.  A seek
table at the end of the bundle, in the seekable format that Zstandard tools
know, lists the size of every frame.  An index maps each record to its bundle,
frame and offset in the frame, so one record costs one frame to read.

Of pages with the same payload the one with the smallest id is written whole,
as a ``response``; the others are ``revisit`` records that refer to it and
keep its digest and length.

A task writes its own bundles and names them only once complete.  The index is
written last and names the bundles that count, so a task that runs twice does
no harm.  Null payloads are empty.  Pages without an id refer to others but
are never referred to while one has an id; rows that repeat are each written.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.tokens import slices
from tripscope.operators.lineage import checkpoint_dir, cut_lineage
from tripscope.sources.named_files import new_file, open_storage
from tripscope.sources.tables import read_table

FRAME = 1 << 20
BUNDLE = 1 << 30
# The seekable format: a frame that readers skip, and the number that ends its seek table.
SKIPPED, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, record string, bundle string, frame bigint, frame_bytes bigint, start bigint, length bigint"
INDEX_COLUMNS = [c.split()[0] for c in INDEX.split(", ")]


def digest32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_name(page_id: int | None) -> str:
    """The record's identifier, which follows from the page's id if it has one."""
    return f"urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}"


def record_bytes(name: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record; a revisit if it ``refers_to`` another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        head["Page-ID"] = page_id
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{record_name(refers_to)}>", "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parsed_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Header fields, fields of the HTTP response, and payload of each record in ``data``."""

    def fields(start: int) -> tuple[dict[str, str], int]:
        end = data.index(b"\r\n\r\n", start)
        return dict(line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]), end + 4

    at = 0
    while at < len(data):
        head, body = fields(at)
        http, payload = fields(body)
        end = body + int(head["Content-Length"])
        yield head, http, data[payload:end]
        at = end + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer for frames of these compressed and whole sizes."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPED, len(entries)) + entries


def read_seek_table(path: str) -> list[tuple[int, int]]:
    """``(start, compressed size)`` of every frame of a bundle, from its footer alone."""
    system, name = open_storage(path)
    with system.open_input_file(name) as f:
        size = f.size()
        count, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        held = [s for s, _ in struct.iter_unpack("<II", f.read_at(8 * count, size - 9 - 8 * count))]
    starts, at = [], 0
    for s in held:
        starts.append((at, s))
        at += s
    return starts


def read_frame(path: str, start: int, size: int) -> bytes:
    system, name = open_storage(path)
    with system.open_input_file(name) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(size, start))


class _Bundle:
    """Fills a bundle frame by frame and remembers where its records are."""

    def __init__(self, out: pa.NativeFile, frame_bytes: int):
        self.out, self.frame_bytes = out, frame_bytes
        self.at, self.sizes, self.rows = 0, [], []
        self.held: list[tuple[int | None, str, bytes]] = []
        self.waiting = 0

    def add(self, page_id: int | None, name: str, record: bytes) -> None:
        self.held.append((page_id, name, record))
        self.waiting += len(record)
        if self.waiting >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.held:
            return
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, _, r in self.held))
        self.out.write(frame)
        start = 0
        for page_id, name, record in self.held:
            self.rows.append((page_id, name, self.at, len(frame), start, len(record)))
            start += len(record)
        self.sizes.append((len(frame), start))
        self.at += len(frame)
        self.held, self.waiting = [], 0


def _repeats(pages: DataFrame, revisit_from: int) -> DataFrame:
    """``id``, ``sha`` and ``refers_to`` of the pages whose payload another page has, that page being the first."""
    prints = pages.select(F.col("page_id").alias("id"), F.unhex(F.sha1("payload")).alias("sha"), F.length("payload").alias("size"))
    prints = cut_lineage(prints.where(F.col("size") >= revisit_from).select("id", "sha"))
    firsts = prints.groupBy("sha").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 AND refers_to IS NOT NULL")
    # A payload that a thousandth of all pages share is one of a thousand at most: every task can hold those.
    often = firsts.where(F.col("n") * 1000 > prints.count()).drop("n")
    seldom = firsts.join(F.broadcast(often.select("sha")), "sha", "left_anti").drop("n")
    crowded = prints.join(F.broadcast(often), "sha")
    others = prints.join(F.broadcast(often.select("sha")), "sha", "left_anti").join(seldom, "sha")
    found = crowded.unionByName(others).where(~F.col("id").eqNullSafe(F.col("refers_to")))
    return found.select("id", "sha", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", revisit_from: int = 0,
    frame_bytes: int = FRAME, bundle_bytes: int = BUNDLE,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles in ``folder``, and their index in ``folder/index``.

    Payloads shorter than ``revisit_from`` bytes are written whole each time.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    repeats = _repeats(pages, revisit_from)
    same = F.col("page_id").eqNullSafe(F.col("id")) & (F.unhex(F.sha1("payload")) == F.col("sha"))
    marked = pages.join(repeats, same, "left").select("page_id", "url", "payload", "refers_to")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in slices(batches, 100) for r in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with new_file(path) as out:
                bundle = _Bundle(out, frame_bytes)
                while row is not None and bundle.at < bundle_bytes:
                    name = record_name(row[0])
                    bundle.add(row[0], name, record_bytes(name, *row, date))
                    row = next(rows, None)
                bundle.end_frame()
                out.write(seek_table(bundle.sizes))
            page, name, *places = zip(*bundle.rows)
            columns = [pa.array(page, pa.int64()), pa.array(name), pa.array([path] * len(page)), *map(pa.array, places)]
            yield pa.record_batch(columns, names=INDEX_COLUMNS)

    marked.mapInArrow(written, INDEX).write.parquet(f"{folder}/index")


def read_records(frames: DataFrame) -> DataFrame:
    """The records in ``frames`` (``bundle``, ``frame``, ``frame_bytes``).

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload;
    for a ``revisit``, whose ``payload`` is null, as its headers give them.
    """
    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in zip(*(batch[c].to_pylist() for c in ("bundle", "frame", "frame_bytes"))):
                out = []
                for head, http, payload in parsed_records(read_frame(*place)):
                    whole = head["WARC-Type"] == "response"
                    digest = digest32(hashlib.sha1(payload).digest()) if whole else head["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = len(payload) if whole else int(http["Content-Length"])
                    page, other = (int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID"))
                    out.append((page, head["WARC-Target-URI"], payload if whole else None, size, digest, head["WARC-Type"], other))
                types = pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return frames.select("bundle", "frame", "frame_bytes").mapInArrow(read, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, found through the seek tables of its bundles."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["bundle"].to_pylist():
                starts, sizes = zip(*read_seek_table(path))
                columns = [pa.array([path] * len(starts)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.record_batch(columns, names=["bundle", "frame", "frame_bytes"])

    bundles = spark.read.parquet(f"{folder}/index").select("bundle").distinct()
    frames = bundles.mapInArrow(listed, "bundle string, frame bigint, frame_bytes bigint")
    return read_records(frames.repartition("bundle", "frame"))


def read_pages(spark: SparkSession, folder: str, page_ids: DataFrame) -> DataFrame:
    """The records of some pages (``page_id``); only the frames that hold them are read."""
    index = spark.read.parquet(f"{folder}/index").join(page_ids.select("page_id").distinct(), "page_id", "left_semi")
    records = read_records(index.select("bundle", "frame", "frame_bytes").distinct())
    return records.join(page_ids.select("page_id").distinct(), "page_id", "left_semi")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record gives it back; the archives stay under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
