"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames of about a megabyte, each compressed on its own,
and every bundle ends with a seek table in a skippable frame, so any Zstandard
reader can still unpack the whole file.  An index maps each record to its frame
and its place inside the unpacked frame; reading one record unpacks one frame.

Tasks name their bundles anew on every attempt, and only the index, which Spark
commits as a table, says which bundles count.  A lost executor leaves at most a
bundle that no index row names.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.storage import stored
from ludica.operators.hot_groups import join_groups

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
TASK_BYTES = 1 << 27
#: Identifiers of records: this and the page's id.
RECORD = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Magic numbers of the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (packed, unpacked) size."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def frame_places(file) -> list[tuple[int, int]]:
    """Where each frame of an open bundle begins and ends, from its footer."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(end - 9 - 8 * count)
    places, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((start, start + packed))
        start += packed
    return places


class _Bundles:
    """Writes records frame by frame and knows where each one went."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.out, self.frame, self.rows, self.size = None, [], [], 0

    def add(self, key, record: bytes) -> None:
        self.rows.append((key, self.size, len(record)))
        self.frame.append(record)
        self.size += len(record)

    def flush(self) -> list[tuple]:
        """End the frame; rows of (key, bundle, frame, start, length)."""
        if self.out is None:
            self.name, self.sizes, self.written = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self.out = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        packed = self.pack(b"".join(self.frame))
        self.out.write(packed)
        found = [(key, self.name, len(self.sizes), start, length) for key, start, length in self.rows]
        self.sizes.append((len(packed), self.size))
        self.written += len(packed)
        self.frame, self.rows, self.size = [], [], 0
        if self.written >= BUNDLE_BYTES:
            self.close()
        return found

    def close(self) -> None:
        if self.out is not None:
            self.out.write(seek_table(self.sizes))
            self.out.close()
            self.out = None


def _name(key) -> str:
    return f"<{RECORD}{quote('' if key is None else str(key), safe='')}>"


def _record(key, url: str | None, payload: str, size: int, digest: str, first, date: str) -> bytes:
    """A response record, or a revisit record without payload where ``first`` is another page's id."""
    revisit = first is not None and first != key
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload.encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or _name(key)[1:-1])
    extra = f"WARC-Refers-To: {_name(first)}\r\nWARC-Profile: {PROFILE}\r\n" if revisit else ""
    head = (f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: {_name(key)}\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{extra}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
          least: int = 100, date: datetime | None = None) -> DataFrame:
    """Write a record per row into bundles in ``folder``, a new folder that all executors reach; return the index.

    The payload is the text in UTF-8, null as empty.  Of equal payloads of at
    least ``least`` bytes, the row with the smallest id is a response and the
    others revisit it; all smaller ones are responses.  Rows with a null id are
    responses, and so are all rows that share the smallest id.  ``date`` is the
    records' date, by default now.

    The index is stored in ``folder``/index: the id as text, ``bundle``, ``frame``, and ``start`` and
    ``length`` in the unpacked frame.  An empty table gives an empty index.
    """
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload")) \
                .withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = rows.withColumn("shared", F.when(F.col("size") >= least, F.col("digest")))
    copies = stored(rows.where("shared is not null").groupBy("shared").agg(F.min("id").alias("first"), F.count("*").alias("members"))
                    .where("members > 1"), "page-copies")
    ready = join_groups(rows, copies, "shared", ["first"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = _Bundles(f"{folder}/bundles")

        def index(found):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (
                pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["id", "bundle", "frame", "start", "length"])

        for batch in batches:
            columns = [batch[c] for c in ("id", "url", "payload", "size", "digest", "first")]
            for row in zip(*columns, strict=True):
                key, *rest = (value.as_py() for value in row)
                bundles.add(None if key is None else str(key), _record(key, *rest, written))
                if bundles.size >= FRAME_BYTES:
                    yield index(bundles.flush())
        if bundles.rows:
            yield index(bundles.flush())
        bundles.close()

    ready.select("id", "url", "payload", "size", "digest", "first") \
        .mapInArrow(pack, "id string, bundle string, frame int, start long, length long").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(record: bytes) -> tuple:
    """Id, type, target, digest, size of the full payload, id that a revisit refers to, and payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def key(field):
        return unquote(fields[field][1:-1].removeprefix(RECORD)) if field in fields else None

    return (key("WARC-Record-ID") or None, kind, fields["WARC-Target-URI"], digest, size, key("WARC-Refers-To"),
            payload.decode() if kind == "response" else None)


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` (all, or any selection) name, read from the bundles in ``folder``.

    Columns: ``id`` and ``refers_to`` as text, ``record_type``, ``url``,
    ``digest`` and ``size`` of the full payload, and ``payload``, null for a
    revisit.  A payload that doesn't fit its digest fails the job.
    """
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES) or 1
    # Small index rows stand for large records: deal them out by the bytes to read, neighbouring frames together.
    dealt = index.withColumn("stretch", F.floor(F.col("frame") / 64)).repartition(max(tasks, index.sparkSession.sparkContext.defaultParallelism), "bundle", "stretch") \
                 .sortWithinPartitions("bundle", "frame", "start")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(f"{folder}/bundles")
        unpacker, bundle, file, frame, data, found, size = zstandard.ZstdDecompressor(), None, None, None, b"", [], 0

        def records():
            types = (pa.string(),) * 4 + (pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types, strict=True)],
                                              ["id", "record_type", "url", "digest", "size", "refers_to", "payload"])

        for batch in batches:
            for name, number, start, length in zip(*(batch[c].to_pylist() for c in ("bundle", "frame", "start", "length")), strict=True):
                if name != bundle:
                    bundle, frame = name, None
                    file = files.open_input_file(f"{base}/{name}")
                    places = frame_places(file)
                if number != frame:
                    frame, (begin, end) = number, places[number]
                    file.seek(begin)
                    data = unpacker.decompress(file.read(end - begin))
                found.append(_parse(data[start:start + length]))
                size += length
                if size >= FRAME_BYTES:
                    yield records()
                    found, size = [], 0
        if found:
            yield records()

    return dealt.select("bundle", "frame", "start", "length").mapInArrow(
        unpack, "id string, record_type string, url string, digest string, size long, refers_to string, payload string")
