"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each holding whole records, closed by a
seek table: a skippable frame with the sizes of all frames, which any Zstandard reader
passes over. An index maps each record to its bundle, frame and place in the frame, so one
record costs the reading of one frame.

Pages with equal payloads are stored once: the page with the smallest id holds the payload
(`response`), the others refer to it (`revisit`) and keep only the HTTP header.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.frames import written
from threatlens.llm.shared_files import new_file, open_folder

FRAME_BYTES = 1 << 20
FRAMES_A_TASK = 16
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"


class BundleWriter:
    """Writes records into frames of about `frame_bytes`, and the seek table at the end."""

    def __init__(self, folder: str, frame_bytes: int, level: int = 3):
        from zstandard import ZstdCompressor

        self.name, system, path = new_file(folder, ".warc.zst")
        self.sink = system.open_output_stream(path, compression=None)
        self.compressor, self.frame_bytes = ZstdCompressor(level=level), frame_bytes
        self.sizes: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.held = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame of the record and its place there."""
        if self.held and self.held + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.sizes), self.held
        self.records.append(record)
        self.held += len(record)
        return place

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.sink.close()

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.records))
        self.sink.write(frame)
        self.sizes.append((len(frame), self.held))
        self.records, self.held = [], 0


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        from zstandard import ZstdDecompressor

        system, path = open_folder(folder)
        self.source, self.decompressor = system.open_input_file(f"{path}/{name}"), ZstdDecompressor()
        end = self.source.size()
        n, _, magic = struct.unpack("<IBI", self.source.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        sizes = struct.iter_unpack("<II", self.source.read_at(8 * n, end - 9 - 8 * n))
        self.frames, at = [], 0
        for packed, size in sizes:
            self.frames.append((at, packed, size))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, size = self.frames[k]
        return self.decompressor.decompress(self.source.read_at(packed, at), max_output_size=size)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    return _headers(head), _headers(http), payload


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def with_original(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """`pages` with refers_to: the smallest page_id with the same payload, null for that
    page itself and for payloads under `min_bytes`. A null html is an empty payload."""
    keyed = pages.withColumn("_sha", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    shared = (keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes).groupBy("_sha")
              .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    shared = written(shared, "shared-payloads")  # Spark can split a join with a table where one payload has many pages
    return (keyed.join(shared, "_sha", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")))
            .drop("_sha", "_first", "_n"))


def write_bundles(pages: DataFrame, folder: str, min_bytes: int = 0, frame_bytes: int = FRAME_BYTES,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of `pages` (page_id, url, html); returns the index.

    The index has page_id, bundle, frame, start and length (bytes in the decompressed
    frame). `date` is the capture date that the records state. Rows that repeat the id of
    the page holding their payload are responses as well; a null id makes a record without
    a number in its name.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            out = out or BundleWriter(folder, frame_bytes)
            places = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                payload = (html.as_py() or "").encode()
                record = warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                places.append((*out.add(record), len(record)))
            frames, starts, lengths = zip(*places, strict=True) if places else ((), (), ())
            yield pa.record_batch([batch.column("page_id"), pa.array([out.name] * len(places), pa.string()),
                                   pa.array(frames, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                                  names=["page_id", "bundle", "frame", "start", "length"])
        if out:
            out.close()

    rows = with_original(pages.select("page_id", "url", "html"), min_bytes).select("page_id", "url", "html", "refers_to")
    kind = pages.schema["page_id"].dataType.simpleString()
    return written(rows.mapInArrow(write, f"page_id {kind}, bundle string, frame int, start long, length long"), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of an index, or of any of its rows: page_id, url, record_type, refers_to,
    payload_bytes and payload_digest (of the page's payload, also for revisits) and payload
    (null for revisits). Each frame is read once. A damaged payload is an error."""
    wanted = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    # the rows are small but stand for whole frames: their number, not their size, sets that of the tasks
    tasks = max(1, index.select("bundle", "frame").distinct().count() // FRAMES_A_TASK)
    wanted = wanted.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = lru_cache(maxsize=4)(lambda name: BundleReader(folder, name))
        for batch in batches:
            for name, frame, places in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "places")), strict=True):
                data = bundle(name).frame(frame)
                yield pa.RecordBatch.from_pylist([_row(data[p["start"]:p["start"] + p["length"]]) for p in places], ROW)

    return wanted.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_bytes long, payload_digest string, payload binary")


ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                 ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _row(record: bytes) -> dict:
    warc, http, payload = parse_record(record)
    stated, response = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "response"
    if response and digest(payload) != stated:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} is damaged")
    return {"page_id": _number(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"], "record_type": warc["WARC-Type"],
            "refers_to": _number(warc.get("WARC-Refers-To")), "payload_bytes": int(http["Content-Length"]),
            "payload_digest": stated, "payload": payload if response else None}


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix(f"<{RECORD}").removesuffix(">")
    return int(digits) if digits else None
