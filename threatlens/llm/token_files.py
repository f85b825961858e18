"""Token ids in Arrow files of equal-length sequences.

A file is an Arrow IPC file whose record batches hold two fixed-size-list columns: `ids`
(unsigned 32-bit or, for small vocabularies, 16-bit) and `mask` (false where a sequence is
padding). Mapped into memory, sequence i is a slice of a buffer: no copy, no parsing.

Documents follow each other in ascending order of their id, each closed by an end id, and
are cut into sequences without regard to where they begin. Only the last sequence of a file
is padded. An index tells where each document begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.encoding import as_bytes, byte_batches, shared_encoder
from threatlens.llm.frames import written
from threatlens.llm.shared_files import new_file, open_folder

SEQUENCE = 2048
BATCH_SEQUENCES = 256


class SequenceFile:
    """Writes a stream of ids as sequences of equal length."""

    def __init__(self, folder: str, length: int, kind: np.dtype):
        self.name, system, path = new_file(folder, ".arrow")
        self.length, self.kind, self.rest, self.size = length, kind, [], 0
        item = pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(path, compression=None)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids.astype(self.kind))
        self.size += len(ids)
        self.held += len(ids)
        if self.held >= self.length * BATCH_SEQUENCES:
            ids = np.concatenate(self.rest)
            whole = len(ids) // self.length * self.length
            self._write(ids[:whole], whole)
            self.rest, self.held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.rest)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()
        self.sink.close()

    def _write(self, ids: np.ndarray, filled: int) -> None:
        mask = np.arange(len(ids)) < filled
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, length: int = SEQUENCE,
                      vocabulary: int = 1 << 32) -> DataFrame:
    """Writes the ids of every text of `docs` (doc_id, text) to `folder`; returns the index.

    The index has doc_id, file, part (files in order), first (ids before the document in its
    file) and n_tokens (with the end id). Null texts are empty and get the end id alone.
    Null ids come first; documents with the same id are in order of their text's hash.
    `vocabulary` is the number of ids that can occur; up to 65,536 they take 16 bits each.
    """
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("mix", F.xxhash64("text")))
    ordered = ordered.repartitionByRange("doc_id", "mix").sortWithinPartitions("doc_id", "mix")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, out, end = shared_encoder(tokenizer, as_bytes), None, as_bytes([end_id])
        part = TaskContext.get().partitionId()
        for batch in batches:
            out = out or SequenceFile(folder, length, kind)
            first, counts = [], []
            for texts in byte_batches(batch.column("text").to_pylist(), 4 << 20):
                for values in encoder.encode(texts):
                    ids = np.frombuffer(b"".join([*values, end]), "<u4")
                    first.append(out.size)
                    counts.append(len(ids))
                    out.add(ids)
            n = batch.num_rows
            yield pa.record_batch([batch.column("doc_id"), pa.array([out.name] * n), pa.array([part] * n, pa.int32()),
                                   pa.array(first, pa.int64()), pa.array(counts, pa.int64())],
                                  names=["doc_id", "file", "part", "first", "n_tokens"])
        if out:
            out.close()

    kind_of_id = docs.schema["doc_id"].dataType.simpleString()
    return written(ordered.select("doc_id", "text").mapInArrow(
        write, f"doc_id {kind_of_id}, file string, part int, first long, n_tokens long"), "token-index")


def read_ids(folder: str, file: str) -> Iterator[np.ndarray]:
    """The ids of a file in order, a record batch at a time, without the padding."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{file}") as source:
        reader = pa.ipc.open_file(source)
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()
            yield ids[:batch.column("mask").flatten().true_count]


def token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Reads every document of an index back from its file.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers).
    """
    from zlib import crc32

    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    before = files.select("file", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, ids, at, blocks = None, np.empty(0, "<u4"), 0, iter(())
        for batch in batches:
            sums = []
            for name, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if name != file:
                    file, ids, at, blocks = name, np.empty(0, "<u4"), 0, read_ids(folder, name)
                held = [ids[first - at:]]
                size = len(held[0])
                while size < count:
                    held.append(next(blocks))
                    size += len(held[-1])
                ids, at = np.concatenate(held) if len(held) > 1 else held[0], first
                sums.append(crc32(ids[:count].astype("<u4").tobytes()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("file"), batch.column("first"),
                                   batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                  names=["doc_id", "file", "first", "n_tokens", "ids_crc32"])

    kind_of_id = index.schema["doc_id"].dataType.simpleString()
    # the index is small but stands for whole files: about one task for each
    read = (index.repartition(max(1, files.count()), "file").sortWithinPartitions("file", "first")
            .select("doc_id", "file", "first", "n_tokens")
            .mapInArrow(digest, f"doc_id {kind_of_id}, file string, first long, n_tokens long, ids_crc32 long"))
    return (read.join(before, "file").withColumn("start", F.col("before") + F.col("first"))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


