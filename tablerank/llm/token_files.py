"""Token ids of a corpus in compact binary files, in ascending order of document id.

A file holds the ids of a range of documents in chunks of a fixed number of
ids.  Each chunk is transposed into planes (all first bytes, all second bytes,
... or all first bits, ...), which are compressed one by one: the high planes
are almost constant.  An index at the end gives the place of every chunk and
the length of every document, so a reader can start anywhere.
"""

from __future__ import annotations

import json
import math
import posixpath
import struct
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablerank.llm import texts, tokens
from tablerank.sources import workbook_source
from tablerank.sources.workbook_source import filesystem
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], texts, tokens, workbook_source):
    ship_by_value(_module)

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 16
#: Documents in a file, about; a very large corpus gets larger files instead of more.
FILE_DOCUMENTS = 4_096
MOST_FILES = 5_000


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Little-endian 32-bit ids as 4 byte planes, or as 32 bit planes."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [p.tobytes() for p in columns.T]
    return [np.packbits(p).tobytes() for p in np.unpackbits(columns, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids that :func:`to_planes` split."""
    if len(planes) == 4:
        columns = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        rows = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=count) for p in planes], axis=1)
        columns = np.packbits(rows, axis=1, bitorder="little")
    return np.ascontiguousarray(columns).view("<u4").reshape(-1)


class Writer:
    """Writes one file; documents must come in ascending order of id, null ids first."""

    def __init__(self, out: BinaryIO, bits: bool = False):
        self._out, self._bits, self._at = out, bits, len(MAGIC)
        self._waiting, self._length = [], 0
        self._chunks: list[tuple[int, int, list[int]]] = []
        self._documents: list[tuple[int | None, int]] = []
        self._compressor = zstandard.ZstdCompressor(level=3)
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._documents.append((doc_id, len(ids)))
        self._waiting.append(ids)
        self._length += len(ids)
        if self._length >= CHUNK_IDS:
            waiting = np.concatenate(self._waiting)
            full = len(waiting) // CHUNK_IDS * CHUNK_IDS
            for first in range(0, full, CHUNK_IDS):
                self._chunk(waiting[first : first + CHUNK_IDS])
            self._waiting, self._length = [waiting[full:]], len(waiting) - full

    def _chunk(self, ids: np.ndarray) -> None:
        planes = [self._compressor.compress(p) for p in to_planes(ids, self._bits)]
        self._chunks.append((self._at, len(ids), [len(p) for p in planes]))
        self._out.write(b"".join(planes))
        self._at += sum(map(len, planes))

    def close(self) -> int:
        """Write the index; returns the number of ids in the file."""
        if self._length:
            self._chunk(np.concatenate(self._waiting))
        nulls = sum(d is None for d, _ in self._documents)
        table = np.array([(d or 0, n) for d, n in self._documents], dtype="<i8").reshape(-1, 2)
        documents = self._compressor.compress(table.T.tobytes())
        head = {"nulls": nulls, "documents": len(table), "table": len(documents), "chunks": self._chunks}
        index = json.dumps(head).encode()
        self._out.write(documents + index + struct.pack("<q", len(index)) + MAGIC)
        return sum(n for _, n in self._documents)


class Reader:
    """Reads a file by way of its index."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._decompressor = file, zstandard.ZstdDecompressor()
        file.seek(size - 16)
        length, magic = struct.unpack("<q8s", file.read(16))
        if magic != MAGIC:
            raise ValueError("not a complete file of token ids")
        file.seek(size - 16 - length)
        index = json.loads(file.read(length))
        self.chunks = index["chunks"]
        file.seek(size - 16 - length - index["table"])
        table = self._decompressor.decompress(file.read(index["table"])) if index["table"] else b""
        ids, lengths = np.frombuffer(table, "<i8").reshape(2, -1)
        self.doc_ids = [None] * index["nulls"] + ids[index["nulls"] :].tolist()
        self.lengths = lengths
        self._firsts = np.cumsum([0] + [n for _, n, _ in self.chunks])
        self._held: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _read_chunk(self, i: int) -> np.ndarray:
        if self._held[0] != i:
            at, count, sizes = self.chunks[i]
            self._file.seek(at)
            self._held = i, from_planes([self._decompressor.decompress(self._file.read(n)) for n in sizes], count)
        return self._held[1]

    def read(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids from position ``first`` up to ``last``, chunk by chunk."""
        i = int(np.searchsorted(self._firsts, first, side="right")) - 1
        while first < last:
            chunk = self._read_chunk(i)
            stop = min(last, int(self._firsts[i + 1]))
            yield chunk[first - self._firsts[i] : stop - self._firsts[i]]
            first, i = stop, i + 1


def _open_for_write(path: str) -> BinaryIO:
    fs, inner = filesystem(path)
    fs.create_dir(posixpath.dirname(inner), recursive=True)
    return fs.open_output_stream(inner)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int | None = None, bits: bool = False) -> DataFrame:
    """Encode the texts of ``docs`` into token files under the new ``folder``; returns its list of files.

    ``definition`` is a tokenizer definition (see :mod:`tablerank.llm.tokens`);
    ``end_id`` is added to every document.  The list has a row for each file:
    ``part`` (files in this order hold ascending ids), ``path``, ``documents``,
    ``ids`` and ``start``, the number of ids before the file.  Only finished
    files are listed, so a task that is lost and run again leaves no trace in it.

    Null texts have no ids but the end id; null document ids come first; rows
    with equal ids stay next to each other.  An empty table gives no files.
    """
    spark = docs.sparkSession
    parts = max(1, min(MOST_FILES, math.ceil(docs.count() / FILE_DOCUMENTS)))
    steps = [i / parts for i in range(1, parts)]
    borders = np.array(sorted(set(docs.stat.approxQuantile("doc_id", steps, 0.1 / parts) if steps else [])))
    shipped = tokens.ship(spark, definition)
    ending = b"" if end_id is None else struct.pack("<I", end_id)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.shared_encoder(shipped)
        for batch in texts.pieces(batches, size=tokens.PIECE_BYTES):
            ids = [x + ending for x in encoder.encode(texts.utf8(batch))]
            keys = batch.column("doc_id")
            part = np.searchsorted(borders, keys.fill_null(-(2**63)).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), keys, pa.array(ids, pa.binary())], ["part", "doc_id", "ids"]
            )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, out, path, documents = None, None, None, "", 0

        def finish() -> pa.RecordBatch:
            total = writer.close()
            out.close()
            arrays = [pa.array([x]) for x in (part, path, documents, total)]
            return pa.RecordBatch.from_arrays([arrays[0].cast(pa.int32()), *arrays[1:]], ["part", "path", "documents", "ids"])

        for batch in batches:
            for row_part, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_part != part:
                    if writer:
                        yield finish()
                    part, documents = row_part, 0
                    path = posixpath.join(folder, f"part-{part:05d}-{uuid.uuid4().hex}.ids")
                    out = _open_for_write(path)
                    writer = Writer(out, bits)
                writer.add(doc_id, np.frombuffer(ids, "<u4"))
                documents += 1
        if writer:
            yield finish()

    files = (
        docs.select("doc_id", "text")
        .mapInArrow(encode, "part int, doc_id long, ids binary")
        .repartition(parts, "part")
        .sortWithinPartitions("part", F.col("doc_id").asc_nulls_first())
        .mapInArrow(write, "part int, path string, documents long, ids long")
    )
    files.write.parquet(posixpath.join(folder, "files"))
    return token_files(docs, folder)


def token_files(any_frame: DataFrame, folder: str) -> DataFrame:
    """The list of files that :func:`write_token_files` left in ``folder``; it has at most :data:`MOST_FILES` rows."""
    listed = any_frame.sparkSession.read.parquet(posixpath.join(folder, "files"))
    before = F.sum("ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    return listed.withColumn("start", F.coalesce(before, F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Read token files back: one row per document, with a checksum of its ids.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                fs, inner = filesystem(path)
                with fs.open_input_file(inner) as file:
                    reader = Reader(file, file.size())
                    ends = np.cumsum(reader.lengths)
                    sums = []
                    for first, last in zip((ends - reader.lengths).tolist(), ends.tolist(), strict=True):
                        crc = 0
                        for ids in reader.read(first, last):
                            crc = zlib.crc32(ids.tobytes(), crc)
                        sums.append(crc)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(reader.doc_ids, pa.int64()),
                        pa.array(ends - reader.lengths + start, pa.int64()),
                        pa.array(reader.lengths, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
