"""Spark data source that writes single-sheet workbooks, one or more per task.

Each task attempt stages its workbooks under a private name; the job commit
moves only the committed attempts' workbooks into the target folder, so files
of failed or retried attempts are never published.  All file access goes
through ``pyarrow.fs``, so the same code works on local, HDFS or object-store
paths.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from tablerank.sources import workbook

def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem holding ``path`` and the path within it (local, ``file:``, HDFS, object stores)."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


@dataclass
class _Staged(WriterCommitMessage):
    files: list


class _WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, path: str, columns: list[str], rows_per_book: int) -> None:
        self.path = path
        self.columns = columns
        self.rows_per_book = rows_per_book
        self.job = uuid.uuid4().hex

    def _staging(self) -> str:
        return posixpath.join(self.path, "_staging", self.job)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Staged:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = (ctx.partitionId(), ctx.attemptNumber()) if ctx else (0, 0)
        fs, root = filesystem(self._staging())
        fs.create_dir(root, recursive=True)
        staged: list[tuple[str, str]] = []
        sheet: workbook.SheetWriter | None = None

        def flush(sheet: workbook.SheetWriter) -> None:
            name = f"part-{part:05d}-{len(staged):03d}.xlsx"
            tmp = posixpath.join(root, f"{name}.attempt-{attempt}")
            with fs.open_output_stream(tmp) as out:
                sheet.save(out)
            staged.append((tmp, name))

        for rows in iterator:
            start = 0
            while start < rows.num_rows:
                if sheet is None:
                    sheet = workbook.SheetWriter(self.columns)
                take = min(self.rows_per_book - sheet.rows, rows.num_rows - start)
                sheet.write(rows.slice(start, take))
                start += take
                if sheet.rows >= self.rows_per_book:
                    flush(sheet)
                    sheet = None
        if sheet is not None:
            flush(sheet)
        return _Staged(staged)

    def commit(self, messages: list[_Staged]) -> None:
        fs, root = filesystem(self.path)
        for message in messages:
            for tmp, name in message.files:
                fs.move(tmp, posixpath.join(root, name))
        self._drop_staging(fs)

    def abort(self, messages: list[_Staged]) -> None:
        fs, _ = filesystem(self.path)
        self._drop_staging(fs)

    def _drop_staging(self, fs: pafs.FileSystem) -> None:
        _, staging = filesystem(self._staging())
        info = fs.get_file_info(staging)
        if info.type != pafs.FileType.NotFound:
            fs.delete_dir(staging)


class WorkbookDataSource(DataSource):
    """``df.write.format("tablerank_workbook").option("path", ...).save()``."""

    @classmethod
    def name(cls) -> str:
        return "tablerank_workbook"

    def writer(self, schema: T.StructType, overwrite: bool) -> _WorkbookWriter:
        rows = int(self.options.get("rowsPerWorkbook", workbook.MAX_SHEET_ROWS - 1))
        rows = min(rows, workbook.MAX_SHEET_ROWS - 1)
        return _WorkbookWriter(self.options["path"], [f.name for f in schema.fields], rows)


