"""Split CSV file bytes into header and records (a per-file helper run in Spark tasks).

Handles a leading byte-order mark, CRLF or LF line ends, double-quote quoting
with doubled quotes inside, line breaks inside quotes, and files cut off in
the middle of a line.  Empty lines are skipped.  Field values stay text; typing
is done afterwards by Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa

OK = "ok"
EMPTY = "empty"
UNPARSABLE = "unparsable"

ROWS_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("status", pa.string()),
        ("header", pa.list_(pa.string())),
        ("line", pa.int64()),
        ("fields", pa.list_(pa.string())),
    ]
)


def split_csv(content: bytes | None) -> tuple[str, list[str], list[list[str]]]:
    """Return ``(status, header, records)`` for one file's bytes."""
    if not content:
        return EMPTY, [], []
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return UNPARSABLE, [], []
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(2**31 - 1)  # the default rejects fields over 131,072 characters
    try:
        records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]
    except csv.Error:
        return UNPARSABLE, [], []
    if not records:
        return EMPTY, [], []
    header, body = records[0], records[1:]
    return (OK if body else EMPTY), header, body


def csv_arrow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: ``(path, content)`` -> one file row (line null) plus one row per record.

    Record rows repeat the header so that fields can be matched to names
    without a join.
    """
    for batch in batches:
        out = {name: [] for name in ROWS_ARROW.names}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            status, header, records = split_csv(content)
            out["path"].append(path)
            out["status"].append(status)
            out["header"].append(header)
            out["line"].append(None)
            out["fields"].append(None)
            for i, fields in enumerate(records, start=1):
                out["path"].append(path)
                out["status"].append(None)
                out["header"].append(header)
                out["line"].append(i)
                out["fields"].append(fields)
        yield pa.RecordBatch.from_pydict(out, schema=ROWS_ARROW)
