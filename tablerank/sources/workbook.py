"""Single-sheet ``.xlsx`` workbooks: encode rows to bytes and decode bytes to rows.

A small per-file helper for Spark tasks, limited to flat data: inline and
shared strings, numbers, booleans and blank cells.  Text that XML cannot hold
(control characters) uses the spreadsheet ``_xHHHH_`` escape.
"""

from __future__ import annotations

import io
import math
import re
import shutil
import tempfile
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO
from xml.parsers import expat
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc

# Rows per sheet, header included, as fixed by the file format.
MAX_SHEET_ROWS = 1_048_576

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_REL_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{_REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)

_NOT_XML = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def column_letters(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def column_index(ref: str) -> int:
    """``'AB12'`` -> 27."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _encode_text(text: str) -> str:
    text = text.replace("_x", "_x005F_x")
    text = _NOT_XML.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return escape(text)


def _decode_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int) or (isinstance(value, float) and math.isfinite(value)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_encode_text(str(value))}</t></is></c>'


def encode(header: Sequence[str], rows: Sequence[Sequence]) -> bytes:
    """A workbook whose only sheet holds ``header`` then ``rows``."""
    if len(rows) + 1 > MAX_SHEET_ROWS:
        raise ValueError("too many rows for one sheet")
    letters = [column_letters(i) for i in range(len(header))]
    parts = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{_MAIN_NS}"><sheetData>']
    for r, values in enumerate([list(header), *rows], start=1):
        cells = "".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values))
        parts.append(f'<row r="{r}">{cells}</row>')
    parts.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", "".join(parts))
    return buf.getvalue()


_NOT_XML_RE2 = r"[\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]"
_NOT_XML_CODES = (*range(0, 9), *range(11, 32), 0xFFFE, 0xFFFF)


def _sheet_text(text: pa.Array) -> pa.Array:
    """Text escaped for a sheet cell, column at a time: ``_xHHHH_`` escapes, then XML entities."""
    text = pc.replace_substring(text, "_x", "_x005F_x")
    if pc.any(pc.match_substring_regex(text, _NOT_XML_RE2)).as_py():
        for code in _NOT_XML_CODES:
            text = pc.replace_substring(text, chr(code), f"_x{code:04X}_")
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = pc.replace_substring(text, raw, entity)
    return text


def _join(*parts) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _column_cells(values: pa.Array, refs: pa.Array) -> pa.Array:
    """One ``<c>`` element per value (``""`` for null), built with Arrow kernels."""
    kind = values.type
    start = _join('<c r="', refs)
    if pa.types.is_boolean(kind):
        cells = _join(start, '" t="b"><v>', pc.cast(pc.cast(values, pa.int8()), pa.string()), "</v></c>")
    elif pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_decimal(kind):
        text = pc.cast(values, pa.string())
        cells = _join(start, '"><v>', text, "</v></c>")
        if pa.types.is_floating(kind):
            as_text = _join(start, '" t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>")
            cells = pc.if_else(pc.is_finite(values), cells, as_text)
    else:
        text = _sheet_text(pc.cast(values, pa.string()))
        cells = _join(start, '" t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>")
    return pc.fill_null(cells, "")


def row_xml(batch: pa.RecordBatch, numbers: Sequence[int]) -> pa.Array:
    """One ``<row>`` element per row of the batch, with the given row numbers."""
    numbers = pc.cast(pa.array(numbers, pa.int64()), pa.string())
    cells = [_column_cells(column, _join(column_letters(i), numbers)) for i, column in enumerate(batch.columns)]
    return _join('<row r="', numbers, '">', *cells, "</row>")


def joined_bytes(texts: pa.Array) -> memoryview:
    """The UTF-8 bytes of texts without nulls, one after the other, as they lie in memory."""
    wide = pa.types.is_large_string(texts.type)
    ends = memoryview(texts.buffers()[1]).cast("q" if wide else "i")
    return memoryview(texts.buffers()[2] or b"")[ends[texts.offset] : ends[texts.offset + len(texts)]]


class SheetWriter:
    """A one-sheet workbook built from Arrow batches, compressed as rows arrive.

    Cell XML is produced a column at a time by Arrow kernels.  A workbook of
    more than ``memory_bytes`` goes on in an unnamed temporary file, so a full
    sheet takes no more memory than a short one.
    """

    def __init__(self, header: Sequence[str], memory_bytes: int = 1 << 23) -> None:
        self.header = list(header)
        self.rows = 0
        self._buffer = tempfile.SpooledTemporaryFile(memory_bytes)
        self._zip = zipfile.ZipFile(self._buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        cells = "".join(_cell(f"{column_letters(i)}1", name) for i, name in enumerate(self.header))
        self._put(
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{_MAIN_NS}"><sheetData>'
            f'<row r="1">{cells}</row>'
        )

    def _put(self, text: str) -> None:
        self._sheet.write(text.encode("utf-8"))

    def write(self, batch: pa.RecordBatch) -> None:
        """Append the batch's rows (columns in header order) below the rows written so far."""
        if batch.num_rows:
            self.add(row_xml(batch, range(self.rows + 2, self.rows + 2 + batch.num_rows)))

    def add(self, rows: pa.Array) -> None:
        """Append rows made by :func:`row_xml`, whose numbers must go on from the rows written so far."""
        if self.rows + 1 + len(rows) > MAX_SHEET_ROWS:
            raise ValueError("too many rows for one sheet")
        self._sheet.write(joined_bytes(rows))
        self.rows += len(rows)

    def save(self, out: BinaryIO) -> None:
        """Finish the workbook and copy it to ``out``; no rows can follow."""
        self._put("</sheetData></worksheet>")
        self._sheet.close()
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _WORKBOOK)
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._zip.close()
        with self._buffer:
            self._buffer.seek(0)
            shutil.copyfileobj(self._buffer, out, 1 << 20)


def _q(tag: str) -> str:
    return f"{{{_MAIN_NS}}}{tag}"


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_q('sheets')}/{_q('sheet')}")
    rel_id = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_decode_text("".join(t.text or "" for t in si.iter(_q("t")))) for si in root.iter(_q("si"))]


def _cell_value(kind: str, value: str, inline: str, shared: list[str]) -> str | None:
    """A cell's text from its type, its ``<v>`` text and the text of its ``<is>`` part."""
    if kind == "inlineStr":
        return _decode_text(inline) if "_x" in inline else inline
    if kind == "e" or not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "true" if value == "1" else "false"
    return _decode_text(value) if kind == "str" else value


class _SheetReader:
    """Collects ``(sheet_row, values)`` in ``rows`` from the events of an XML parser."""

    def __init__(self, shared: list[str]) -> None:
        self.shared = shared
        self.rows: list[tuple[int, list[str | None]]] = []
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.buffer_text = True
        self.parser.StartElementHandler, self.parser.EndElementHandler, self.parser.CharacterDataHandler = self._handlers()

    def _handlers(self) -> tuple[Callable, Callable, Callable]:
        row, cell, value, text = (f"{_MAIN_NS} {tag}" for tag in ("row", "c", "v", "t"))
        shared, rows = self.shared, self.rows
        columns: dict[str, int] = {}
        number, row_no, place, kind, found, inline, taken = 0, 0, 0, "n", "", "", None
        values: list[str | None] = []

        def start(name: str, attrs: dict[str, str]) -> None:
            nonlocal number, row_no, place, kind, found, inline, taken, values
            if name == cell:
                ref = attrs.get("r")
                if ref:
                    letters = ref.rstrip("0123456789")
                    place = columns.get(letters, -1)
                    if place < 0:
                        place = columns[letters] = column_index(letters)
                else:
                    place = number
                number += 1
                kind, found, inline = attrs.get("t", "n"), "", ""
            elif name == value or name == text:
                taken = name
            elif name == row:
                row_no += 1
                number, values = 0, []
                rows.append((int(attrs.get("r", row_no)), values))

        def end(name: str) -> None:
            nonlocal taken
            if name == cell:
                if place >= len(values):
                    values.extend([None] * (place + 1 - len(values)))
                values[place] = _cell_value(kind, found, inline, shared)
            else:
                taken = None

        def data(part: str) -> None:
            nonlocal found, inline
            if taken == text:
                inline += part
            elif taken == value:
                found += part

        return start, end, data


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(sheet_row, values)`` of the first sheet, streamed: each row is dropped once read.

    Values are text: numbers as written, booleans as ``true``/``false``, blank
    and error cells as None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        reader = _SheetReader(_shared_strings(z))
        with z.open(_first_sheet_path(z)) as sheet:
            while True:
                part = sheet.read(1 << 18)
                reader.parser.Parse(part, not part)
                # The last row may still be open.
                ready = len(reader.rows) - bool(part)
                yield from reader.rows[: max(ready, 0)]
                del reader.rows[: max(ready, 0)]
                if not part:
                    return


def decode(content: bytes) -> tuple[list[str | None], list[tuple[int, list[str | None]]]]:
    """First sheet of a small workbook: header values and ``(line, values)`` of later rows."""
    rows = sheet_rows(content)
    first = next(rows, None)
    if first is None:
        return [], []
    header_row, header = first
    return header, [(r - header_row, vals) for r, vals in rows]


WORKBOOK_ROWS = pa.schema(
    [
        ("path", pa.string()),
        ("header", pa.list_(pa.string())),
        ("line", pa.int64()),
        ("fields", pa.list_(pa.string())),
    ]
)


def workbook_arrow_batches(batches: Iterator[pa.RecordBatch], rows_per_batch: int = 8192) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: ``(path, content)`` -> one row per data row of the first sheet.

    Rows are streamed out in batches of ``rows_per_batch``, so a full sheet
    never sits in memory as objects.
    """

    def empty():
        return {name: [] for name in WORKBOOK_ROWS.names}

    for batch in batches:
        out = empty()
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            rows = sheet_rows(content)
            first = next(rows, None)
            if first is None:
                continue
            header_row, header = first
            for r, fields in rows:
                out["path"].append(path)
                out["header"].append(header)
                out["line"].append(r - header_row)
                out["fields"].append(fields)
                if len(out["line"]) >= rows_per_batch:
                    yield pa.RecordBatch.from_pydict(out, schema=WORKBOOK_ROWS)
                    out = empty()
        yield pa.RecordBatch.from_pydict(out, schema=WORKBOOK_ROWS)


#: What the readers raise on damaged files.
_DAMAGED = (zipfile.BadZipFile, zlib.error, ET.ParseError, expat.ExpatError, pa.ArrowInvalid, KeyError, ValueError, EOFError, OSError)


def readable_files(wanted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` body that keeps the ``(path, content)`` workbooks that can be read, or the others."""

    def is_readable(file: pa.RecordBatch) -> bool:
        try:
            for _ in workbook_arrow_batches(iter([file])):
                pass
        except _DAMAGED:
            return False
        return True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                if is_readable(batch.slice(i, 1)) == wanted:
                    yield batch.slice(i, 1)

    return keep
