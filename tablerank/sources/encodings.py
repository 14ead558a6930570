"""Decode saved HTML pages the way browsers do.

The encoding is that of a byte-order mark, else the first one that a ``meta``
tag names, else UTF-8.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa

_MARKS = ((codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be"))
_META = re.compile(rb"<!--.*?(?:-->|\Z)|<meta(?=[\s/])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?\s*([^\s\"';]+)", re.IGNORECASE)
#: Names that browsers read as a larger encoding.
_WIDER = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "iso8859-11": "cp874",
    "tis-620": "cp874",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
    "big5": "big5hkscs",
    "utf-16": "utf-8",
    "utf-16-le": "utf-8",
    "utf-16-be": "utf-8",
}
#: The characters that bytes 0x80 to 0x9F stand for in windows-1252; unassigned bytes are control characters.
_WESTERN = {i: bytes([i]).decode("cp1252", "ignore") or chr(i) for i in range(0x80, 0xA0)}


def declared_encoding(content: bytes) -> str | None:
    """The codec that the first ``meta`` tag with a known encoding names."""
    for tag in _META.finditer(content):
        if tag[1] is None:
            continue
        attributes = {}
        for name, *values in _ATTRIBUTE.findall(tag[1].decode("latin-1")):
            attributes.setdefault(name.lower(), next(filter(None, values), ""))
        label = attributes.get("charset")
        if label is None and attributes.get("http-equiv", "").lower() == "content-type":
            found = _CHARSET.search(attributes.get("content", ""))
            label = found[1] if found else None
        try:
            codec = codecs.lookup(label.strip()) if label else None
        except (LookupError, ValueError):
            continue
        if codec is not None and codec._is_text_encoding:
            return _WIDER.get(codec.name, codec.name)
    return None


def decode_page(content: bytes) -> str:
    """The page's text without a byte-order mark; bytes that fit no character become U+FFFD."""
    for mark, codec in _MARKS:
        if content.startswith(mark):
            return content[len(mark) :].decode(codec, "replace")
    codec = declared_encoding(content) or "utf-8"
    if codec == "cp1252":
        return content.decode("latin-1").translate(_WESTERN)
    return content.decode(codec, "replace")


def decoded_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: ``(file_name, content)`` -> ``(file_name, html)``."""
    for batch in batches:
        pages = [decode_page(content or b"") for content in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("file_name"), pa.array(pages, pa.string())], ["file_name", "html"])
