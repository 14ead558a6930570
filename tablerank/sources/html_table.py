"""Read the first data table of an HTML page the way a browser renders it.

A small per-page helper used inside Spark tasks.  It finds the first ``table``
element whose class list has the token ``wikitable`` and returns, in document
order, its descendant ``tr`` rows with the rendered text of each row's
descendant ``td`` cells, plus the texts of the table's ``th`` cells.

HTML rules followed:

* omitted closing tags are implied: a cell or row ends at the next ``tr``,
  ``td`` or ``th`` of its own table, or at that table's end;
* a paragraph ends where the next block element starts, a list item at the next
  one of its list, and a slash at the end of a start tag closes nothing;
* nested tables add their rows to the list and their cells to every row that
  contains them;
* rendered text drops tags, comments, ``script``, ``style`` and elements with a
  ``hidden`` attribute or inline ``display:none``; entities are decoded;
  ``<br>`` is a newline, other runs of ASCII white space are one space, and
  Unicode white space is stripped at both ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SECTIONS = frozenset(("thead", "tbody", "tfoot"))
_CELLS = frozenset(("td", "th"))
#: Elements whose start ends an open paragraph.
_BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2"
    " h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Elements that end an open one of the same kind, and the elements that hold them.
_ITEMS = {"li": (("li",), ("ol", "ul", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",))}
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_ASCII_WS = re.compile(r"[ \t\n\r\f]+")
# Unicode White_Space characters, stripped at both ends of a cell's text.
_UNICODE_WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_BREAK = None  # marks a <br> inside a cell's text parts


class _Cell:
    __slots__ = ("parts",)

    def __init__(self) -> None:
        self.parts: list[str | None] = []

    def text(self) -> str:
        pieces, run = [], []
        for part in self.parts:
            if part is _BREAK:
                pieces.append(_ASCII_WS.sub(" ", "".join(run)))
                run = []
            else:
                run.append(part)
        pieces.append(_ASCII_WS.sub(" ", "".join(run)))
        return "\n".join(pieces).strip(_UNICODE_WS)


class _Element:
    __slots__ = ("tag", "hidden", "cell", "row")

    def __init__(self, tag: str, hidden: bool, cell: _Cell | None = None, row: list | None = None) -> None:
        self.tag = tag
        self.hidden = hidden
        self.cell = cell
        self.row = row


class _Done(Exception):
    pass


def _has_class_token(attrs: list[tuple[str, str | None]], token: str) -> bool:
    for name, value in attrs:
        if name == "class":
            return token in (value or "").split()
    return False


def _hides(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in ("script", "style", "template"):
        return True
    for name, value in attrs:
        if name == "hidden":
            return True
        if name == "style" and value and _DISPLAY_NONE.search(value):
            return True
    return False


class _TableReader(HTMLParser):
    def __init__(self, class_token: str) -> None:
        super().__init__(convert_charrefs=True)
        self.class_token = class_token
        self.found = False
        self.stack: list[_Element] = []
        self.rows: list[list[_Cell]] = []
        self.headers: list[_Cell] = []

    def updatepos(self, i, j):
        """Line numbers are not needed, and counting them takes time."""
        return j

    # -- stack helpers -------------------------------------------------
    def _scope_index(self, tags: frozenset[str] | set[str]) -> int:
        """Index of the outermost open element in ``tags`` within the current table, or -1."""
        found = -1
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag == "table":
                break
            if tag in tags:
                found = i
        return found

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]
        if not self.stack:
            raise _Done

    def _close_near(self, tags: tuple[str, ...], holders: tuple[str, ...] = ()) -> None:
        """End the innermost open element in ``tags`` unless a cell, a table or one of ``holders`` lies within it."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self._pop_to(i)
                return
            if tag in holders or tag in ("table", "td", "th", "caption", "button"):
                return

    def _hidden(self) -> bool:
        return bool(self.stack) and self.stack[-1].hidden

    def _open_rows(self) -> list[list[_Cell]]:
        return [e.row for e in self.stack if e.row is not None]

    def _open_cells(self) -> list[_Cell]:
        return [e.cell for e in self.stack if e.cell is not None]

    # -- events ----------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if not self.found:
            if tag == "table" and _has_class_token(attrs, self.class_token):
                self.found = True
                self.stack.append(_Element("table", _hides(tag, attrs)))
            return
        if tag in _ITEMS:
            self._close_near(*_ITEMS[tag])
        if tag in _BLOCKS:
            self._close_near(("p",))
        hidden = self._hidden() or _hides(tag, attrs)
        if tag in _VOID:
            if tag == "br" and not hidden:
                for cell in self._open_cells():
                    cell.parts.append(_BREAK)
            return
        if tag in _CELLS:
            i = self._scope_index(_CELLS)
            if i >= 0:
                self._pop_to(i)
            if self._scope_index({"tr"}) < 0:
                self._start_row(self._hidden())
            hidden = self._hidden() or _hides(tag, attrs)
            cell = _Cell()
            if tag == "td":
                for row in self._open_rows():
                    row.append(cell)
            else:
                self.headers.append(cell)
            self.stack.append(_Element(tag, hidden, cell=cell))
        elif tag == "tr":
            i = self._scope_index({"tr", "td", "th"})
            if i >= 0:
                self._pop_to(i)
            self._start_row(self._hidden() or _hides(tag, attrs))
        elif tag in _SECTIONS:
            i = self._scope_index({"tr", "td", "th"} | _SECTIONS)
            if i >= 0:
                self._pop_to(i)
            self.stack.append(_Element(tag, self._hidden() or _hides(tag, attrs)))
        else:
            self.stack.append(_Element(tag, hidden))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _start_row(self, hidden: bool) -> None:
        row: list[_Cell] = []
        self.rows.append(row)
        self.stack.append(_Element("tr", hidden, row=row))

    def handle_endtag(self, tag):
        if not self.found or tag in _VOID:
            return
        if tag == "table":
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i].tag == "table":
                    self._pop_to(i)
                    return
            return
        if tag in _CELLS or tag == "tr" or tag in _SECTIONS:
            i = self._scope_index({tag})
            if i >= 0:
                self._pop_to(i)
            return
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i].tag
            if open_tag == tag:
                self._pop_to(i)
                return
            if open_tag in ("table", "tr", "td", "th"):
                return

    def handle_data(self, data):
        if not self.found or not self.stack or self._hidden():
            return
        for cell in self._open_cells():
            cell.parts.append(data)


def read_table(html: str | None, class_token: str = "wikitable", max_headers: int = 7):
    """Parse ``html`` and return ``(found, headers, rows)``.

    ``found`` tells whether a matching table exists; ``headers`` are the first
    ``max_headers`` ``th`` texts; ``rows`` lists, per ``tr``, its ``td`` texts.
    """
    if html is None or class_token not in html:
        return False, [], []
    reader = _TableReader(class_token)
    try:
        reader.feed(html)
        reader.close()
    except _Done:
        pass
    if not reader.found:
        return False, [], []
    headers = [cell.text() for cell in reader.headers[:max_headers]]
    rows = [[cell.text() for cell in row] for row in reader.rows]
    return True, headers, rows


def parse_arrow_batches(batches: Iterator[pa.RecordBatch], slice_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: batches of a key and ``html`` -> the key and the parsed table.

    Results leave after every ``slice_bytes`` of HTML, so a worker holds the
    parsed tables of a few pages beside its input batch.
    """
    for batch in batches:
        start = size = 0
        found, headers, rows = [], [], []
        for i, page in enumerate(batch.column("html"), start=1):
            html = page.as_py()
            f, h, r = read_table(html)
            found.append(f)
            headers.append(h)
            rows.append(r)
            size += len(html or "")
            if size < slice_bytes and i < batch.num_rows:
                continue
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, i - start),
                    pa.array(found, pa.bool_()),
                    pa.array(headers, pa.list_(pa.string())),
                    pa.array(rows, pa.list_(pa.list_(pa.string()))),
                ],
                [batch.schema.names[0], "has_table", "headers", "rows"],
            )
            start, size = i, 0
            found, headers, rows = [], [], []
