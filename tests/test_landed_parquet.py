"""Parquet files that landed as bytes, and implied end tags in cell text."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablerank.sources import landed_parquet
from tablerank.sources.html_table import read_table


def content(table):
    out = io.BytesIO()
    pq.write_table(pa.table(table), out)
    return bytearray(out.getvalue())


def test_files_of_several_schemas(spark):
    files = [
        ("/in/a.parquet", content({"n": [5, None], "s": ["x", "y"]})),
        ("/in/b.parquet", content({"n": [7], "s": ["z"]})),
        ("/in/c.parquet", content({"n": [1.5, 2e12], "a.b": [True, False]})),
        ("/in/none.parquet", content({"n": pa.array([], pa.int64())})),
        ("/in/text.parquet", bytearray(b"plain")),
    ]
    rows, unreadable = landed_parquet.text_rows(spark.createDataFrame(files, "path string, content binary"))
    assert sorted((r.path[4], r.line, r.header, r.fields) for r in rows.collect()) == [
        ("a", 1, ["n", "s"], ["5", "x"]), ("a", 2, ["n", "s"], [None, "y"]), ("b", 1, ["n", "s"], ["7", "z"]),
        ("c", 1, ["n", "a.b"], ["1.5", "true"]), ("c", 2, ["n", "a.b"], ["2000000000000", "false"]),
    ]
    assert [r.path for r in unreadable.collect()] == ["/in/text.parquet"]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<td/>5", "5"),
        ("<td><span hidden/>5", ""),
        ("<td><p hidden>x<p>y", "y"),
        ("<td><ul><li hidden>a<li>b</ul>", "b"),
        ("<td><p hidden>x<table><tr><td>in</table>", "in"),
        ("<td><b hidden>x</b>y<br/>z", "y\nz"),
    ],
)
def test_implied_end_tags(cell, text):
    _, _, rows = read_table(f"<table class=wikitable><tr>{cell}</table>")
    assert rows[0][0] == text
