"""Saved pages in different encodings."""

from __future__ import annotations

import os
import posixpath

import pytest

from tablerank.plans import saved_pages
from tablerank.plans.saved_pages import SKIPPED, load_saved_pages
from tablerank.sources import sinks
from tablerank.sources.encodings import decode_page

ROWS = "".join(f"<tr><td>{n}<td>{p}<td>{s}<td>2026<td>made up" for n, p, s in [("h", 0, 0), ("all", 9, 100), ("Curaçao", 40, "4%"), ("Åland’s", 20, "2%")])
PAGE = f"<table class=wikitable>{ROWS}</table>"
PAGE = PAGE.replace("<td>made up", "<td>made up<td>x")


@pytest.mark.parametrize(
    "content",
    [
        "é’".encode(),
        "é’".encode("utf-8-sig"),
        b"\xff\xfe" + "é’".encode("utf-16-le"),
        b'<meta charset=iso-8859-1>' + "é’".encode("cp1252"),
        b'<!-- <meta charset="utf-8"> --><META http-equiv="Content-Type" content="text/html; charset=Latin1">' + "é’".encode("cp1252"),
        b'<meta name="x" content="charset=cp1252"><meta charset="no-such"><meta charset=utf-16>' + "é’".encode(),
        b'\xef\xbb\xbf<meta charset="iso-8859-1">' + "é’".encode(),
    ],
)
def test_encodings(content):
    assert decode_page(content).endswith("é’")


def test_bytes_without_a_character():
    assert decode_page(b"<meta charset=windows-1252>\x81\x80").endswith("\x81€")
    assert decode_page(b"a\xff") == "a�"


def test_pages_in_any_encoding_give_the_same_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    contents = {
        "a.html": PAGE.encode(),
        "b.html": b'<meta charset="iso-8859-1">' + PAGE.encode("cp1252"),
        "c.htm": b'<meta charset="iso-8859-1">'.join([b"\xef\xbb\xbf", PAGE.encode()]),
        "empty.html": b"",
        "plain.html": b"<p>none",
        "short.html": PAGE[: PAGE.index("<tr><td>Cura")].encode(),
        "zero.html": PAGE.replace("40", "0").replace("20<", "none<").encode(),
        "notes.txt": PAGE.encode(),
    }
    for name, content in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    out = os.path.join(scratch_dir, "out")
    found = load_saved_pages(spark, folder, out, as_of="2026-01-01T00:00:00").collect()
    rows = {}
    for row in found:
        rows.setdefault(row["file_name"], []).append((row["rank"], row["country_clean"], row["population_numeric"], row["relative_rank"]))
    expected = [(1, "Curaçao", 40, 1), (2, "Åland’s", 20, 2)]
    assert {name: sorted(r) for name, r in rows.items()} == dict.fromkeys(["a.html", "b.html", "c.htm"], expected)
    skipped = spark.read.parquet(sinks.current_version(posixpath.join(out, SKIPPED))).collect()
    assert {(r["file_name"], r["reason"]) for r in skipped} == {
        ("empty.html", "empty_file"), ("plain.html", "no_table"), ("short.html", "no_records"), ("zero.html", "no_valid_records"),
    }


def test_many_small_files_share_tasks(spark, scratch_dir):
    for i in range(1200):
        with open(os.path.join(scratch_dir, f"{i}.html"), "w") as f:
            f.write(f"<p>{i}</p>")
    files = saved_pages.page_files(spark, scratch_dir)
    pages = saved_pages.decoded(files)
    assert files.rdd.getNumPartitions() > 4 * spark.sparkContext.defaultParallelism >= pages.rdd.getNumPartitions()
    assert pages.count() == pages.select("html").distinct().count() == 1200
