"""Statuses of a whole run over stored pages, record positions, and pages of an unexpected shape."""

from __future__ import annotations

import os

import pytest

from fixtures import PAGE_HTML, T0
from tablerank import schemas
from tablerank.jobs import pages

URL = "https://en.atlaswiki.example/wiki/P"

# Made-up pages, one for each way a run over a page can end.
PAGES = {
    1: (URL, PAGE_HTML),
    2: ("http://en.atlaswiki.example/wiki/P", PAGE_HTML),
    3: (URL, None),
    4: (URL, "<html><p>no table here</p></html>"),
    5: (URL, '<table class="wikitable"><tr><th>Location<tr><td>World</table>'),
    6: (URL, PAGE_HTML.replace("4,000", "unknown")),
}


@pytest.fixture()
def stored(spark, scratch_dir):
    """A table folder with the pages above."""
    rows = [(i, url, T0, T0, 200, "text/html", html) for i, (url, html) in PAGES.items()]
    names = ["snapshot_id", "url", "fetched_at", "stored_at", "http_status", "content_type", "html"]
    frame = spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)
    assert frame.columns == names
    frame.write.parquet(os.path.join(scratch_dir, "page_snapshots.parquet"))
    return scratch_dir


def test_short_rows_keep_their_position_but_are_not_emitted(spark, stored):
    rows = pages.row_ordinal(spark, stored).filter("snapshot_id = 1").orderBy("rank").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 6, True), (2, 1, False), (3, 6, True)]


def test_a_page_table_without_html_stops_the_scan(spark, scratch_dir):
    spark.createDataFrame([(1, URL)], "snapshot_id long, url string").write.parquet(
        os.path.join(scratch_dir, "page_snapshots.parquet")
    )
    with pytest.raises(Exception, match="html|http_status"):
        pages.page_scan(spark, scratch_dir).collect()


def test_parsed_pages_leave_the_worker_in_small_batches():
    import pyarrow as pa

    from tablerank.sources import html_table

    html = ["<table class=wikitable><tr><td>%d</table>" % i + " " * 1000 for i in range(100)] + [None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(101)), "html": html})
    parts = list(html_table.parse_arrow_batches(iter([batch]), slice_bytes=10_000))
    assert max(p.num_rows for p in parts) == 10
    rows = pa.Table.from_batches(parts).to_pydict()
    assert rows["id"] == list(range(101)) and rows["rows"] == [[[str(i)]] for i in range(100)] + [[]]
