"""Sinks, workbooks, the export job and incremental loads."""

from __future__ import annotations

import glob
import gzip
import json
import os

import pytest

import fixtures
from tablerank import schemas
from tablerank.plans import etl
from tablerank.plans.transform import enriched_columns, transform_records
from tablerank.sources import sinks, workbook

COLUMNS = enriched_columns(["run_id", "page_url"])
SCHEMA = schemas.enriched_schema(COLUMNS)

# Made-up awkward text: quotes, commas, line breaks, non-ASCII, markup, a control
# character, a literal escape sequence and an empty string.
AWKWARD_ROWS = [
    (1, 'Quote "Land", the', "1,000", "1%"),
    (2, "Line\nbreak", "2,000", "2%"),
    (3, "Ñandú 東京", "3,000", ""),
    (4, "Ctl\x01 _x0041_ & <b>\ttab\r", "4,000", "4%"),
]


@pytest.fixture(scope="module")
def enriched(spark):
    raw = fixtures.scraped_rows(spark, fixtures.EDGE_ROWS + [(20 + r, c, p, s) for r, c, p, s in AWKWARD_ROWS])
    return transform_records(raw, as_of="2026-01-01T00:00:00").cache()


def _rows(df):
    return sorted((tuple(r) for r in df.select(COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "excel"])
def test_round_trip(spark, scratch_dir, enriched, fmt):
    out = os.path.join(scratch_dir, fmt)
    sinks.publish(enriched, fmt, out)
    back = sinks.read_published(spark, fmt, out, SCHEMA)
    assert _rows(back) == _rows(enriched)


def test_writing_again_replaces_output(spark, scratch_dir, enriched):
    out = os.path.join(scratch_dir, "csv")
    sinks.publish(enriched, "csv", out)
    sinks.publish(enriched.limit(2), "csv", out)
    assert sinks.read_published(spark, "csv", out, SCHEMA).count() == 2


def test_csv_files_start_with_byte_order_mark_and_header(scratch_dir, enriched):
    out = os.path.join(scratch_dir, "csv")
    folder = sinks.publish(enriched, "csv", out)
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]
    assert parts
    with open(parts[0], "rb") as f:
        first = f.readline().decode("utf-8")
    assert first.startswith("﻿run_id,page_url,rank,")
    assert first.rstrip("\n").split(",") == ["﻿run_id"] + COLUMNS[1:]


def test_json_keeps_null_keys_and_unicode(scratch_dir, enriched):
    folder = sinks.publish(enriched, "json", os.path.join(scratch_dir, "json"))
    lines = [line for p in glob.glob(os.path.join(folder, "part-*")) for line in open(p, encoding="utf-8")]
    records = [json.loads(line) for line in lines]
    assert all(list(r) == COLUMNS for r in records)
    assert any(r["cumulative_percentage"] is None for r in records)
    assert any("Ñandú 東京" in line for line in lines)


def test_workbook_codec_round_trip():
    header = ["a", "b", "c"]
    rows = [[1, "x & <y>", None], [2.5, "", True], [None, "é", -3]]
    got_header, got_rows = workbook.decode(workbook.encode(header, rows))
    assert got_header == header
    assert [line for line, _ in got_rows] == [1, 2, 3]
    assert got_rows[0][1][1] == "x & <y>"


def test_workbooks_roll_over_before_the_row_limit(spark, scratch_dir, enriched):
    out = os.path.join(scratch_dir, "books")
    sinks.write_workbooks(enriched.coalesce(1), out, rows_per_workbook=4)
    files = sinks.workbook_files(out)
    assert len(files) == -(-enriched.count() // 4)
    assert sinks.read_workbooks(spark, out, SCHEMA).count() == enriched.count()


def test_unknown_format_fails_before_writing(scratch_dir, enriched):
    out = os.path.join(scratch_dir, "export")
    with pytest.raises(sinks.UnknownFormat):
        etl.export(enriched, ["csv", "xml"], out)
    assert not os.path.exists(out)


def test_export_reports_rows_per_format(spark, scratch_dir, enriched):
    out = os.path.join(scratch_dir, "export")
    report = {r["format"]: r["rows_written"] for r in etl.export(enriched, ["csv", "json", "csv"], out).collect()}
    assert report == {"csv": enriched.count(), "json": enriched.count()}
    assert etl.export(enriched, [], os.path.join(scratch_dir, "none")).count() == 0


def test_enriched_table_replaces_rewritten_runs(spark, scratch_dir):
    from tablerank.sources import run_table

    root = os.path.join(scratch_dir, "runs")
    first = transform_records(fixtures.golden_rows(spark, run_id=1).unionByName(
        fixtures.scraped_rows(spark, fixtures.EDGE_ROWS, run_id=2)), as_of="2026-01-01T00:00:00")
    run_table.write_runs(first, root)
    # Run 2 is read again with fewer rows; its earlier rows must disappear.
    again = transform_records(fixtures.scraped_rows(spark, fixtures.EDGE_ROWS[:4], run_id=2), as_of="2026-01-02T00:00:00")
    run_table.write_runs(again, root)
    current = run_table.read_runs(spark, root, SCHEMA)
    counts = {r["run_id"]: r["count"] for r in current.groupBy("run_id").count().collect()}
    assert counts == {1: 50, 2: 3}
    assert {r["processed_at"] for r in current.filter("run_id = 2").collect()} == {"2026-01-02 00:00:00"}
