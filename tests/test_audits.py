"""Audits and page comparisons on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest

from tablerank import schemas
from tablerank.operators import audits, page_changes
from tablerank.plans import place_lists

URL = "https://en.atlaswiki.example/wiki/Places"


def _page(*rows: tuple[str, str]) -> str:
    """A made-up page whose table has two leading rows and one row per (name, population)."""
    cells = "".join(f"<tr><td>{name}</td><td>{people}</td><td>1%</td><td>d</td><td>s</td><td></td></tr>" for name, people in rows)
    return f'<table class="wikitable"><tr><th>a</th></tr><tr><td>World</td></tr>{cells}</table>'


def _snapshots(spark, pages):
    day = dt.datetime(2026, 1, 30)
    rows = [
        (i, url, day + dt.timedelta(days=i), day, status, "text/html", html)
        for i, (url, status, html) in enumerate(pages, start=1)
    ]
    return spark.createDataFrame(rows, schemas.PAGE_SNAPSHOTS)


def test_medians_of_odd_and_even_counts_with_ties(spark):
    values = {"a": [5], "b": [1, 9], "c": [7, 7, 7, 2**60], "d": [1, 2, 3, 1000, 10**12], "e": [4, 4, 10, 10]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    found = {r.k: (r.n, r.m) for r in audits.group_medians(df, "k", "v", "n", "m").collect()}
    assert found == {"a": (1, 5.0), "b": (2, 5.0), "c": (4, 7.0), "d": (5, 3.0), "e": (4, 7.0)}


def test_page_changes_pair_repeated_names_and_skip_bad_versions(spark):
    pages = [
        (URL, 200, _page(("Springfield", "10"), ("Springfield", "20"), ("Shelby", "30"))),
        (URL, 500, _page(("Error", "1"))),
        (URL, 200, "<p>no table</p>"),
        (URL, 200, _page(("Shelby", "30"), ("Springfield [1]", "10"), ("Troy", "5"))),
        (URL, 200, _page(("Shelby", "30"), ("Springfield [1]", "10"), ("Troy", "5"))),
        ("http://elsewhere.example", 200, _page(("Shelby", "31"))),
    ]
    changes = page_changes.table_changes(_snapshots(spark, pages)).collect()
    found = {(r.snapshot_id, r.previous_snapshot_id, r.country_clean, r.occurrence): r for r in changes}
    assert {k: r.change for k, r in found.items()} == {
        (4, 1, "Springfield", 1): "changed",
        (4, 1, "Springfield", 2): "removed",
        (4, 1, "Troy", 1): "added",
    }
    assert found[4, 1, "Springfield", 1].new_cells == ["Springfield [1]", "10", "1%", "d", "s"]
    assert found[4, 1, "Troy", 1].old_cells is None


def test_place_lists_are_whole_and_skipped_pages_are_listed(spark, scratch_dir):
    many = [(f"Place {i}", "1,000[7]") for i in range(120)]
    pages = [
        (URL, 200, _page(*many)),
        ("https://atlaswiki.example@elsewhere.test/", 200, _page(*many)),
        (URL, 200, None),
        (URL, 200, "<p>no table</p>"),
        (URL, 200, _page()),
        (URL, 200, _page(("Nowhere", "none"), ("Half [", "7[8"))),
        (URL, 200, _page(("Nowhere", "none"))),
    ]
    rows = place_lists.load_place_lists(_snapshots(spark, pages), scratch_dir, as_of="2026-03-14T00:00:00").collect()
    first = [r for r in rows if r.snapshot_id == 1]
    assert sorted(r["rank"] for r in first) == list(range(1, 121))
    assert {(r.population, r.population_clean, r.population_numeric) for r in first} == {("1,000[7]", "1000", 1000)}
    assert [r.population_numeric for r in rows if r.snapshot_id != 1] == [78]
    skipped = place_lists.sinks.current_version(posixpath.join(scratch_dir, place_lists.SKIPPED))
    assert {r.snapshot_id: r.reason for r in spark.read.parquet(skipped).collect()} == {
        2: "domain_not_allowed", 3: "no_html", 4: "no_table", 5: "no_records", 7: "no_valid_records",
    }


def test_strict_place_lists_fail_before_writing(spark, scratch_dir):
    out = posixpath.join(scratch_dir, "out")
    with pytest.raises(place_lists.BadPage, match="snapshot 1 .*no_table"):
        place_lists.load_place_lists(_snapshots(spark, [(URL, 200, "<p></p>")]), out, strict=True)
    assert place_lists.sinks.current_version(posixpath.join(out, place_lists.ROWS)) is None
