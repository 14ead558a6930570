"""Approximate queries stay within their stated error of the exact figures."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from conftest import data_dir
from tablerank.jobs import history, records


def valid_rows(spark):
    """Population and country of every valid row, by page, computed without sketches."""
    found = defaultdict(list)
    rows = records.enriched_rows(spark, data_dir("sf0.001"), as_of="2026-03-14T19:03:58")
    for r in rows.select("page_url", "population_numeric", "country_clean").collect():
        found[r.page_url].append((r.population_numeric, r.country_clean))
    return found


def test_quartiles_lie_at_their_rank(spark):
    exact = {url: sorted(p for p, _ in rows) for url, rows in valid_rows(spark).items()}
    got = history.approx_population_quartiles(spark, data_dir("sf0.001")).collect()
    assert {r.page_url for r in got} == set(exact)
    for r in got:
        values = exact[r.page_url]
        slack = 2 + 0.02 * len(values) + abs(r.row_count - len(values))
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert bisect_left(values, value) - slack <= share * len(values) <= bisect_right(values, value) + slack


def test_distinct_countries_are_close(spark):
    exact = {url: len({c for _, c in rows if c is not None}) for url, rows in valid_rows(spark).items()}
    got = {r.page_url: r.distinct_countries for r in history.approx_distinct_countries(spark, data_dir("sf0.001")).collect()}
    assert set(got) == {url for url, n in exact.items() if n}
    assert all(abs(n - exact[url]) <= 1 + 0.05 * exact[url] for url, n in got.items())
