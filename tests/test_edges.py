"""Edge records, URL rules and page parsing."""

from __future__ import annotations

import pytest

import fixtures
from tablerank import schemas
from tablerank.functions import urls
from tablerank.operators import aggregates, records
from tablerank.plans.transform import transform_records
from tablerank.sources import html_table, pages


def test_edge_records(spark):
    raw = fixtures.scraped_rows(spark, fixtures.EDGE_ROWS)
    rows = {r["rank"]: r for r in transform_records(raw, as_of="2026-01-01T00:00:00").collect()}
    expected = {
        1: ("Alpha", 500000001, "Mega Poblado", 500.0, 6.0, 1, None),
        2: ("Beta", 500000000, "Muy Grande", 500.0, 11.5, 2, 1),
        4: ("Epsilon", 100000000, "Grande", 100.0, None, 3, 400000000),
        6: ("Eta", 50000000, "Mediano", 50.0, 12.1, 4, 50000000),
        7: ("Theta", 50000000, "Mediano", 50.0, 12.7, 4, 0),
        9: ("Iota", 10000004, "Mediano", 10.0, 12.8, 5, 39999996),
        10: ("", 10000000, "Pequeño", 10.0, 12.9, 6, 4),
        11: ("Lambda", 1015000, "Pequeño", 1.01, None, 8, 8985000),
        12: ("Mu", 1125000, "Pequeño", 1.12, 12.91, 7, 110000),
    }
    assert set(rows) == set(expected)
    for rank, (name, number, category, millions, cumulative, dense, diff) in expected.items():
        r = rows[rank]
        assert (r["country_clean"], r["population_numeric"], r["population_category"]) == (name, number, category)
        assert r["population_millions"] == millions
        if cumulative is None:
            assert r["cumulative_percentage"] is None
        else:
            assert r["cumulative_percentage"] == pytest.approx(cumulative, rel=1e-12)
        assert (r["relative_rank"], r["population_diff"]) == (dense, diff)
    assert rows[11]["percentage_clean"] == ""
    assert rows[2]["percentage_clean"] == "5.5"


def test_edge_quality_counts(spark):
    raw = fixtures.scraped_rows(spark, fixtures.EDGE_ROWS)
    counts = aggregates.quality_counts(records.distinct_rows(raw)).collect()[0]
    assert (counts["total_records"], counts["valid_records"], counts["invalid_records"]) == (12, 9, 3)
    assert counts["null_population"] == 2


def test_repeated_rows_count_once(spark):
    raw = fixtures.scraped_rows(spark, fixtures.EDGE_ROWS)
    twice = raw.unionByName(raw)
    assert transform_records(twice, as_of="2026-01-01T00:00:00").count() == 9


def test_parsing_rules(spark):
    # Made-up cell texts covering the parsing rules.
    cells = [
        ("1,000,000[4]", "10000004", 10000004),
        ("-5", "5", 5),
        ("1.5 million", "15", 15),
        ("N/A", "", None),
        (None, "", None),
        ("٣٤٥", "٣٤٥", None),
        ("99999999999999999999", "99999999999999999999", None),
        ("0012", "0012", 12),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cells], "population string")
    from tablerank.functions import numeric, text

    got = df.select(
        text.clean_digits("population").alias("c"), numeric.parse_population(text.clean_digits("population")).alias("n")
    ).collect()
    assert [(r["c"], r["n"]) for r in got] == [(c, n) for _, c, n in cells]

    shares = [(" 5.5 % ", 5.5), ("<0.1%", None), ("1,2%", None), ("n/a", None), ("", None), ("inf", None),
              ("nan", None), ("1e-3", 0.001), (".5", 0.5), (" 7%　", 7.0)]
    df = spark.createDataFrame([(s,) for s, _ in shares], "percentage string")
    got = df.select(numeric.parse_decimal(text.clean_percent("percentage")).alias("v")).collect()
    assert [r["v"] for r in got] == [v for _, v in shares]

    names = [("Alpha[a]", "Alpha"), ("Beta (Gamma)", "Beta"), ("(Kappa)", ""), (" Île de Valos ", "Île de Valos"),
             ("\tTab ", "Tab"), (None, None)]
    df = spark.createDataFrame([(n,) for n, _ in names], "country string")
    assert [r[0] for r in df.select(text.clean_name("country")).collect()] == [v for _, v in names]


def test_bin_edges_are_right_closed(spark):
    from tablerank.functions import numeric

    values = [1, 10_000_000, 10_000_001, 50_000_000, 100_000_000, 500_000_000, 500_000_001, 0, -3]
    df = spark.createDataFrame([(v,) for v in values], "p long")
    got = [r[0] for r in df.select(numeric.size_class("p")).collect()]
    assert got == ["Pequeño", "Pequeño", "Mediano", "Mediano", "Grande", "Muy Grande", "Mega Poblado", None, None]


def test_half_even_rounding_of_millions(spark):
    from tablerank.functions import numeric

    df = spark.createDataFrame([(1_015_000,), (1_125_000,), (1_417_492_000,), (2_675_000,)], "p long")
    got = [r[0] for r in df.select(numeric.millions("p")).collect()]
    # Same as an array library: 2.675 is 267.5 after scaling, a tie that goes to even.
    assert got == [1.01, 1.12, 1417.49, 2.68]


URLS = [
    ("https://en.atlaswiki.example/wiki/X", True, True),
    ("http://en.atlaswiki.example/", False, False),
    ("HTTPS://en.atlaswiki.example/", False, False),
    ("https://EN.ATLASWIKI.EXAMPLE/", False, True),
    ("https://atlaswiki.example.evil.example/", True, False),
    ("https://notatlaswiki.example/", True, False),
    ("https://atlaswiki.example@evil.example/", True, False),
    ("https://evil.example/atlaswiki.example", False, False),
    ("https://atlaswiki.example:8443/x", True, True),
]


def test_url_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URLS], "url string")
    got = df.select(
        urls.substring_domain_reason("url", ["atlaswiki.example"]).isNull().alias("lenient"),
        urls.host_domain_reason("url", ["atlaswiki.example"]).isNull().alias("strict"),
    ).collect()
    assert [(r["lenient"], r["strict"]) for r in got] == [(a, b) for _, a, b in URLS]


def test_read_table_follows_html_rules():
    found, headers, rows = html_table.read_table(fixtures.PAGE_HTML)
    assert found
    assert headers == ["Location", "Population", "%", "Date", "Source", "Notes"]
    assert rows[2][:2] == ["A & B[a]", "5,000"]
    assert rows[3] == ["short row"]
    assert rows[4][:2] == ["C", "4,000"]
    assert len(rows) == 5


def test_read_table_edge_pages():
    assert html_table.read_table(None) == (False, [], [])
    assert html_table.read_table("<p>no table</p>")[0] is False
    assert html_table.read_table('<table class="wikitable2"><tr><td>x</td></tr></table>')[0] is False
    nested = '<table class="wikitable"><tr><td>a<table><tr><td>b</td></tr></table></td><td>c</td></tr></table>'
    found, _, rows = html_table.read_table(nested)
    assert found and rows == [["ab", "b", "c"], ["b"]]
    hidden = '<table class="wikitable"><tr><td>x<!-- c --><script>s</script><b hidden>h</b> y<br>z</td></tr></table>'
    assert html_table.read_table(hidden)[2] == [["x y\nz"]]
    row_header = '<table class="wikitable"><tr><th>A<td>1<td>2</tr></table>'
    assert html_table.read_table(row_header)[2] == [["1", "2"]]


def test_extract_records_from_page(spark):
    page = spark.createDataFrame(
        [
            (1, "https://en.atlaswiki.example/wiki/P", None, None, 200, "text/html", fixtures.PAGE_HTML),
            (2, "http://en.atlaswiki.example/wiki/P", None, None, 200, "text/html", fixtures.PAGE_HTML),
            (3, "https://en.atlaswiki.example/wiki/Q", None, None, 200, None, None),
        ],
        schemas.PAGE_SNAPSHOTS,
    )
    got = pages.extract_records(page).orderBy("rank").collect()
    assert [(r["snapshot_id"], r["rank"], r["country"], r["population"]) for r in got] == [
        (1, 1, "A & B[a]", "5,000"),
        (1, 3, "C", "4,000"),
    ]
    limited = pages.extract_records(page, max_records=2).collect()
    assert [(r["rank"], r["country"]) for r in limited] == [(1, "A & B[a]")]


def test_page_round_trip(spark):
    """Rows rendered into a page parse back to the same records."""
    import html

    raw = fixtures.EDGE_ROWS
    body = "".join(
        "<tr>" + "".join(f"<td>{html.escape(c or '')}</td>" for c in (country, population, percentage, "d", "s", "")) + "</tr>"
        for _, country, population, percentage in raw
    )
    page_html = f'<table class="wikitable"><tr><th>h</th></tr><tr><td>World</td></tr>{body}</table>'
    page = spark.createDataFrame(
        [(7, "https://atlaswiki.example/x", None, None, 200, "text/html", page_html)], schemas.PAGE_SNAPSHOTS
    )
    got = pages.extract_records(page, max_records=None).orderBy("rank").collect()
    assert [(r["country"], r["population"], r["percentage"]) for r in got] == [
        ((c or "").strip(), (p or ""), (s or "").strip()) for _, c, p, s in raw
    ]
    assert [r["rank"] for r in got] == list(range(1, len(raw) + 1))
