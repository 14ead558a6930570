"""Small hand-made inputs: a 50-row population table, edge records and a page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablerank import schemas

# A 50-row population list in page order: country;population;share of world.
GOLDEN_ROWS = """\
India;1,417,492,000;17.2%
China;1,404,890,000;17.1%
United States;341,784,857;4.2%
Indonesia;288,315,089;3.5%
Pakistan;241,499,431;2.9%
Nigeria;223,800,000;2.7%
Brazil;213,421,037;2.6%
Bangladesh;169,828,911;2.1%
Russia;146,028,325;1.8%
Mexico;131,001,723;1.6%
Japan;122,860,000;1.5%
Philippines;114,123,600;1.4%
DR Congo;112,832,000;1.4%
Ethiopia;111,652,998;1.4%
Egypt;107,868,296;1.3%
Vietnam;102,300,000;1.2%
Iran;86,563,000;1.1%
Turkey;86,092,168;1.0%
Germany;83,497,147;1.0%
United Kingdom;69,487,000;0.8%
France;69,081,996;0.8%
Tanzania;68,153,004;0.8%
Thailand;65,826,149;0.8%
South Africa;63,100,945;0.8%
Italy;58,956,726;0.7%
Kenya;53,330,978;0.6%
Colombia;53,057,212;0.6%
Sudan;51,662,000;0.6%
Myanmar;51,375,327;0.6%
South Korea;51,111,158;0.6%
Spain;49,570,725;0.6%
Algeria;47,400,000;0.6%
Argentina;46,387,098;0.6%
Iraq;46,118,793;0.6%
Uganda;45,905,417;0.6%
Afghanistan;43,844,000;0.5%
Canada;41,575,585;0.5%
Uzbekistan;38,236,704;0.5%
Poland;37,332,000;0.5%
Morocco;36,828,330;0.4%
Angola;36,604,681;0.4%
Saudi Arabia;35,300,280;0.4%
Peru;34,350,244;0.4%
Malaysia;34,281,100;0.4%
Mozambique;34,090,466;0.4%
Ghana;33,742,380;0.4%
Yemen;32,684,503;0.4%
Madagascar;31,727,042;0.4%
Ivory Coast;31,719,275;0.4%
Nepal;29,911,840;0.4%
"""

# Country -> continent lookup of the dashboard's default preset (52 entries).
CONTINENTS = {
    "Africa": [
        "Algeria", "Angola", "DR Congo", "Egypt", "Ethiopia", "Ghana", "Kenya", "Madagascar", "Morocco",
        "Mozambique", "Nigeria", "South Africa", "Sudan", "Tanzania", "Uganda",
    ],
    "Americas": ["Argentina", "Brazil", "Canada", "Colombia", "Mexico", "Peru", "United States", "Venezuela"],
    "Asia": [
        "Afghanistan", "Bangladesh", "China", "India", "Indonesia", "Iran", "Iraq", "Japan", "Malaysia", "Myanmar",
        "Nepal", "Pakistan", "Philippines", "Saudi Arabia", "South Korea", "Thailand", "Turkey", "Uzbekistan",
        "Vietnam", "Yemen",
    ],
    "Europe": ["France", "Germany", "Italy", "Poland", "Russia", "Spain", "Ukraine", "United Kingdom"],
    "Oceania": ["Australia"],
}

# Edge records of one page, rank 8 missing (a short row dropped at extraction):
# (rank, country, population, percentage).  Invented for the tests.
EDGE_ROWS = [
    (1, "Alpha[a]", "500,000,001", "6.0%"),
    (2, "Beta (Gamma)", "500,000,000", " 5.5 % "),
    (3, "Delta", "N/A", "9.9%"),
    (4, "Epsilon", "100,000,000", "<0.1%"),
    (5, "Zeta", "0", "0%"),
    (6, "Eta", "50,000,000", "0.6%"),
    (7, "Theta", "50,000,000[b]", "0.6%"),
    (9, "Iota", "1,000,000[4]", "0.1%"),
    (10, "(Kappa)", "10,000,000", "0.1%"),
    (11, "Lambda", "1,015,000", ""),
    (12, "Mu", "-1,125,000", "0.01%"),
    (13, "Nu", None, "1%"),
]

# A made-up stored page: a decoy table, the data table (header row, world row,
# two records and a short row) and a second data table that is ignored.
PAGE_HTML = """<html><body>
<table class="navbox"><tr><td>decoy</td></tr></table>
<table class="sortable wikitable">
<tr><th>Location<th>Population<th>%<th>Date<th>Source<th>Notes
<tr><td>World<td>9,000<td>100%<td>1 Jan 2026<td>Sum<td>
<tr><td>&nbsp;<a href="#">A &amp; B</a><sup>[a]</sup><td>5,000<td>55.6%<td>1 Jan 2026<td>Census[1]<td>
<tr><td colspan="6">short row
<tr><td>C<td><span style="display:none">7</span>4,000<td>44.4%<td>2 Jan 2026<td>Estimate<td>
</table>
<table class="wikitable"><tr><td>second table, ignored</td></tr></table>
</body></html>"""

T0 = dt.datetime(2026, 3, 14, 19, 0, 0)


def scraped_rows(spark: SparkSession, rows, run_id: int = 1, page_url: str = "https://en.atlaswiki.example/wiki/P") -> DataFrame:
    """Raw scraped rows from ``(rank, country, population, percentage)`` tuples."""
    data = [
        (run_id, page_url, rank, country, population, percentage, "1 Jul 2025", "Official projection[4]", T0, T0)
        for rank, country, population, percentage in rows
    ]
    return spark.createDataFrame(data, schemas.SCRAPED_ROWS)


def golden_rows(spark: SparkSession, run_id: int = 1) -> DataFrame:
    rows = []
    for i, line in enumerate(GOLDEN_ROWS.strip().splitlines(), start=1):
        country, population, percentage = line.split(";")
        rows.append((i, country, population, percentage))
    return scraped_rows(spark, rows, run_id)


def continents(spark: SparkSession) -> DataFrame:
    pairs = [(country, continent) for continent, names in CONTINENTS.items() for country in names]
    return spark.createDataFrame(pairs, schemas.COUNTRY_CONTINENTS)
