"""Totals beyond 64 bits stay exact in every query that returns them."""

from __future__ import annotations

import os

import pytest

import fixtures
from conftest import data_dir
from tablerank.jobs import dashboard, reports

LARGE = 2**63 - 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("large"))
    rows = [(1, "Aland", str(LARGE), "60%"), (2, "Bland", str(LARGE), "30%"), (3, "Cland", "3", "1%")]
    fixtures.scraped_rows(spark, rows).write.parquet(os.path.join(target, "scraped_rows.parquet"))
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "country_continents.parquet")).write.parquet(
        os.path.join(target, "country_continents.parquet")
    )
    return target


def test_share_of_selection(spark, folder):
    found = dashboard.share_of_selection(spark, folder)
    assert dict(found.dtypes)["population"] == "decimal(38,0)"
    assert {r["country_clean"]: int(r["population"]) for r in found.collect()} == {"Aland": LARGE, "Bland": LARGE, "Cland": 3}


def test_hierarchy_rollup(spark, folder):
    found = dashboard.hierarchy_rollup(spark, folder)
    assert dict(found.dtypes)["population"] == "decimal(38,0)"
    assert [int(r["population"]) for r in found.filter("level = 'continent'").collect()] == [2 * LARGE + 3]


def test_format_metrics(spark, folder):
    (found,) = reports.format_metrics(spark, folder).collect()
    assert found["total_grouped"] == "18,446,744,073,709,551,617"
