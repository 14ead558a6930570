"""Steps that leave tables behind: rejected pages, merged current figures and the command-line run's outputs."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from conftest import data_dir
from fixtures import scraped_rows
from tablerank import schemas
from tablerank.jobs import history, pages
from tablerank.operators import history as current
from tablerank.sources import current_table, sinks
from tablerank.sources import pages as page_ops

ROW = "<tr>" + "<td>{0}</td>" * 6 + "</tr>"
TABLE = "<table class='wikitable'>" + ROW.format("h") + ROW.format("all") + "{0}</table>"


def _snapshots(spark, folder):
    """Made-up pages: one usable, one without a data table, one on another host, one without HTML."""
    url = "https://atlaswiki.example/a"
    rows = [
        (1, url, TABLE.format(ROW.format("7"))),
        (2, url, "<p>no table</p>"),
        (3, "http://atlaswiki.example/a", TABLE.format(ROW.format("7"))),
        (4, url, None),
    ]
    names = [f.name for f in schemas.PAGE_SNAPSHOTS.fields]
    full = [tuple({"snapshot_id": i, "url": u, "html": h}.get(n) for n in names) for i, u, h in rows]
    spark.createDataFrame(full, T.StructType(schemas.PAGE_SNAPSHOTS.fields)).write.parquet(
        os.path.join(folder, "page_snapshots.parquet")
    )


def test_pages_without_records_are_listed_with_the_reason(spark, scratch_dir):
    _snapshots(spark, scratch_dir)
    rejects = os.path.join(scratch_dir, "rejects")
    records = pages.extract_records(spark, scratch_dir, rejects=rejects)
    assert [(r.snapshot_id, r.rank, r.country) for r in records.collect()] == [(1, 1, "7")]
    listed = spark.read.parquet(sinks.current_version(rejects)).collect()
    assert {(r.snapshot_id, r.reason) for r in listed} == {(2, "no_table"), (3, "bad_url"), (4, "no_html")}


def test_planning_a_page_job_runs_nothing(spark):
    snapshots = spark.read.parquet(os.path.join(data_dir("sf0.001"), "page_snapshots.parquet"))
    joined = snapshots.join(snapshots.groupBy("url").count(), "url")
    spark.sparkContext.setJobGroup("planning", "plan only")
    page_ops.extract_records(joined)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("", "")


def test_merges_keep_the_latest_figure_and_apply_a_batch_once(spark, scratch_dir):
    def batch(*rows):
        values = [("u", country, 1, 1, population, None, day) for country, population, day in rows]
        schema = "page_url string, country_clean string, run_id long, rank long, population_numeric long, percentage_numeric double, day string"
        table = spark.createDataFrame(values, schema)
        return current.current_population(table.withColumn("extracted_at", table.day.cast("timestamp")))

    def state():
        return {r.country_clean: r.population_numeric for r in current_table.read(spark, scratch_dir).collect()}

    assert current_table.merge(batch(("A", 5, "2026-02-01"), ("B", 6, "2026-02-01")), scratch_dir, 0)
    assert not current_table.merge(batch(("A", 9, "2026-03-01")), scratch_dir, 0)
    assert state() == {"A": 5, "B": 6}
    assert current_table.merge(batch(("A", 4, "2026-01-01"), ("B", 7, "2026-02-02")), scratch_dir, 1)
    assert state() == {"A": 5, "B": 7}


def test_current_population_job_continues_a_table(spark, scratch_dir):
    first = history.current_population_upsert(spark, data_dir("sf0.001"), table=scratch_dir)
    again = history.current_population_upsert(spark, data_dir("sf0.001"), table=scratch_dir)
    assert first.count() == again.count() > 0
    assert len([n for n in os.listdir(os.path.join(scratch_dir, "current")) if n.startswith("batch=")]) == 1


def test_new_figures_are_merged_without_a_batch_number(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    for name, population in (("a", "5"), ("b", "6")):
        folder = os.path.join(scratch_dir, name)
        rows = scraped_rows(spark, [(1, name, population, "1%")])
        rows.write.parquet(os.path.join(folder, "scraped_rows.parquet"))
        merged = history.current_population_upsert(spark, folder, table=table)
    assert {(r.country_clean, r.population_numeric) for r in merged.collect()} == {("a", 5), ("b", 6)}
