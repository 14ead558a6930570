"""One output per run and format."""

from __future__ import annotations

import os

import pytest

import fixtures
from tablerank import schemas
from tablerank.plans import run_exports
from tablerank.plans.transform import enriched_columns, transform_records
from tablerank.presets import EXPORT_FORMATS
from tablerank.sources import sinks

COLUMNS = enriched_columns(["run_id", "page_url"])
SCHEMA = schemas.enriched_schema(COLUMNS)
RUNS = "run_id long, output_formats array<string>"


@pytest.fixture(scope="module")
def enriched(spark):
    from functools import reduce

    from pyspark.sql import functions as F

    raw = fixtures.scraped_rows(spark, fixtures.EDGE_ROWS)
    runs = [raw.withColumn("run_id", F.lit(i).cast("long")) for i in (1, 2, 3, 9)]
    return transform_records(reduce(lambda a, b: a.union(b), runs), as_of="2026-01-01T00:00:00").cache()


def rows_of(df):
    return sorted((tuple(r) for r in df.select(COLUMNS).collect()), key=repr)


def test_each_run_gets_the_formats_it_asked_for(spark, scratch_dir, enriched):
    runs = [
        (1, ["csv", "excel", "json", "parquet", "csv", None]),
        (2, ["excel", "json"]),
        (3, ["csv", "CSV"]),
        (4, ["csv", "excel"]),
        (5, []),
        (6, None),
    ]
    report = run_exports.write_requested(spark.createDataFrame(runs, RUNS), enriched, scratch_dir)
    n = enriched.filter("run_id = 1").count()
    assert sorted(map(tuple, report.collect())) == [
        (1, "csv", "written", n), (1, "excel", "written", n), (1, "json", "written", n), (1, "parquet", "written", n),
        (2, "excel", "written", n), (2, "json", "written", n),
        (3, "CSV", "unknown_format", 0), (3, "csv", "unknown_format", 0),
        (4, "csv", "no_rows", 0), (4, "excel", "no_rows", 0),
    ]
    for run, fmts in ((1, EXPORT_FORMATS), (2, ("excel", "json"))):
        for fmt in fmts:
            back = run_exports.read_exported(spark, scratch_dir, run, fmt, SCHEMA)
            assert rows_of(back) == rows_of(enriched.filter(f"run_id = {run}"))
    folders = {d for _, found, _ in os.walk(scratch_dir) for d in found if d.startswith(run_exports.RUN_FOLDER)}
    assert folders == {f"{run_exports.RUN_FOLDER}={i}" for i in (1, 2)}


def test_exporting_again_replaces_only_the_runs_exported(spark, scratch_dir, enriched):
    runs = spark.createDataFrame([(1, ["excel"]), (2, ["excel"]), (3, ["excel"])], RUNS)
    run_exports.write_requested(runs, enriched, scratch_dir)
    fewer = enriched.filter("run_id = 1 AND relative_rank = 1")
    run_exports.write_requested(runs.filter("run_id IN (1, 3)"), fewer, scratch_dir)
    counts = [run_exports.read_exported(spark, scratch_dir, i, "excel", SCHEMA).count() for i in (1, 2, 3)]
    assert counts == [fewer.count(), enriched.filter("run_id = 2").count(), 0]


def test_workbooks_of_a_run_are_cut_at_the_row_limit(spark, scratch_dir, enriched):
    target = os.path.join(scratch_dir, "books")
    sinks.write_workbooks(enriched.withColumn("run", enriched.run_id).coalesce(1), target, by="run", rows_per_workbook=2)
    for run in (1, 2):
        own = enriched.filter(f"run_id = {run}")
        assert len(sinks.workbook_files(os.path.join(target, f"run={run}"))) == -(-own.count() // 2)
        assert rows_of(sinks.read_workbooks(spark, os.path.join(target, f"run={run}"), SCHEMA)) == rows_of(own)


@pytest.mark.parametrize("fmt", EXPORT_FORMATS)
def test_many_values_get_one_file_each_and_leave_nothing_else(spark, scratch_dir, fmt):
    from pyspark.sql import functions as F

    texts = F.element_at(F.array(*map(F.lit, ["a,b", 'q"x', "two\nlines", "é_x0041_", "", None])), (F.col("id") % 6 + 1).cast("int"))
    rows = spark.range(3000).select("id", texts.alias("t"), (F.col("id") / 7).alias("d"), (F.col("id") % 500).alias("value"))
    target = os.path.join(scratch_dir, "out")
    sinks.write_by_value(rows.repartition(3, "value"), fmt, target, by="value")
    files = [os.path.join(d, f) for d, _, names in os.walk(target) for f in names]
    assert len(files) == 500 and {os.path.dirname(f) for f in files} == {f"{target}/value={i}" for i in range(500)}
    for value in (0, 5, 499):
        own = rows.filter(f"value = {value}").drop("value")
        back = sinks.read_format(spark, fmt, f"{target}/value={value}", own.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, own.collect()))
