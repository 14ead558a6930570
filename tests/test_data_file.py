"""One data file opened by path: formats, odd text and clear failures."""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest

from tablerank import schemas
from tablerank.jobs import exports
from tablerank.jobs.exports import dashboard_table
from tablerank.operators.views import MissingColumns
from tablerank.sources import sinks
from tablerank.sources.data_file import UnsupportedFile

ROWS = [
    (1, 1, 'A "b", c\nd', 2**60 + 1, 1.5),
    (1, 2, "Peru", 20, None),
    (1, 2, "Peru", 20, None),
    (2, 1, "peru", 20, 0.5),
]
SCHEMA = "run_id long, rank long, country_clean string, population_numeric long, percentage_numeric double"


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame([("Peru", "South America")], "country string, continent string")


def _one_file(spark, write, df, folder, suffix):
    write(df.coalesce(1), folder)
    files = spark.read.format("binaryFile").load(folder).select("path").collect()
    return next(f.path for f in files if f.path.endswith(suffix))


@pytest.mark.parametrize(
    ("write", "suffix"), [(sinks.write_csv, ".csv"), (sinks.write_workbooks, ".xlsx"), (sinks.write_parquet, ".parquet")]
)
def test_every_format_gives_the_same_table(spark, scratch_dir, lookup, write, suffix):
    path = _one_file(spark, write, spark.createDataFrame(ROWS, SCHEMA), posixpath.join(scratch_dir, "f"), suffix)
    found = dashboard_table(path, lookup).select(*SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").split(", "), "continent", "view_position")
    expected = [(*r, "South America" if r[2] == "Peru" else "Other", p) for r, p in zip(ROWS, (1, 2, 2, 1), strict=True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_own_continent_is_kept_and_run_may_be_missing(spark, scratch_dir, lookup):
    df = spark.createDataFrame([("Peru", 20, 1.0, "Andes"), ("Chile", 30, 1.0, None)],
                               "country_clean string, population_numeric long, percentage_numeric double, continent string")
    path = _one_file(spark, sinks.write_csv, df, posixpath.join(scratch_dir, "f"), ".csv")
    found = {r.country_clean: (r.run_id, r.continent, r.view_position) for r in dashboard_table(path, lookup).collect()}
    assert found == {"Peru": (None, "Andes", 2), "Chile": (None, None, 1)}


@pytest.mark.parametrize("suffix", [".csv", ".xlsx", ".parquet"])
def test_absent_file_is_named(scratch_dir, lookup, suffix):
    path = posixpath.join(scratch_dir, "absent" + suffix)
    with pytest.raises(FileNotFoundError, match="absent" + suffix):
        dashboard_table(path, lookup)


def test_unknown_suffix_and_missing_columns_fail(spark, scratch_dir, lookup):
    with pytest.raises(UnsupportedFile):
        dashboard_table(posixpath.join(scratch_dir, "rows.CSV"), lookup)
    df = spark.createDataFrame([("Peru",)], "country_clean string")
    path = _one_file(spark, sinks.write_csv, df, posixpath.join(scratch_dir, "f"), ".csv")
    with pytest.raises(MissingColumns, match="population_numeric"):
        dashboard_table(path, lookup)


@pytest.mark.parametrize(
    ("job", "expected"),
    [(exports.records_scan, {"/in/two.json"}), (exports.dashboard_from_files, {"/in/good.json", "/in/two.json", "/in/notes.txt"})],
)
def test_rejected_files_are_listed_with_a_reason(spark, scratch_dir, lookup, job, expected):
    record = b'[{"country_clean": "Peru", "population_numeric": 20, "percentage_numeric": 1.0}]'
    table = b"country_clean,population_numeric,percentage_numeric\nPeru,20,1.0\n"
    contents = {"good.json": record, "two.json": record * 2, "good.csv": table, "notes.txt": b"made up"}
    day = dt.datetime(2026, 1, 1)
    files = [(f"/in/{name}", day, len(content), bytearray(content)) for name, content in contents.items()]
    tables = posixpath.join(scratch_dir, "tables")
    spark.createDataFrame(files, schemas.EXPORT_FILES).write.parquet(f"{tables}/export_files.parquet")
    lookup.write.parquet(f"{tables}/country_continents.parquet")

    rejects = posixpath.join(scratch_dir, "rejects")
    assert job(spark, tables, rejects=rejects).count() == 1
    listed = spark.read.parquet(sinks.current_version(rejects)).collect()
    assert {r.path for r in listed} == expected and all(r.reason for r in listed)


def test_workbook_text_that_looks_escaped_is_unchanged(spark, scratch_dir):
    texts = ["_x0041_x0042_", "_x005F_", "_x", "a_x000D_\x01", "__x0041__"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    sinks.write_workbooks(df, posixpath.join(scratch_dir, "books"))
    found = sinks.read_workbooks(spark, posixpath.join(scratch_dir, "books"), df.schema)
    assert sorted(r.t for r in found.collect()) == sorted(texts)
