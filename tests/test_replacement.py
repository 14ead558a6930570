"""Readers lose no rows, and writing a key again leaves none of its old rows."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tablerank.sources import exports, run_table

FILES = "path string, length long, content binary"


def landed(spark, files: dict[str, str]):
    rows = [(name, len(text.encode()), bytearray(text.encode())) for name, text in files.items()]
    return spark.createDataFrame(rows, FILES)


def test_long_csv_fields_keep_their_file(spark):
    name = "x" * 140_000
    files = landed(spark, {"a.csv": f"country_clean,population_numeric\r\n{name},5\r\nNorland,7.0\r\n"})
    rows = exports.csv_scan(files).orderBy("line").collect()
    assert [(r.country_clean, r.population_numeric) for r in rows] == [(name, 5), ("Norland", 7)]


def test_json_files_with_more_than_one_value_are_rejected_whole(spark):
    one = '[{"country_clean": "Norland", "rank": 1}]'
    files = {
        "good.json": f" {one}\n",
        "two.json": one + one,
        "comma.json": f"{one},{one}",
        "text.json": f"{one} trailing",
        "key.json": f'{one}, "r": {one}',
        "close.json": f"{one}],[{one}",
        "brace.json": f"{one}}}",
    }
    rows, rejected = exports.records_scan(landed(spark, files))
    assert [(r.path, r.country_clean) for r in rows.collect()] == [("good.json", "Norland")]
    assert {r.path for r in rejected.collect()} == set(files) - {"good.json"}


def test_json_integers_are_exact(spark):
    text = '[{"rank": 1.00000000001}, {"rank": 2.0}, {"rank": 3e0}, {"rank": 4}]'
    rows, _ = exports.records_scan(landed(spark, {"a.json": text}))
    assert [r["rank"] for r in rows.orderBy("line").collect()] == [None, 2, 3, 4]


def test_a_run_worked_on_again_without_rows_disappears(spark, scratch_dir):
    root = os.path.join(scratch_dir, "runs")
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("name", T.StringType())])
    run_table.write_runs(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], schema), root)
    again = spark.createDataFrame([(2, "e")], schema)
    run_table.write_runs(again, root, processed=spark.createDataFrame([(1,), (2,)], "run_id long"))
    assert sorted(map(tuple, run_table.read_runs(spark, root, schema).collect())) == [(2, "e"), (3, "d")]


def test_totals_beyond_64_bits_are_exact(spark):
    from decimal import Decimal

    from tablerank.operators.aggregates import total_population

    rows = spark.createDataFrame([(2**63 - 1,), (2**63 - 1,), (3,)], "population_numeric long")
    assert rows.agg(total_population()).first()[0] == Decimal(2**64 + 1)
