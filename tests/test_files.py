"""Landed CSV exports read by the library agree with DuckDB's own CSV reader."""

from __future__ import annotations

import base64
import io
import os
import random
import tempfile
import tracemalloc
import zipfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import differences
from conftest import data_root
from tablerank.jobs import exports
from tablerank.operators.files import text_rows
from tablerank.sources import workbook

# DuckDB's reading of the same bytes, typed by the export rules: integers as
# integer literals (population may end in '.0'), shares and millions as plain
# decimal literals, empty fields as null.
_INT = r"'^[+-]?[0-9]+$'"
_INT_POINT_ZERO = r"'^[+-]?[0-9]+(\.0+)?$'"
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _typed(column: str, kind: str) -> str:
    text = f"nullif({column}, '')"
    if kind == "int":
        return f"CASE WHEN regexp_matches({text}, {_INT}) THEN TRY_CAST({text} AS BIGINT) END"
    if kind == "int_point_zero":
        return (
            f"CASE WHEN regexp_matches({text}, {_INT_POINT_ZERO}) "
            f"THEN TRY_CAST(regexp_replace({text}, '\\.0+$', '') AS BIGINT) END"
        )
    if kind == "double":
        return f"CASE WHEN regexp_matches({text}, {_DECIMAL}) AND NOT isinf(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    return text


COLUMNS = [
    ("rank", "int"),
    ("country_clean", "text"),
    ("population_numeric", "int_point_zero"),
    ("percentage_numeric", "double"),
    ("population_millions", "double"),
    ("population_category", "text"),
    ("continent", "text"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_csv_scan_agrees_with_duckdb(spark, scratch_dir, scale):
    folder = os.path.join(data_root(), scale)
    files = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    con = duckdb.connect()
    parts = []
    for i, f in enumerate(files):
        if not f["path"].endswith(".csv") or not f["content"]:
            continue
        local = os.path.join(scratch_dir, f"{i}.csv")
        with open(local, "wb") as out:
            out.write(f["content"])
        header = [
            c[0]
            for c in con.execute(
                f"SELECT * FROM read_csv('{local}', header=true, all_varchar=true, null_padding=true, "
                f"strict_mode=false, quote='\"', escape='\"', delim=',') LIMIT 0"
            ).description
        ]
        fields = ", ".join(
            f"{_typed(name, kind) if name in header else 'NULL'} AS {name}" for name, kind in COLUMNS
        )
        path = f["path"].replace("'", "''")
        parts.append(
            f"SELECT '{path}' AS path, CAST(row_number() OVER () AS BIGINT) AS line, {fields} "
            f"FROM read_csv('{local}', header=true, all_varchar=true, null_padding=true, strict_mode=false, "
            f"quote='\"', escape='\"', delim=',')"
        )
    assert parts
    sql = " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    problems = differences(exports.csv_scan(spark, folder), con, sql)
    assert not problems, "\n".join(problems)


def test_export_ingest_skips_loaded_files_and_replaces_changed_ones(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tablerank.operators import files as file_ops
    from tablerank.sources import tables

    landed = tables.export_files(spark, os.path.join(data_root(), "sf0.01"))
    table = os.path.join(scratch_dir, "ingest")
    first = file_ops.ingest_export_files(spark, landed, table)
    assert first["new_files"] == landed.count()
    before = file_ops.ingested_records(spark, table).groupBy("path").count().collect()
    assert file_ops.ingest_export_files(spark, landed, table)["new_files"] == 0

    # One CSV file lands again with a new time and only its header and first record.
    path = sorted(r["path"] for r in landed.filter(F.col("path").endswith(".csv")).collect() if r)[0]
    content = [r["content"] for r in landed.filter(F.col("path") == path).collect()][0]
    lines = bytes(content).split(b"\n")
    shorter = b"\n".join(lines[:2]) + b"\n"
    changed = landed.filter(F.col("path") == path).select(
        "path",
        (F.col("modification_time") + F.expr("INTERVAL 1 DAY")).alias("modification_time"),
        F.lit(len(shorter)).cast("long").alias("length"),
        F.lit(shorter).alias("content"),
    )
    assert file_ops.ingest_export_files(spark, changed, table)["new_files"] == 1
    after = {r["path"]: r["count"] for r in file_ops.ingested_records(spark, table).groupBy("path").count().collect()}
    assert after[path] == 1
    assert {p: n for p, n in after.items() if p != path} == {r["path"]: r["count"] for r in before if r["path"] != path}


def _json_integral(column: str) -> str:
    exact = f"TRY_CAST({column} AS DECIMAL(38,10))"
    return (
        f"CASE WHEN regexp_matches({column}, {_DECIMAL}) AND {exact} = floor({exact}) "
        f"AND {exact} BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST({exact} AS BIGINT) END"
    )


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_records_scan_agrees_with_duckdb(spark, scratch_dir, scale):
    folder = os.path.join(data_root(), scale)
    files = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    con = duckdb.connect()
    as_text = ", ".join(f"'{name}': 'VARCHAR'" for name, _ in COLUMNS)
    parts = []
    for i, f in enumerate(files):
        if not f["path"].endswith(".json") or not f["content"]:
            continue
        local = os.path.join(scratch_dir, f"{i}.json")
        with open(local, "wb") as out:
            out.write(f["content"])
        source = f"read_json('{local}', format='array', columns={{{as_text}}})"
        try:
            con.execute(f"SELECT count(*) FROM {source}").fetchall()
        except duckdb.Error:
            continue
        typed = {
            "rank": _json_integral("rank"),
            "population_numeric": _json_integral("population_numeric"),
            "percentage_numeric": _typed("percentage_numeric", "double"),
            "population_millions": _typed("population_millions", "double"),
        }
        fields = ", ".join(f"{typed.get(name, name)} AS {name}" for name, _ in COLUMNS)
        path = f["path"].replace("'", "''")
        parts.append(f"SELECT '{path}' AS path, CAST(row_number() OVER () AS BIGINT) AS line, {fields} FROM {source}")
    assert parts
    sql = " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    problems = differences(exports.records_scan(spark, folder), con, sql)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_input_contract_agrees_with_duckdb_headers(spark, scratch_dir, scale):
    folder = os.path.join(data_root(), scale)
    files = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    con = duckdb.connect()
    required = ["country_clean", "population_numeric", "percentage_numeric"]
    expected = {}
    for i, f in enumerate(files):
        if not f["path"].endswith(".csv"):
            continue
        if not f["content"]:
            expected[f["path"]] = (required, False)
            continue
        local = os.path.join(scratch_dir, f"{i}.csv")
        with open(local, "wb") as out:
            out.write(f["content"])
        source = (
            f"read_csv('{local}', header=true, all_varchar=true, null_padding=true, strict_mode=false, "
            f"quote='\"', escape='\"', delim=',')"
        )
        header = [c[0] for c in con.execute(f"SELECT * FROM {source} LIMIT 0").description]
        rows = con.execute(f"SELECT count(*) FROM {source}").fetchone()[0]
        missing = [c for c in required if c not in header]
        expected[f["path"]] = (missing, not missing and rows > 0)
    got = {r["path"]: (list(r["missing_columns"]), r["passes"]) for r in exports.input_contract(spark, folder).collect()}
    assert got == expected


def test_dashboard_from_files_agrees_with_duckdb(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.01")
    files = pq.read_table(os.path.join(folder, "export_files.parquet")).to_pylist()
    con = duckdb.connect()
    lookup = os.path.join(folder, "country_continents.parquet")
    con.execute(f"CREATE VIEW lookup AS SELECT country, min(continent) AS continent FROM read_parquet('{lookup}') GROUP BY 1")
    parts = []
    for i, f in enumerate(files):
        if not f["path"].endswith(".csv") or not f["content"]:
            continue
        local = os.path.join(scratch_dir, f"{i}.csv")
        with open(local, "wb") as out:
            out.write(f["content"])
        source = (
            f"read_csv('{local}', header=true, all_varchar=true, null_padding=true, strict_mode=false, "
            f"quote='\"', escape='\"', delim=',')"
        )
        header = [c[0] for c in con.execute(f"SELECT * FROM {source} LIMIT 0").description]
        if not {"country_clean", "population_numeric", "percentage_numeric"} <= set(header):
            continue
        millions = (
            _typed("population_millions", "double")
            if "population_millions" in header
            else "round_even(CAST(p AS DOUBLE) / 1e6 * 100, 0) / 100"
        )
        continent = "nullif(r.continent, '')" if "continent" in header else "coalesce(l.continent, 'Other')"
        path = f["path"].replace("'", "''")
        parts.append(
            f"""SELECT '{path}' AS path, line, country_clean, {continent} AS continent, p AS population_numeric,
                   {millions} AS population_millions
            FROM (SELECT *, {_typed("population_numeric", "int_point_zero")} AS p,
                         row_number() OVER () AS line
                  FROM (SELECT * REPLACE (nullif(country_clean, '') AS country_clean) FROM {source})) r
            LEFT JOIN lookup l ON l.country = r.country_clean"""
        )
    assert parts
    rows = " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    sql = f"""WITH rows AS ({rows}),
    top AS (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY population_numeric DESC NULLS LAST, line) AS position
      FROM rows
    )
    SELECT path, CAST(position AS BIGINT) AS position, country_clean, continent, population_numeric, population_millions,
           CAST(population_numeric AS DOUBLE) / sum(CAST(population_numeric AS DOUBLE)) OVER (PARTITION BY path) AS share_of_selection,
           sum(CAST(population_numeric AS DOUBLE)) OVER (PARTITION BY path ORDER BY position
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e9 AS cumulative_pop
    FROM top WHERE position <= 20"""
    problems = differences(exports.dashboard_from_files(spark, folder), con, sql)
    assert not problems, "\n".join(problems)


def test_damaged_workbooks_and_parquet_files_are_rejected(spark):
    good = workbook.encode(["country_clean", "population_numeric", "percentage_numeric"], [["A", 5, 1.5]])
    # Made-up files: a whole workbook, one cut off, and bytes of neither format.
    files = [("/in/good.xlsx", good), ("/in/cut.xlsx", good[:200]), ("/in/text.xlsx", b"plain"), ("/in/text.parquet", b"plain")]
    table = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files], "path string, length long, content binary")
    rows, rejected = text_rows(table)
    assert [(r.path, r.fields) for r in rows.collect()] == [("/in/good.xlsx", ["A", "5", "1.5"])]
    assert {(r.path, r.reason) for r in rejected.collect()} == {(p, "unparsable") for p, _ in files[1:]}


def test_sheet_rows_keep_rich_text_shared_strings_and_gaps():
    ns = workbook._MAIN_NS
    sheet = (
        f'<x:worksheet xmlns:x="{ns}"><x:sheetData><x:row r="2"><x:c r="B2" t="s"><x:v>1</x:v></x:c>'
        '<x:c r="AB2" t="inlineStr"><x:is><x:r><x:t>a &amp; </x:t></x:r><x:r><x:t>b</x:t></x:r></x:is></x:c></x:row>'
        '<x:row><x:c><x:f>1+1</x:f><x:v>2</x:v></x:c><x:c t="b"><x:v>0</x:v></x:c><x:c t="e"><x:v>#N/A</x:v></x:c></x:row>'
        "</x:sheetData></x:worksheet>"
    )
    book = io.BytesIO(workbook.encode([], []))
    with zipfile.ZipFile(book) as old, zipfile.ZipFile(changed := io.BytesIO(), "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
        new.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>one</t></si><si><t>two</t></si></sst>')
    assert list(workbook.sheet_rows(changed.getvalue())) == [
        (2, [None, "two", *[None] * 25, "a & b"]),
        (2, ["2", "false", None]),
    ]


def test_sheet_rows_are_whole_where_the_reader_cuts_the_sheet():
    rows = [[f"text {i} & é", i, None, i / 7] for i in range(20_000)]
    found = list(workbook.sheet_rows(workbook.encode(["a", "b", "c", "d"], rows)))
    assert [r for r, _ in found] == list(range(1, 20_002))
    assert [v for _, v in found[1:]] == [[a, str(b), None, repr(d)] for a, b, _, d in rows]


def test_a_workbook_takes_no_more_memory_as_it_grows():
    texts = [base64.b85encode(random.Random(i).randbytes(8000)).decode() for i in range(500)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    with tempfile.TemporaryFile() as out:
        tracemalloc.start()
        try:
            book = workbook.SheetWriter(["text"])
            for _ in range(10):
                book.write(batch)
            book.save(out)
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert out.tell() > 4e7 > 2 * peak
        out.seek(0)
        rows = list(workbook.sheet_rows(out.read()))
    assert rows == [(1, ["text"]), *((i + 2, [texts[i % 500]]) for i in range(5000))]
