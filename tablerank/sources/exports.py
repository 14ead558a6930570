"""Landed export files -> typed view records, with a reason for every rejected file.

Export files arrive as ``(path, modification_time, length, content)`` rows (the
shape of Spark's ``binaryFile`` source).  CSV bytes are split by a small
per-file helper; JSON arrays are parsed by Spark's JSON reader; header names,
suffix rules and number parsing are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank import schemas
from tablerank.functions.numeric import DECIMAL_LITERAL
from tablerank.presets import VIEW_REQUIRED_COLUMNS
from tablerank.sources import delimited
from tablerank.sources.worker import ship_by_value

ship_by_value(delimited)

CSV_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("line", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

READERS = {".csv": "csv", ".xlsx": "excel", ".xls": "excel", ".parquet": "parquet"}

EMPTY = "empty"
UNSUPPORTED_SUFFIX = "unsupported_suffix"
MISSING_COLUMNS = "missing_columns"
UNPARSABLE = "unparsable"


def file_suffix(path: Column | str = "path") -> Column:
    """Text from the last ``.`` of the file name (after the last ``/``); ``''`` without one."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def reader_for(suffix: Column) -> Column:
    """Reader chosen by case-sensitive suffix, null when unsupported."""
    expr = None
    for ext, reader in READERS.items():
        expr = F.when(suffix == ext, F.lit(reader)) if expr is None else expr.when(suffix == ext, F.lit(reader))
    return expr


def scan_by_extension(files: DataFrame) -> DataFrame:
    """Each file's suffix, the reader it gets, or ``unsupported_suffix``."""
    suffix = file_suffix("path")
    reader = reader_for(suffix)
    return files.select(
        "path",
        suffix.alias("suffix"),
        reader.alias("reader"),
        F.when(reader.isNull(), F.lit(UNSUPPORTED_SUFFIX)).alias("error"),
    )


# -- typing -------------------------------------------------------------------

def _long_text(text: Column, allow_point_zero: bool) -> Column:
    pattern = r"^[+-]?[0-9]+(\.0+)?$" if allow_point_zero else r"^[+-]?[0-9]+$"
    digits = F.regexp_replace(text, r"\.0+$", "") if allow_point_zero else text
    return F.when(text.rlike(pattern), digits.try_cast("long"))


def _double_text(text: Column) -> Column:
    value = F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _integral_number(text: Column) -> Column:
    """A JSON number that is integral and within 64 bits, as a long."""
    exact = text.try_cast("decimal(38,10)")
    # The cast rounds, so digits after the point are judged as text.
    whole = text.rlike(r"[eE]") | text.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    fits = whole & (exact == F.floor(exact)) & exact.between(-(2**63), 2**63 - 1)
    return F.when(text.rlike(DECIMAL_LITERAL) & fits, exact.cast("long"))


def typed_view_record(get: Callable[[str], Column], json_numbers: bool = False) -> list[Column]:
    """The view-record columns from per-name text getters.

    ``get(name)`` returns the text of field ``name`` (null when absent).  CSV
    numbers must be decimal literals, and ``population_numeric`` may carry a
    ``.0``; JSON integers must be integral and within 64 bits.
    """
    if json_numbers:
        rank = _integral_number(get("rank"))
        population = _integral_number(get("population_numeric"))
    else:
        rank = _long_text(get("rank"), allow_point_zero=False)
        population = _long_text(get("population_numeric"), allow_point_zero=True)
    return [
        rank.alias("rank"),
        get("country_clean").alias("country_clean"),
        population.alias("population_numeric"),
        _double_text(get("percentage_numeric")).alias("percentage_numeric"),
        _double_text(get("population_millions")).alias("population_millions"),
        get("population_category").alias("population_category"),
        get("continent").alias("continent"),
    ]


# -- CSV ------------------------------------------------------------------------

def split_csv_files(files: DataFrame) -> DataFrame:
    """One file row (``line`` null, with ``status`` and ``header``) and one row per record."""
    return files.select("path", "content").mapInArrow(delimited.csv_arrow_batches, CSV_ROWS)


def csv_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").endswith(".csv"))


def csv_field(name: str) -> Column:
    """Text of field ``name`` of a split row, matched through its header; empty is null."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.nullif(F.get(F.col("fields"), (pos - 1).cast("int")), F.lit(""))


def csv_records(split: DataFrame) -> DataFrame:
    """Typed view records from split CSV files; columns are matched by exact header name."""
    rows = split.filter(F.col("line").isNotNull())
    return rows.select("path", "line", *typed_view_record(csv_field))


def csv_scan(files: DataFrame) -> DataFrame:
    """Typed records of every ``.csv`` file (suffix compared exactly)."""
    return csv_records(split_csv_files(csv_files(files)))


def missing_columns(header: Column, required: Sequence[str] = VIEW_REQUIRED_COLUMNS) -> Column:
    """Required names absent from ``header``, in the required order."""
    wanted = F.array(*[F.lit(c) for c in required])
    return F.filter(wanted, lambda c: ~F.array_contains(F.coalesce(header, F.array().cast("array<string>")), c))


def csv_contract(split: DataFrame, required: Sequence[str] = VIEW_REQUIRED_COLUMNS) -> DataFrame:
    """Per CSV file: required columns missing from its header, and whether it can be used."""
    per_file = split.filter(F.col("line").isNull())
    missing = missing_columns(F.col("header"), required)
    return per_file.select(
        "path",
        missing.alias("missing_columns"),
        ((F.size(missing) == 0) & (F.col("status") == delimited.OK)).alias("passes"),
        "status",
    )


# -- JSON -----------------------------------------------------------------------

JSON_RECORDS = "array<map<string,string>>"


def parse_json_files(files: DataFrame) -> DataFrame:
    """Per ``.json`` file: its records as string maps, or null when it is not one array of objects.

    The parser stops after the first value, so the text is parsed inside an
    object and inside an array: whatever follows the first value breaks one of
    the two, even text that closes the other.
    """
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "^\uFEFF", "")
    is_array = F.ltrim(text).startswith("[")
    parsed = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), f"r {JSON_RECORDS}")["r"]
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{JSON_RECORDS}>")) == 1
    whole = F.when(is_array & alone & F.forall(parsed, lambda m: m.isNotNull()), parsed)
    return files.filter(F.col("path").endswith(".json")).select(
        "path", F.col("length"), whole.alias("records")
    )


def json_status(parsed: DataFrame, required: Sequence[str] = VIEW_REQUIRED_COLUMNS) -> DataFrame:
    """Per JSON file: ``ok`` or why it cannot be used (empty, unparsable, missing columns)."""
    has_all = F.exists(
        F.col("records"),
        lambda m: F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains(F.map_keys(m), c)),
    )
    status = (
        F.when(F.col("length") == 0, F.lit(EMPTY))
        .when(F.col("records").isNull(), F.lit(UNPARSABLE))
        .when(F.size("records") == 0, F.lit(EMPTY))
        .when(~has_all, F.lit(MISSING_COLUMNS))
        .otherwise(F.lit("ok"))
    )
    return parsed.select("path", status.alias("status"))


def json_records(parsed: DataFrame) -> DataFrame:
    """Typed view records of accepted JSON files; ``line`` is the position in the array."""
    rows = parsed.filter(F.col("records").isNotNull()).select(
        "path", F.posexplode("records").alias("pos", "record")
    )

    def get(name: str) -> Column:
        return F.try_element_at(F.col("record"), F.lit(name))

    return rows.select("path", (F.col("pos") + 1).cast("long").alias("line"), *typed_view_record(get, True))


def records_scan(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of JSON exports, and the files rejected whole with their reason."""
    parsed = parse_json_files(files)
    rejected = parsed.filter(F.col("records").isNull()).select(
        "path", F.when(F.col("length") == 0, F.lit(EMPTY)).otherwise(F.lit(UNPARSABLE)).alias("reason")
    )
    return json_records(parsed), rejected


# -- all files ------------------------------------------------------------------

def ingest_candidates(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable records of every landed file, and every rejected file with its reason.

    CSV files must pass the column contract and hold a data line; JSON files
    must be one array of objects with at least one record carrying every
    required key; other suffixes are rejected.
    """
    split = split_csv_files(csv_files(files))
    contract = csv_contract(split)
    csv_status = contract.select(
        "path",
        F.when(F.col("status") == delimited.EMPTY, F.lit(EMPTY))
        .when(F.col("status") == delimited.UNPARSABLE, F.lit(UNPARSABLE))
        .when(F.size("missing_columns") > 0, F.lit(MISSING_COLUMNS))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )
    parsed = parse_json_files(files)
    status = csv_status.unionByName(json_status(parsed))
    other = files.filter(~F.col("path").endswith(".csv") & ~F.col("path").endswith(".json")).select(
        "path", F.lit(UNSUPPORTED_SUFFIX).alias("status")
    )
    status = status.unionByName(other)
    accepted = status.filter(F.col("status") == "ok").select("path")
    rows = csv_records(split).unionByName(json_records(parsed)).join(accepted, "path", "left_semi")
    rejected = status.filter(F.col("status") != "ok").withColumnRenamed("status", "reason")
    return rows.select("path", "line", *schemas.VIEW_RECORD_COLUMNS), rejected


# -- workbooks ------------------------------------------------------------------------

def workbook_records(files: DataFrame) -> DataFrame:
    """Typed view records of single-sheet workbooks ``(path, content)``, first row as header.

    ``line`` is the data row's position in the sheet (the row after the header
    is line 1); numeric cells become numbers, text cells stay text, blank cells
    are null.
    """
    from tablerank.sources.sinks import read_workbook_rows

    rows = read_workbook_rows(files)
    return rows.select("path", "line", *typed_view_record(csv_field))
