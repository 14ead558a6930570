"""Open one data file by its path."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank import schemas
from tablerank.sources import csv_ranges, sinks

COLUMNS = T.StructType([T.StructField("run_id", T.LongType()), *schemas.VIEW_RECORD.fields])


class UnsupportedFile(ValueError):
    """The file's suffix names no format that can be read."""


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header; quoted fields may hold line breaks."""
    options = {k: v for k, v in sinks.CSV_OPTIONS.items() if k != "emptyValue"} | {"nullValue": "\u0000"}
    header = spark.read.options(**options).option("multiLine", "true").csv(path).columns  # reads the first record only
    columns = [c.removeprefix(sinks.BOM).removesuffix("\r") for c in header]
    parsing = {k: v for k, v in options.items() if k not in ("header", "encoding")}
    return csv_ranges.read_csv(spark, path, columns, parsing)


def _read_workbook(spark: SparkSession, path: str) -> DataFrame:
    rows = sinks.read_workbook_rows(spark.read.format("binaryFile").load(path))
    first = rows.select("header").first()
    header = first.header if first else []
    return rows.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(header)])


READERS = {
    ".csv": _read_csv,
    ".xlsx": _read_workbook,
    ".xls": _read_workbook,
    ".parquet": lambda spark, path: spark.read.parquet(path),
}


def _typed(df: DataFrame, field: T.StructField):
    """The column in its expected type; whole numbers may be written with a ``.0``."""
    column = F.col(f"`{field.name}`")
    if isinstance(df.schema[field.name].dataType, T.StringType) and isinstance(field.dataType, T.LongType):
        column = F.regexp_replace(column, r"\.0+$", "")
    return column.try_cast(field.dataType).alias(field.name)


def read_data_file(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's columns of one CSV file, workbook or Parquet file, one row per record.

    The suffix chooses the reader and its case matters.  Other suffixes raise
    :class:`UnsupportedFile`, and an absent file ``FileNotFoundError`` with its path.
    Columns that the file lacks are left out.
    """
    suffix = posixpath.splitext(path)[1]
    if suffix not in READERS:
        raise UnsupportedFile(f"{path}: expected one of {', '.join(READERS)}")
    try:
        rows = READERS[suffix](spark, path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise
    return rows.select(*[_typed(rows, f) for f in COLUMNS.fields if f.name in rows.columns])
