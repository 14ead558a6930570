"""Read the project's Parquet tables with explicit schemas.

Every reader checks the stored schema against the expected one first and fails
on a mismatch, so a changed upstream table stops the job instead of silently
producing nulls.  Only the Parquet footers are read for the check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablerank import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the columns and types the job expects."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _compatible(found: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, expected.elementType)
    if isinstance(expected, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(found) is type(expected)


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` holds every expected column."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema."""
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project tables from ``data_dir`` with its explicit schema."""
    return read_parquet_checked(spark, table_path(data_dir, name), schemas.TABLES[name], name)


def scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_rows")


def scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_runs")


def page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def country_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_continents")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")
