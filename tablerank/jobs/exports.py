"""Queries over landed export files: suffix rules, column contract, CSV and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.jobs.dashboard import VIEW_COLUMNS
from tablerank.operators import files as file_jobs
from tablerank.operators import views
from tablerank.session import output_folder
from tablerank.sources import exports, sinks, tables
from tablerank.sources.data_file import COLUMNS, read_data_file


def scan_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reader each landed file gets from its suffix, or why it has none."""
    return exports.scan_by_extension(tables.export_files(spark, data_dir))


def input_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV export's missing required columns and whether the dashboard can use it."""
    split = exports.split_csv_files(exports.csv_files(tables.export_files(spark, data_dir)))
    return exports.csv_contract(split).select("path", "missing_columns", "passes")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every CSV export."""
    return exports.csv_scan(tables.export_files(spark, data_dir))


def _record_rejects(rejected: DataFrame, folder: str | None) -> None:
    """Write rejected files with their reasons, replacing an earlier list in the same ``folder``."""
    sinks.publish(rejected, "parquet", folder or output_folder(rejected.sparkSession, "rejected_files"))


def records_scan(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Typed records of every JSON export that is one array of objects.

    Other files are listed with the reason in folder ``rejects``, by default a
    new one under the shared checkpoint folder.
    """
    rows, rejected = exports.records_scan(tables.export_files(spark, data_dir))
    _record_rejects(rejected, rejects)
    return rows


def dashboard_from_files(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Dashboard selections built straight from landed export files.

    Files that can't be used are listed as in :func:`records_scan`.
    """
    files = tables.export_files(spark, data_dir)
    selection, rejected = file_jobs.dashboard_from_files(files, tables.country_continents(spark, data_dir))
    _record_rejects(rejected, rejects)
    return selection


def dashboard_table(path: str, lookup: DataFrame) -> DataFrame:
    """The prepared dashboard table of one data file, one row per record, equal ones included.

    Fails when the file is absent, of an unknown kind or lacks a required
    column.  A continent column of the file is kept; otherwise ``lookup`` gives it.
    Without a ``run_id`` the whole file is one page run.
    """
    rows = read_data_file(lookup.sparkSession, path)
    views.require_columns(rows)
    own = "continent" in rows.columns
    for field in COLUMNS.fields:
        if field.name in ("run_id", "rank") and field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    view = views.prepare_view(rows.withColumnRenamed("continent", "_own"), lookup)
    if own:
        view = view.withColumn("continent", F.col("_own"))
    return view.select(*VIEW_COLUMNS)


def export_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable landed export loaded once into one typed records table."""
    table = output_folder(spark, "export_records")
    file_jobs.ingest_export_files(spark, tables.export_files(spark, data_dir), table)
    return file_jobs.ingested_records(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the suffix rule returns.
# ---------------------------------------------------------------------------

SCAN_BY_EXTENSION_SQL = """WITH named AS (
  SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1) AS suffix FROM export_files
),
chosen AS (
  SELECT path, suffix,
         CASE suffix WHEN '.csv' THEN 'csv' WHEN '.xlsx' THEN 'excel' WHEN '.xls' THEN 'excel'
                     WHEN '.parquet' THEN 'parquet' END AS reader
  FROM named
)
SELECT path, suffix, reader, CASE WHEN reader IS NULL THEN 'unsupported_suffix' END AS error FROM chosen"""
