"""Queries over stored page snapshots: scan, table rows, cells, headers and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.presets import DEFAULT_MAX_RECORDS
from tablerank.session import checkpoint_dir, output_folder
from tablerank.sources import pages as page_ops
from tablerank.sources import sinks, tables


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page's id, URL, HTTP status and HTML exactly as stored."""
    return tables.page_snapshots(spark, data_dir).select("snapshot_id", "url", "http_status", "html")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.table_rows(page_ops.parse_pages(page_scan(spark, data_dir)))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of each page's first data table, with its data-cell texts."""
    return _rows(spark, data_dir)


def html_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first seven header-cell texts of each page's data table."""
    return page_ops.table_headers(page_ops.parse_pages(page_scan(spark, data_dir)))


def html_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered text of every data cell of each page's data table."""
    return page_ops.cell_texts(_rows(spark, data_dir))


def row_slice(spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Table rows after the two skipped rows, limited to max_records, with rank."""
    return page_ops.slice_rows(_rows(spark, data_dir), max_records).select("snapshot_id", "row_pos", "rank", "cells")


def row_ordinal(spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Sliced rows with their cell count and whether they become records."""
    sliced = page_ops.slice_rows(_rows(spark, data_dir), max_records)
    return sliced.select(
        "snapshot_id",
        "rank",
        F.size("cells").cast("int").alias("n_cells"),
        page_ops.has_record_arity().alias("emitted"),
    )


def row_arity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows with at least six data cells."""
    rows = _rows(spark, data_dir).filter(page_ops.has_record_arity())
    return rows.select("snapshot_id", "row_pos", F.size("cells").cast("int").alias("n_cells"))


def cells_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept table rows with their first five cells as named fields."""
    rows = _rows(spark, data_dir).filter(page_ops.has_record_arity())
    return page_ops.cells_to_fields(rows)


def extract_records(
    spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS, rejects: str | None = None
) -> DataFrame:
    """Raw records of every stored page that passes the URL rule.

    Other pages, and those without a data table, are listed with the reason in
    folder ``rejects``, by default a new one under the shared checkpoint folder.
    """
    checkpoint_dir(spark)
    checked = page_ops.extraction_status(tables.page_snapshots(spark, data_dir))
    parsed = page_ops.parse_pages(checked.filter("reject_reason IS NULL")).checkpoint()
    rejected = page_ops.rejected_pages(checked.select("snapshot_id", "url", "reject_reason"), parsed)
    sinks.publish(rejected, "parquet", rejects or output_folder(spark, "rejected_pages"))
    return page_ops.parsed_records(parsed, max_records)
