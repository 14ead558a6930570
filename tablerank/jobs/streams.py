"""Streaming queries run over the landed tables until caught up, returning the final state.

Each call streams the table's files into a new folder under the shared
checkpoint folder, then reads the committed result back.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tablerank import schemas
from tablerank.session import output_folder
from tablerank.sources import tables
from tablerank.streaming import jobs as streams


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = output_folder(spark, name)
    return root, posixpath.join(root, "_checkpoint")


def stream_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records extracted from page snapshots as they land."""
    root, checkpoint = _folders(spark, "stream_extract")
    source = streams.read_stream(spark, tables.table_path(data_dir, "page_snapshots"), schemas.PAGE_SNAPSHOTS)
    out = posixpath.join(root, "records")
    streams.run_until_caught_up(streams.extract_records_stream(source, out, checkpoint))
    return spark.read.parquet(out)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run record counts kept current as scraped rows land."""
    root, checkpoint = _folders(spark, "stream_counts")
    source = streams.read_stream(spark, tables.table_path(data_dir, "scraped_rows"), schemas.SCRAPED_ROWS)
    streams.run_until_caught_up(streams.quality_counts_stream(source, root, checkpoint))
    return streams.current_counts(spark, root)


def stream_current_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest population per page and country, upserted as scraped rows land."""
    root, checkpoint = _folders(spark, "stream_current")
    source = streams.read_stream(spark, tables.table_path(data_dir, "scraped_rows"), schemas.SCRAPED_ROWS)
    streams.run_until_caught_up(streams.current_population_stream(source, root, checkpoint))
    return streams.current_population_table(spark, root)


def stream_transform_records(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The enriched table maintained as scraped rows land, each touched run revised."""
    root, checkpoint = _folders(spark, "stream_enriched")
    source = streams.read_stream(spark, tables.table_path(data_dir, "scraped_rows"), schemas.SCRAPED_ROWS)
    streams.run_until_caught_up(streams.transform_records_stream(source, root, checkpoint, as_of))
    return streams.enriched_table(spark, root)


def stream_daily_volume_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and valid rows per day of extraction, emitted once the watermark passes each day."""
    root, checkpoint = _folders(spark, "stream_daily")
    source = streams.read_stream(spark, tables.table_path(data_dir, "scraped_rows"), schemas.SCRAPED_ROWS)
    out = posixpath.join(root, "daily")
    streams.run_until_caught_up(streams.daily_volume_stream(source, out, checkpoint))
    return spark.read.parquet(out)


def ingest_scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped rows loaded once each into a records table; rows of unknown runs set aside."""
    root, checkpoint = _folders(spark, "ingest")
    source = streams.read_stream(spark, tables.table_path(data_dir, "scraped_rows"), schemas.SCRAPED_ROWS)
    runs = tables.scrape_runs(spark, data_dir)
    streams.run_until_caught_up(streams.ingest_stream(source, runs, root, checkpoint))
    return streams.ingested_rows(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the final content of the ingested records table.
# ---------------------------------------------------------------------------

INGEST_SCRAPED_ROWS_SQL = """SELECT DISTINCT * FROM scraped_rows
WHERE run_id IN (SELECT run_id FROM scrape_runs)"""
