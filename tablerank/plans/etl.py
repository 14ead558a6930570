"""The whole scrape job over stored pages: extract, transform, export, report."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank import schemas
from tablerank.operators import aggregates, views
from tablerank.operators.metrics import HOT_GROUP_ROWS
from tablerank.plans.transform import transform_records
from tablerank.presets import ALLOWED_DOMAINS, DEFAULT_EXPORT_FORMATS, DEFAULT_MAX_RECORDS
from tablerank.session import checkpoint_dir
from tablerank.sources import pages as page_ops
from tablerank.sources import sinks

SNAPSHOT_KEYS = ("snapshot_id",)

EXPORT_REPORT = T.StructType([T.StructField("format", T.StringType()), T.StructField("rows_written", T.LongType())])


def enrich_snapshots(
    records: DataFrame, as_of: dt.datetime | str | None = None, max_records: int | None = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Raw records of stored pages -> enriched rows, with each snapshot as one page run.

    With a record limit a snapshot has at most ``max_records`` rows, so the
    search for oversized groups (which would parse the pages twice) is skipped.
    """
    hot_rows = None if max_records is not None else HOT_GROUP_ROWS
    return transform_records(records, as_of=as_of, group="snapshot_id", keys=SNAPSHOT_KEYS, hot_rows=hot_rows)


def snapshot_enriched_records(
    snapshots: DataFrame,
    as_of: dt.datetime | str | None = None,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    domains: Sequence[str] = ALLOWED_DOMAINS,
) -> DataFrame:
    """Enriched rows straight from stored pages: extraction and transformation in one job."""
    return enrich_snapshots(page_ops.extract_records(snapshots, max_records, domains), as_of, max_records)


def export(df: DataFrame, formats: Sequence[str], out: str) -> DataFrame:
    """Write ``df`` once per format under ``out/<format>`` and report rows written.

    Unknown formats fail before anything is written.  The rows are computed
    once and kept (memory, spilling to disk) for all formats.
    """
    formats = sinks.check_formats(formats)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK) if len(formats) > 1 else df
    try:
        return write_formats(kept, formats, out)
    finally:
        if len(formats) > 1:
            kept.unpersist()


def write_formats(rows: DataFrame, formats: Sequence[str], out: str) -> DataFrame:
    """Write stored ``rows`` once per format; the first write also counts them."""
    spark = rows.sparkSession
    written = Observation()
    counted = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    for i, fmt in enumerate(formats):
        sinks.publish(rows if i else counted, fmt, posixpath.join(out, fmt))
    return spark.createDataFrame([(fmt, written.get["rows"]) for fmt in formats], EXPORT_REPORT)


def read_export(spark, fmt: str, out: str, columns: Sequence[str]) -> DataFrame:
    """Read back the current output of one format written by :func:`export`."""
    return sinks.read_published(spark, fmt, posixpath.join(out, fmt), schemas.enriched_schema(list(columns)))


def full_etl_run(
    snapshots: DataFrame,
    out: str,
    formats: Sequence[str] = DEFAULT_EXPORT_FORMATS,
    as_of: dt.datetime | str | None = None,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    domains: Sequence[str] = ALLOWED_DOMAINS,
) -> tuple[DataFrame, DataFrame]:
    """Extract, transform and export every stored page; return per-snapshot status and counts.

    Returns ``(status, enriched)``.  ``status`` has one row per snapshot:
    ``bad_url``, ``no_html``, ``no_table``, ``no_rows`` or ``ok`` with the
    records emitted, valid and invalid (all 0 unless ``ok``).  Each page is
    parsed once and each record enriched once: both results are written to the
    checkpoint folder, where the status, every format and later reports read them.
    """
    formats = sinks.check_formats(formats)
    checked = page_ops.extraction_status(snapshots, domains)
    checkpoint_dir(snapshots.sparkSession)
    parsed = page_ops.parse_pages(checked.filter(F.col("reject_reason").isNull())).checkpoint()
    records = page_ops.parsed_records(parsed, max_records)
    enriched = enrich_snapshots(records, as_of, max_records).checkpoint()
    emitted = records.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("total_records"))
    valid = enriched.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("valid_records"))
    status = (
        checked.select("snapshot_id", "reject_reason")
        .join(parsed.select("snapshot_id", "has_table"), "snapshot_id", "left")
        .join(emitted, "snapshot_id", "left")
        .join(valid, "snapshot_id", "left")
    )
    state = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(~F.coalesce(F.col("has_table"), F.lit(False)), F.lit("no_table"))
        .when(F.coalesce(F.col("total_records"), F.lit(0)) == 0, F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )
    ok = state == "ok"
    total = F.when(ok, F.col("total_records")).otherwise(F.lit(0)).cast("long")
    good = F.when(ok, F.coalesce(F.col("valid_records"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    status = status.select(
        "snapshot_id",
        state.alias("status"),
        total.alias("total_records"),
        good.alias("valid_records"),
        (total - good).alias("invalid_records"),
    )
    write_formats(enriched, formats, out)
    return status, enriched


def dashboard_from_export(
    spark, out: str, lookup_table: DataFrame, fmt: str = "csv", group: str = "snapshot_id"
) -> DataFrame:
    """The dashboard selection over enriched rows read back from an export."""
    columns = [group] + schemas.ENRICHED_VALUE_COLUMNS
    table = read_export(spark, fmt, out, columns)
    view = views.prepare_view(table, lookup_table, group=group)
    return views.dashboard_selection(view, group=group)


def cli_main_run(
    snapshots: DataFrame,
    lookup_table: DataFrame,
    out: str,
    formats: Sequence[str] = ("csv", "excel", "json"),
    as_of: dt.datetime | str | None = None,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    domains: Sequence[str] = ALLOWED_DOMAINS,
) -> DataFrame:
    """The command-line job: export the enriched rows, then write what is derived from them.

    ``out`` gets a folder per format and, as Parquet, ``status`` (per-snapshot
    counts), ``report`` and, with CSV among the formats, ``dashboard`` (the
    selection computed from the CSV read back).  Returns the report.
    """
    status, enriched = full_etl_run(snapshots, out, formats, as_of, max_records, domains)
    sinks.publish(status, "parquet", posixpath.join(out, "status"))
    report = aggregates.analysis_report(enriched, group="snapshot_id")
    written = sinks.publish(report, "parquet", posixpath.join(out, "report"))
    if "csv" in formats:
        dashboard = dashboard_from_export(enriched.sparkSession, out, lookup_table)
        sinks.publish(dashboard, "parquet", posixpath.join(out, "dashboard"))
    return enriched.sparkSession.read.schema(report.schema).parquet(written)
