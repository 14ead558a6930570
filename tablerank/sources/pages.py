"""Stored pages -> table rows, cells, headers and raw records.

Parsing runs once per page in a Python worker (``mapInArrow``) and yields one
nested row per page; everything after that -- exploding rows and cells,
skipping, limiting, filtering short rows and naming fields -- is done by Spark
expressions.  Filters that do not need the parse (URL rule, missing HTML) are
applied before it, so rejected pages never reach Python.

Pages are large strings; an Arrow batch of pages is bounded by
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default) as well as
by its record count, and each input batch yields one output batch, so a
worker holds a bounded slice of pages however large the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank.functions import urls
from tablerank.presets import (
    ALLOWED_DOMAINS,
    DEFAULT_MAX_RECORDS,
    MIN_RECORD_CELLS,
    RECORD_FIELDS,
    SKIPPED_TABLE_ROWS,
)
from tablerank.sources import html_table
from tablerank.sources.worker import ship_by_value

ship_by_value(html_table)

PARSED = "has_table boolean, headers array<string>, rows array<array<string>>"


def spread_for_parsing(pages: DataFrame, key: str = "snapshot_id") -> DataFrame:
    """Pages spread over at least as many partitions as the cluster has cores.

    Parsing costs far more per byte than moving the page, so pages that come
    from fewer files than cores are hash-partitioned by ``key`` first; a table
    of more files gives wide scans and adds no shuffle.  Only the file list is
    looked at, so nothing runs while the plan is built.  A stream's
    micro-batches are always spread.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if not pages.isStreaming and len(pages.inputFiles()) >= cores:
        return pages
    return pages.repartition(cores, key)


def parse_pages(pages: DataFrame, key: str = "snapshot_id") -> DataFrame:
    """One row per page with non-null HTML, named by ``key``: whether a data table exists, its
    first seven header texts and every row's data-cell texts."""
    kept = pages.filter(F.col("html").isNotNull()).select(key, "html")
    schema = f"{key} {kept.schema[key].dataType.simpleString()}, {PARSED}"
    return spread_for_parsing(kept, key).mapInArrow(html_table.parse_arrow_batches, schema)


def table_rows(parsed: DataFrame, key: str = "snapshot_id") -> DataFrame:
    """``(<key>, row_pos, cells)``: every row of each page's data table, 1-based."""
    return parsed.select(key, F.posexplode("rows").alias("pos", "cells")).select(
        key, (F.col("pos") + 1).cast("int").alias("row_pos"), "cells"
    )


def table_headers(parsed: DataFrame) -> DataFrame:
    """``(snapshot_id, header_pos, header_text)`` for the first seven header cells."""
    return parsed.select("snapshot_id", F.posexplode("headers").alias("pos", "header_text")).select(
        "snapshot_id", (F.col("pos") + 1).cast("int").alias("header_pos"), "header_text"
    )


def cell_texts(rows: DataFrame) -> DataFrame:
    """``(snapshot_id, row_pos, cell_pos, text)``: one row per data cell."""
    return rows.select("snapshot_id", "row_pos", F.posexplode("cells").alias("pos", "text")).select(
        "snapshot_id", "row_pos", (F.col("pos") + 1).cast("int").alias("cell_pos"), "text"
    )


def slice_rows(rows: DataFrame, max_records: int | None = DEFAULT_MAX_RECORDS, skip: int = SKIPPED_TABLE_ROWS) -> DataFrame:
    """Skip the header and summary rows, keep the next ``max_records`` rows.

    ``rank`` is the 1-based position after the skipped rows; the limit applies
    before any row is dropped, so later filters leave gaps in rank.
    """
    kept = rows.filter(F.col("row_pos") > skip)
    if max_records is not None:
        kept = kept.filter(F.col("row_pos") <= skip + max_records)
    return kept.withColumn("rank", (F.col("row_pos") - skip).cast("long"))


def has_record_arity(cells: Column | str = "cells", min_cells: int = MIN_RECORD_CELLS) -> Column:
    """A row becomes a record only with at least ``min_cells`` data cells."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.size(c) >= min_cells


def cells_to_fields(rows: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Name the first cells of each row: country, population, percentage, date, source."""
    named = [F.get(F.col("cells"), i).alias(name) for i, name in enumerate(fields)]
    keep = [c for c in rows.columns if c != "cells"]
    return rows.select(*keep, *named)


def url_reason(url: str = "url", domains: Sequence[str] = ALLOWED_DOMAINS) -> Column:
    """Why a page's URL may not be scraped (lenient rule), null when allowed."""
    return urls.substring_domain_reason(url, domains)


def rejected_pages(checked: DataFrame, parsed: DataFrame) -> DataFrame:
    """``(snapshot_id, url, reason)`` of pages without records to read: ``bad_url``, ``no_html`` or ``no_table``.

    ``checked`` comes from :func:`extraction_status` and ``parsed`` holds the parse of its accepted pages.
    """
    early = checked.filter(F.col("reject_reason").isNotNull()).select(
        "snapshot_id", "url", F.col("reject_reason").alias("reason")
    )
    bare = parsed.filter(~F.col("has_table")).select("snapshot_id").distinct()
    late = checked.filter(F.col("reject_reason").isNull()).select("snapshot_id", "url").join(bare, "snapshot_id", "left_semi")
    return early.unionByName(late.withColumn("reason", F.lit("no_table")))


def extraction_status(pages: DataFrame, domains: Sequence[str] = ALLOWED_DOMAINS) -> DataFrame:
    """Pages with ``reject_reason`` from the checks made before parsing: bad URL, no HTML."""
    return pages.withColumn(
        "reject_reason",
        F.when(url_reason("url", domains).isNotNull(), F.lit("bad_url")).when(
            F.col("html").isNull(), F.lit("no_html")
        ),
    )


def extract_records(
    pages: DataFrame,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    domains: Sequence[str] = ALLOWED_DOMAINS,
) -> DataFrame:
    """Stored pages -> raw records ``(snapshot_id, rank, country, population, percentage, date, source)``."""
    return parsed_records(parse_pages(pages.filter(url_reason("url", domains).isNull())), max_records)


def parsed_records(
    parsed: DataFrame, max_records: int | None = DEFAULT_MAX_RECORDS, key: str = "snapshot_id"
) -> DataFrame:
    """Raw records of parsed pages."""
    rows = slice_rows(table_rows(parsed, key), max_records)
    return cells_to_fields(rows.filter(has_record_arity())).select(key, "rank", *RECORD_FIELDS)
