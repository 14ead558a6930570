"""Load long place lists whole: every table row, with footnotes kept out of the populations."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank import schemas
from tablerank.functions import urls
from tablerank.plans.transform import transform_records
from tablerank.presets import ALLOWED_DOMAINS, RECORD_FIELDS
from tablerank.session import checkpoint_dir
from tablerank.sources import pages, sinks

ROWS = "rows"
SKIPPED = "skipped"
COLUMNS = ["snapshot_id", *schemas.ENRICHED_VALUE_COLUMNS]


class BadPage(ValueError):
    """A stored page gives no records, and the job was told to accept none such."""


def without_footnotes(cell: str):
    """The text without its ``[...]`` parts; an unclosed bracket removes nothing."""
    return F.regexp_replace(cell, r"\[[^\]]*\]", "")


def load_place_lists(
    snapshots: DataFrame,
    out: str,
    as_of: dt.datetime | str | None = None,
    strict: bool = False,
    domains: Sequence[str] = ALLOWED_DOMAINS,
) -> DataFrame:
    """Write the enriched rows of every stored list to ``out`` and read them back.

    Only pages on an allowed host count.  ``out/rows`` gets the rows, one per
    valid record, and ``out/skipped`` each snapshot without rows and the reason:
    ``not_https``, ``domain_not_allowed``, ``no_html``, ``no_table``,
    ``no_records`` or ``no_valid_records``.  With ``strict`` a snapshot that
    gives no records stops the job before anything is written.
    """
    spark = snapshots.sparkSession
    checkpoint_dir(spark)
    bad_url = urls.host_domain_reason("url", domains)
    checked = snapshots.withColumn(
        "reason", F.coalesce(bad_url, F.when(F.col("html").isNull(), F.lit("no_html")))
    )
    parsed = pages.parse_pages(checked.filter(F.col("reason").isNull())).checkpoint()
    rows = pages.slice_rows(pages.table_rows(parsed), max_records=None).filter(pages.has_record_arity())
    records = pages.cells_to_fields(rows).select("snapshot_id", "rank", *RECORD_FIELDS)

    found = parsed.select(
        "snapshot_id",
        F.when(~F.col("has_table"), F.lit("no_table")).alias("_unparsed"),
    ).join(records.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_records")), "snapshot_id", "left")
    no_records = F.when(F.col("_records").isNull(), F.lit("no_records"))
    states = checked.select("snapshot_id", "url", "reason").join(found, "snapshot_id", "left").select(
        "snapshot_id", "url", F.coalesce("reason", "_unparsed", no_records).alias("reason")
    )
    if strict:
        bad = states.filter(F.col("reason").isNotNull()).first()
        if bad:
            raise BadPage(f"snapshot {bad.snapshot_id} ({bad.url}): {bad.reason}")

    # The cell's own text travels along as a key while its cleaned form takes its place.
    cleaned = records.withColumn("_cell", F.col("population")).withColumn("population", without_footnotes("population"))
    enriched = transform_records(cleaned, as_of=as_of, group="snapshot_id", keys=("snapshot_id", "_cell"))
    enriched = enriched.withColumn("population", F.col("_cell")).select(COLUMNS)
    sinks.publish(enriched, "parquet", posixpath.join(out, ROWS))
    loaded = sinks.read_published(spark, "parquet", posixpath.join(out, ROWS), schemas.enriched_schema(COLUMNS))

    skipped = states.join(loaded.select("snapshot_id").distinct(), "snapshot_id", "left_anti")
    skipped = skipped.withColumn("reason", F.coalesce("reason", F.lit("no_valid_records")))
    sinks.publish(skipped, "parquet", posixpath.join(out, SKIPPED))
    return loaded
