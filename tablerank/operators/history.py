"""Snapshot versions, latest snapshots, current figures and population history.

Every step here is an aggregate with a map-side partial step (or a join of
aggregates), so a URL or country that holds a large share of the rows is
combined before the shuffle rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerank.operators.ordered import bucketed_lag

P = "population_numeric"
PCT = "percentage_numeric"


def html_version_key() -> Column:
    """Fingerprint of a page's HTML: SHA-256 of its UTF-8 bytes and its length.

    Comparing fingerprints instead of whole pages keeps the shuffle to a few
    dozen bytes per snapshot.
    """
    return F.concat_ws(":", F.sha2(F.col("html"), 256), F.length("html").cast("string"))


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with non-null HTML, its version's canonical snapshot and size.

    A version is a distinct (url, html); its canonical snapshot is the earliest
    fetch, ties to the smallest id.
    """
    pages = snapshots.filter(F.col("html").isNotNull()).select(
        "snapshot_id", "url", "fetched_at", html_version_key().alias("_version")
    )
    versions = pages.groupBy("url", "_version").agg(
        F.min(F.struct("fetched_at", "snapshot_id")).alias("_first"), F.count(F.lit(1)).alias("version_count")
    )
    joined = pages.join(versions, ["url", "_version"])
    return joined.select(
        "snapshot_id",
        "url",
        F.col("_first.snapshot_id").alias("canonical_snapshot_id"),
        (F.col("snapshot_id") != F.col("_first.snapshot_id")).alias("is_duplicate"),
        "version_count",
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per URL, the latest successful snapshot by fetch time (ties to the larger id)."""
    ok = snapshots.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    latest = ok.groupBy("url").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("_latest"), F.count(F.lit(1)).alias("snapshot_count")
    )
    return latest.select(
        "url",
        F.col("_latest.snapshot_id").alias("snapshot_id"),
        F.col("_latest.fetched_at").alias("fetched_at"),
        "snapshot_count",
    )


def named_valid(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("country_clean").isNotNull() & (F.col("country_clean") != ""))


def current_population(valid: DataFrame) -> DataFrame:
    """Per (page_url, country_clean) the latest valid row.

    Results of several batches can be put together and passed in again.

    Latest means the greatest ``extracted_at``; ties go to the greater run id,
    the smaller rank, the greater population, the greater share (nulls lowest).
    Rows may be repeated or arrive in any order without changing the result.
    """
    winner_key = F.struct(
        F.col("extracted_at"),
        F.col("run_id"),
        (-F.col("rank")).alias("neg_rank"),
        F.col(P),
        F.col(PCT).isNotNull().alias("has_pct"),
        F.coalesce(F.col(PCT), F.lit(0.0)).alias("pct"),
    )
    value = F.struct("run_id", "rank", P, PCT, "extracted_at")
    current = named_valid(valid).groupBy("page_url", "country_clean").agg(F.max_by(value, winner_key).alias("_w"))
    return current.select(
        "page_url",
        "country_clean",
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.rank").alias("rank"),
        F.col(f"_w.{P}").alias(P),
        F.col(f"_w.{PCT}").alias(PCT),
        F.col("_w.extracted_at").alias("extracted_at"),
    )


def population_history(valid: DataFrame) -> DataFrame:
    """Per page and country, each run's reported population in time order with its change.

    Each run contributes the row with the smallest rank (ties: larger
    population, then earlier extraction).  Runs are ordered by extraction time,
    then run id; the previous value is found per month of extraction and
    stitched across months, so a page read every few hours for years is still
    spread over many tasks.
    """
    per_run = named_valid(valid).groupBy("page_url", "country_clean", "run_id").agg(
        F.min_by(
            F.struct(P, "extracted_at"),
            F.struct(F.col("rank"), (-F.col(P)).alias("neg_p"), F.col("extracted_at")),
        ).alias("_r")
    )
    per_run = per_run.select(
        "page_url", "country_clean", "run_id", F.col("_r.extracted_at").alias("extracted_at"), F.col(f"_r.{P}").alias(P)
    )
    history = bucketed_lag(
        per_run,
        keys=["page_url", "country_clean"],
        bucket=F.date_trunc("month", F.col("extracted_at")),
        order=["extracted_at", "run_id"],
        value=P,
        output="previous_population",
    )
    return history.select(
        "page_url",
        "country_clean",
        "run_id",
        "extracted_at",
        P,
        "previous_population",
        (F.col(P) - F.col("previous_population")).alias("change"),
    )
