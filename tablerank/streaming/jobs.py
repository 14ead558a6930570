"""Streaming versions of the extraction, transformation, counting and merge jobs."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable, Sequence

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel
from pyspark.sql.streaming import StreamingQuery

from tablerank import schemas
from tablerank.functions import numeric
from tablerank.operators import aggregates, history, records
from tablerank.plans.transform import enriched_columns, transform_records
from tablerank.presets import ALLOWED_DOMAINS, DEFAULT_MAX_RECORDS
from tablerank.sources import batch_log, current_table, raw_log
from tablerank.sources import pages as page_ops
from tablerank.sources.workbook_source import filesystem

def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (or a single landed file).

    Files are taken oldest first, so rows are processed in landing order.
    """
    fs, local = filesystem(path)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.get_file_info(local).type == pafs.FileType.File:
        parent, name = posixpath.split(path.rstrip("/"))
        # A one-file glob: the last character in brackets matches only itself.
        return reader.option("basePath", parent).parquet(posixpath.join(parent, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, output_mode: str, once: bool, sink: Callable | None = None, path: str | None = None):
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def _committed_sink(root: str, table: str, build: Callable[[DataFrame, str, list], dict] | None = None):
    """``foreachBatch`` body that writes a micro-batch once and commits it.

    ``build(batch_df, batch_id, kept)`` returns the parts to write, each a
    DataFrame or a ``(DataFrame, partition_columns)`` pair; by default the
    batch itself is written to ``table``.  DataFrames it persists for use by
    several parts go in ``kept`` and are released after the commit.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if batch_log.epoch_committed(spark, root, epoch):
            return
        batch_id = batch_log.new_batch_id(epoch)
        kept: list[DataFrame] = []
        try:
            parts = build(batch, batch_id, kept) if build else {table: batch}
            for name, part in parts.items():
                df, partition_by = part if isinstance(part, tuple) else (part, ())
                batch_log.write_part(df, root, name, batch_id, partition_by)
            batch_log.commit(spark, root, batch_id, epoch)
        finally:
            for df in kept:
                df.unpersist()

    return sink


# -- raw records from stored pages -----------------------------------------------

def extract_records_stream(
    snapshots: DataFrame,
    out: str,
    checkpoint: str,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    domains: Sequence[str] = ALLOWED_DOMAINS,
    once: bool = True,
) -> StreamingQuery:
    """Append raw records of each landing snapshot to the Parquet table ``out``.

    Spark's file sink records every committed micro-batch, so after a restart
    the stream resumes at the first uncommitted file and no record is written
    twice.  A snapshot stored days after its fetch is handled when it lands.
    """
    recs = page_ops.extract_records(snapshots, max_records, domains)
    return _start(recs, checkpoint, "append", once, path=out)


# -- per-run counts -----------------------------------------------------------------

def quality_counts_stream(rows: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per-run record counts current; a repeated row never counts twice.

    Each micro-batch keeps only rows not stored before (compared with the
    stored rows of the runs it touches), adds them to the raw log and appends
    fresh counts of every touched run, computed from all of its stored rows.
    No row fingerprints are held in streaming state.
    """

    def build(batch: DataFrame, batch_id: str, kept: list) -> dict:
        spark = batch.sparkSession
        stored = raw_log.stored_rows(spark, root, raw_log.touched_runs(batch))
        new = raw_log.new_rows(batch, stored).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(new)
        counts = aggregates.quality_counts(stored.unionByName(new).drop("_fp"))
        return {**raw_log.parts(new), "counts": counts}

    return _start(rows, checkpoint, "append", once, sink=_committed_sink(root, "counts", build))


COUNTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("valid_records", T.LongType()),
        T.StructField("invalid_records", T.LongType()),
        T.StructField("null_population", T.LongType()),
    ]
)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest counts of every run."""
    rows = batch_log.read_committed(spark, root, "counts", COUNTS)
    return batch_log.latest_per_key(rows, ["run_id"]).drop("batch")


# -- current population per page and country ---------------------------------------

def current_population_stream(rows: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert the latest population per page and country as rows land.

    The winner per key is a streaming ``max_by`` aggregate, so the state holds
    one row per (page, country) and a late row with an older extraction time
    can never replace a newer one.  Changed keys are appended after every
    micro-batch; the current table is the latest committed row of each key.
    """
    valid = records.with_clean_columns(records.valid_raw(rows))
    current = history.current_population(valid)
    return _start(current, checkpoint, "update", once, sink=_committed_sink(root, "current"))


def current_population_table(spark: SparkSession, root: str) -> DataFrame:
    rows = batch_log.read_committed(spark, root, "current", current_table.SCHEMA)
    return batch_log.latest_per_key(rows, ["page_url", "country_clean"]).drop("batch")


# -- enriched rows, revised per run ----------------------------------------------------

def transform_records_stream(
    rows: DataFrame,
    root: str,
    checkpoint: str,
    as_of: dt.datetime | str | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Maintain the enriched table as scraped rows land, revising each touched run.

    Every micro-batch adds its new rows to the raw log, then recomputes the
    enriched rows of the runs it touched from all their stored rows (found
    through the run index, so only those runs' rows are read) and appends
    them under the batch's id.  Readers keep, per run, the rows of its latest
    committed batch, so a run's metrics reflect late rows and repeated rows
    count once.
    """
    as_of = records.resolve_as_of(as_of)

    def build(batch: DataFrame, batch_id: str, kept: list) -> dict:
        spark = batch.sparkSession
        stored = raw_log.stored_rows(spark, root, raw_log.touched_runs(batch))
        new = raw_log.new_rows(batch, stored).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(new)
        enriched = transform_records(stored.unionByName(new).drop("_fp"), as_of=as_of)
        return {**raw_log.parts(new), "enriched": enriched}

    return _start(rows, checkpoint, "append", once, sink=_committed_sink(root, "enriched", build))


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    columns = enriched_columns(["run_id", "page_url"])
    rows = batch_log.read_committed(spark, root, "enriched", schemas.enriched_schema(columns))
    return batch_log.latest_per_key(rows, ["run_id"]).select(columns)


# -- ingest with quarantine ---------------------------------------------------------------

QUARANTINE = T.StructType(list(schemas.SCRAPED_ROWS.fields) + [T.StructField("reason", T.StringType())])


def ingest_stream(rows: DataFrame, runs: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Load landed rows once each; rows of unknown runs go to a quarantine table.

    Each micro-batch keeps only rows not stored before (compared with the
    stored rows of the runs it touches, not with state that grows with the
    table), splits them by a semi/anti join with the runs table, and commits
    both parts with the raw log in one batch.
    """
    known_runs = runs.select("run_id").distinct()

    def build(batch: DataFrame, batch_id: str, kept: list) -> dict:
        spark = batch.sparkSession
        stored = raw_log.stored_rows(spark, root, raw_log.touched_runs(batch))
        new = raw_log.new_rows(batch, stored).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(new)
        rows_only = new.drop("_fp")
        known = rows_only.join(known_runs, "run_id", "left_semi")
        unknown = rows_only.join(known_runs, "run_id", "left_anti").withColumn("reason", F.lit("unknown_run"))
        # The records table holds the rows, so the log keeps only fingerprints.
        return {**raw_log.parts(new, keep=("run_id", "_fp")), "records": known, "quarantine": unknown}

    return _start(rows, checkpoint, "append", once, sink=_committed_sink(root, "records", build))


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    return batch_log.read_committed(spark, root, "records", schemas.SCRAPED_ROWS).drop("batch")


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return batch_log.read_committed(spark, root, "quarantine", QUARANTINE).drop("batch")


# -- daily volume with a watermark -----------------------------------------------------------

def daily_volume_stream(
    rows: DataFrame, out: str, checkpoint: str, delay: str = "2 days", once: bool = True
) -> StreamingQuery:
    """Rows and valid rows per UTC day of extraction, emitted once the watermark passes the day.

    Rows whose extraction time is older than the watermark (``delay`` behind
    the latest extraction time seen) are dropped; each day is written once.
    """
    n = records.population_number()
    daily = (
        rows.withWatermark("extracted_at", delay)
        .groupBy(F.window("extracted_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(numeric.is_valid_population(n)).alias("valid_rows"))
        # Windows start at UTC midnight; the day is taken from epoch seconds so
        # the session's time zone cannot shift the label.
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
            "rows",
            "valid_rows",
        )
    )
    return _start(daily, checkpoint, "append", once, path=out)


