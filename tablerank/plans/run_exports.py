"""One output per scraper run and format: each run gets the formats it asked for.

An export is one committed batch.  It holds a folder per format with a
sub-folder per run, and a list of what was asked for and what was written.
Readers take a run's output from the latest batch that worked on it, so
exporting a run again replaces its output and other runs keep theirs.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank.presets import EXPORT_FORMATS
from tablerank.sources import batch_log, sinks

REQUESTS = "requests"
RUN_FOLDER = "exported_run"
REPORT = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("format", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def requests(runs: DataFrame) -> DataFrame:
    """``run_id``, ``format`` and ``known`` for each different format that a run names.

    ``known`` is false for all formats of a run that names one which can't be written.
    """
    named = F.array_distinct(F.filter("output_formats", lambda f: f.isNotNull()))
    known = F.forall(named, lambda f: f.isin(*EXPORT_FORMATS))
    return runs.select("run_id", F.explode(named).alias("format"), known.alias("known"))


def write_requested(runs: DataFrame, enriched: DataFrame, out: str) -> DataFrame:
    """Write the rows of each run in ``runs`` in its ``output_formats`` under ``out`` and report what was written.

    The report has a row for each run and format: ``written``, ``no_rows``, or
    ``unknown_format`` on all rows of a run that names a format other than
    ``EXPORT_FORMATS``, for which nothing is written.
    """
    spark = enriched.sparkSession
    batch = batch_log.new_batch_id()
    asked = requests(runs).persist(StorageLevel.MEMORY_AND_DISK)
    wanted = asked.filter("known")
    kept = enriched.join(wanted.select("run_id").distinct(), "run_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fmt in EXPORT_FORMATS:
            takers = wanted.filter(F.col("format") == fmt).select("run_id").distinct()
            rows = kept.join(takers, "run_id", "left_semi").select(enriched.columns)
            # One task writes a run, unless it is large enough to be split.
            placed = rows.withColumn(RUN_FOLDER, F.col("run_id")).hint("rebalance", F.col(RUN_FOLDER))
            sinks.write_by_value(placed, fmt, posixpath.join(out, fmt, f"batch={batch}"), by=RUN_FOLDER)
        counts = kept.groupBy("run_id").agg(F.count("*").alias("n"))
        status = F.when(~F.col("known"), "unknown_format").when(F.col("n").isNull(), "no_rows").otherwise("written")
        report = asked.join(counts, "run_id", "left").select(
            "run_id", "format", status.alias("status"), F.coalesce("n", F.lit(0)).cast("long").alias("rows_written")
        )
        batch_log.write_part(report, out, REQUESTS, batch)
    finally:
        kept.unpersist()
        asked.unpersist()
    batch_log.commit(spark, out, batch)
    return spark.read.schema(REPORT).parquet(posixpath.join(out, REQUESTS, f"batch={batch}"))


def read_exported(spark: SparkSession, out: str, run_id: int, fmt: str, schema: T.StructType) -> DataFrame:
    """The current output of a run in one format; no rows if there is none."""
    mine = batch_log.read_committed(spark, out, REQUESTS, REPORT).filter(
        (F.col("run_id") == run_id) & (F.col("format") == fmt) & (F.col("status") != "unknown_format")
    )
    latest = mine.orderBy(F.desc("batch")).first()
    if latest is None or latest["status"] != "written":
        return spark.createDataFrame([], schema)
    folder = posixpath.join(out, fmt, f"batch={latest['batch']}", f"{RUN_FOLDER}={run_id}")
    return sinks.read_format(spark, fmt, folder, schema)
