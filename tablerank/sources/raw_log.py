"""Raw scraped rows kept by incremental jobs, found again by run.

Streams that must count every distinct row once, or recompute a run when its
late rows land, need the rows already stored for the runs a micro-batch
touches.  Keeping every row's fingerprint in streaming state would grow with
the table; instead the stored rows are the state:

* ``raw``  -- each committed batch's new rows, one folder per batch.  Their
  fingerprints are computed again when they are read, which costs less than
  keeping them, except where a job keeps nothing else of a row;
* ``runs`` -- an index of the runs each batch holds: one narrow row per run
  and batch, far smaller than the rows.

For a micro-batch, the index is semi-joined with the runs it touches, and
rows are read only from the batch folders that hold those runs, so the rows
read follow the runs touched, not the size of the table.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank import schemas
from tablerank.operators.metrics import RANK_RANGE
from tablerank.sources import batch_log

RAW = "raw"
RUNS = "runs"

# Timestamps to the microsecond when rows are fingerprinted.
_TS_MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

RAW_SCHEMA = T.StructType(list(schemas.SCRAPED_ROWS.fields) + [T.StructField("_fp", T.StringType())])
INDEX_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])


def row_fingerprint(columns: Sequence[str] = schemas.RAW_COLUMNS) -> Column:
    """SHA-256 of a row's values; rows identical in every column (nulls included) share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), _TS_MICROS), 256)


def stored_rows(spark, root: str, touched: DataFrame) -> DataFrame:
    """Committed raw rows (with ``_fp``) of the runs in ``touched`` (a ``run_id`` column)."""
    index = batch_log.read_committed(spark, root, RUNS, INDEX_SCHEMA).join(touched, "run_id", "left_semi")
    # One id per earlier batch that holds a touched run: bounded by the batches, not the rows.
    batches = [r.batch for r in index.select("batch").distinct().collect()]
    if not batches:
        # With a limit of 0 the planner knows that there are no rows, and drops joins and unions with them.
        return spark.createDataFrame([], RAW_SCHEMA).limit(0)
    base = posixpath.join(root, RAW)
    full = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("batch", T.StringType())])
    rows = spark.read.schema(full).option("basePath", base).parquet(*[posixpath.join(base, f"batch={b}") for b in batches])
    rows = rows.join(touched, "run_id", "left_semi")
    return rows.withColumn("_fp", F.coalesce("_fp", row_fingerprint())).select(RAW_SCHEMA.fieldNames())


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of ``batch`` (with ``_fp``) that are not among ``stored``.

    Rows are gathered by run before copies are looked for: a run's rows are
    alike, so they take less room when moved and stored side by side.  Ranges
    of ranks spread a run of many rows over several tasks.
    """
    rows = batch.select(*schemas.RAW_COLUMNS, F.floor(F.col("rank") / F.lit(RANK_RANGE)).alias("_range"))
    fresh = rows.repartition("run_id", "_range").distinct().withColumn("_fp", row_fingerprint())
    return fresh.join(stored.select("_fp"), "_fp", "left_anti").select(RAW_SCHEMA.fieldNames())


def parts(new: DataFrame, keep: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """What a batch adds to the log: its new rows and the index of their runs.

    ``keep`` limits the stored columns (``run_id`` and ``_fp`` suffice to
    recognise repeats); columns left out read back as null.
    """
    rows = new.select(*keep) if keep else new.drop("_fp")
    return {RAW: rows, RUNS: new.select("run_id").distinct()}


def touched_runs(batch: DataFrame) -> DataFrame:
    return batch.select("run_id").distinct()
