"""Append-only tables of committed batches, read as their current state.

Incremental jobs (file ingest, stream merges) write each batch's rows to a
folder of their own and then append one commit record naming that folder.
Readers consider only committed folders, so a batch interrupted before its
commit is invisible and simply done again, and a batch is never applied
twice.  The current state per key is derived at read time (latest committed
batch, or an order-independent merge), which keeps every write an append.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank.sources.workbook_source import filesystem

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def new_batch_id(epoch: int | None = None) -> str:
    """A sortable, unique batch id; ids of later epochs (or later calls) sort later."""
    lead = f"e{epoch:015d}" if epoch is not None else f"t{time.time_ns():020d}"
    return f"{lead}-{uuid.uuid4().hex[:12]}"


def _exists(path: str) -> bool:
    fs, p = filesystem(path)
    from pyarrow import fs as pafs

    return fs.get_file_info(p).type != pafs.FileType.NotFound


def write_part(df: DataFrame, root: str, table: str, batch: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows of ``table`` into its own folder (not yet visible).

    ``partition_by`` names columns that split the batch into sub-folders.
    """
    writer = df.withColumn("batch", F.lit(batch)).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(posixpath.join(root, table, f"batch={batch}"))


def commit(spark: SparkSession, root: str, batch: str, epoch: int | None = None) -> None:
    """Make a batch visible by appending its commit record."""
    record = spark.createDataFrame(
        [(batch, epoch, None)], COMMIT_SCHEMA
    ).withColumn("committed_at", F.current_timestamp())
    record.coalesce(1).write.mode("errorifexists").parquet(posixpath.join(root, COMMITS, f"batch={batch}"))


def commits(spark: SparkSession, root: str) -> DataFrame:
    """Commit records ``(batch, epoch, committed_at)``; empty before the first commit."""
    path = posixpath.join(root, COMMITS)
    if not _exists(path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).option("basePath", path).parquet(path)


def epoch_committed(spark: SparkSession, root: str, epoch: int) -> bool:
    """Whether a batch of this stream epoch was already committed (replays are skipped)."""
    return bool(commits(spark, root).filter(F.col("epoch") == epoch).limit(1).count())


def read_committed(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All committed rows of ``table`` with their ``batch`` id."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    path = posixpath.join(root, table)
    if not _exists(path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    return rows.join(commits(spark, root).select("batch"), "batch", "left_semi")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest committed batch of each key (one batch replaces a key's earlier rows)."""
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*keys, "batch"], "left_semi")
