"""A table of enriched rows kept per page run, where writing a run replaces it.

Each write is one committed batch, split into folders by a hash bucket of the
run id, so a table of many small runs still has few, large files.  Readers
keep, for every run, the rows of the latest committed batch that worked on it.
So writing a run again replaces its earlier rows, also when none are left, and
an interrupted write is never visible.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank.sources import batch_log

TABLE = "enriched"
KEYS = "keys"
RUN_BUCKETS = 64


def run_bucket(key: str = "run_id", buckets: int = RUN_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_runs(df: DataFrame, root: str, key: str = "run_id", processed: DataFrame | None = None) -> str:
    """Add ``df``'s runs to the table at ``root``, replacing those runs' earlier rows; returns the batch id.

    ``processed`` lists every run that was worked on, in a column named
    ``key``.  A run in it that has no rows in ``df`` loses its earlier rows.
    """
    spark = df.sparkSession
    batch = batch_log.new_batch_id()
    # Gathered by bucket, a batch has few files; Spark splits buckets that are large.
    tagged = df.withColumn("run_bucket", run_bucket(key)).hint("rebalance", F.col("run_bucket"))
    batch_log.write_part(tagged, root, TABLE, batch, ("run_bucket",))
    keys = spark.read.schema(df.select(key).schema).parquet(posixpath.join(root, TABLE, f"batch={batch}")).select(key)
    if processed is not None:
        keys = keys.union(processed.select(key))
    batch_log.write_part(keys.distinct(), root, KEYS, batch)
    batch_log.commit(spark, root, batch)
    return batch


def read_runs(spark: SparkSession, root: str, schema: T.StructType, key: str = "run_id") -> DataFrame:
    """Current rows: each run's rows from the latest committed batch that worked on it, with ``schema``'s columns."""
    stored = T.StructType(list(schema.fields) + [T.StructField("run_bucket", T.IntegerType())])
    rows = batch_log.read_committed(spark, root, TABLE, stored)
    names = [f.name for f in schema.fields]
    # The commit log is one small record per batch; in a single batch every row is current.
    if batch_log.commits(spark, root).limit(2).count() < 2:
        return rows.select(names)
    keys = batch_log.read_committed(spark, root, KEYS, T.StructType([schema[key]]))
    latest = keys.groupBy(key).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [key, "batch"], "left_semi").select(names)
