"""A table of the latest population per page and country, merged batch by batch.

Each merge appends the batch's own latest rows as one committed batch.  Which
row is the latest doesn't depend on the order of batches, so readers decide it
over all committed ones, and a late batch never replaces newer figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablerank.operators import history
from tablerank.sources import batch_log

TABLE = "current"
SCHEMA = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("country_clean", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("population_numeric", T.LongType()),
        T.StructField("percentage_numeric", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)


def merge(current: DataFrame, root: str, number: int) -> bool:
    """Merge a batch's latest rows into the table at ``root``; False if batch ``number`` is already in it."""
    spark = current.sparkSession
    if batch_log.epoch_committed(spark, root, number):
        return False
    batch = batch_log.new_batch_id(number)
    batch_log.write_part(current, root, TABLE, batch)
    batch_log.commit(spark, root, batch, number)
    return True


def read(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of every page and country over all merged batches."""
    return history.current_population(batch_log.read_committed(spark, root, TABLE, SCHEMA))
