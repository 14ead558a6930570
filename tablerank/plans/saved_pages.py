"""Load a folder of saved HTML pages, in whatever encoding each was saved."""

from __future__ import annotations

import datetime as dt
import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank import schemas
from tablerank.plans.transform import transform_records
from tablerank.session import checkpoint_dir
from tablerank.sources import encodings, pages, sinks
from tablerank.sources.worker import ship_by_value

ship_by_value(encodings)

ROWS = "rows"
SKIPPED = "skipped"
MERGED_TASKS = 16
COLUMNS = ["file_name", *schemas.ENRICHED_VALUE_COLUMNS]


def page_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in ``folder`` that end in ``.html`` or ``.htm``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.{html,htm,HTML,HTM}").load(folder)


def decoded(files: DataFrame) -> DataFrame:
    """``file_name`` and ``html`` of each file that isn't empty.

    Spark reckons every file at 4 MB or more, which gives a task some thirty
    pages.  Every later step would repeat that many tasks, so they are merged here.
    """
    named = files.select(F.col("_metadata.file_name").alias("file_name"), "content")
    tasks = max(4 * files.sparkSession.sparkContext.defaultParallelism, named.rdd.getNumPartitions() // MERGED_TASKS)
    return named.coalesce(tasks).mapInArrow(encodings.decoded_batches, "file_name string, html string")


def load_saved_pages(spark: SparkSession, folder: str, out: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Write the enriched rows of all saved pages to ``out`` and read them back.

    Tables are read whole, without a row limit, and no URL rule applies.
    ``out/rows`` gets one row per valid record and ``out/skipped`` each file
    without rows and the reason: ``empty_file``, ``no_table``, ``no_records``
    or ``no_valid_records``.
    """
    checkpoint_dir(spark)
    files = page_files(spark, folder)
    parsed = pages.parse_pages(decoded(files), key="file_name").checkpoint()
    records = pages.parsed_records(parsed, max_records=None, key="file_name")
    enriched = transform_records(records, as_of=as_of, group="file_name", keys=("file_name",)).select(COLUMNS)
    sinks.publish(enriched, "parquet", posixpath.join(out, ROWS))
    schema = schemas.enriched_schema(COLUMNS)
    loaded = sinks.read_published(spark, "parquet", posixpath.join(out, ROWS), schema)

    filled = records.select("file_name").distinct().withColumn("filled", F.lit(True))
    reason = (
        F.when(F.col("has_table").isNull(), "empty_file")
        .when(~F.col("has_table"), "no_table")
        .when(F.col("filled").isNull(), "no_records")
        .otherwise("no_valid_records")
    )
    # Spark's reader leaves empty files out of the rows, but not out of the list of files.
    names = [(unquote(posixpath.basename(path)),) for path in files.inputFiles()]
    skipped = (
        spark.createDataFrame(names, "file_name string")
        .join(parsed.select("file_name", "has_table"), "file_name", "left")
        .join(filled, "file_name", "left")
        .join(loaded.select("file_name").distinct(), "file_name", "left_anti")
        .select("file_name", reason.alias("reason"))
    )
    sinks.publish(skipped, "parquet", posixpath.join(out, SKIPPED))
    return loaded
