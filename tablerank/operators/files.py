"""Landed export files -> dashboard selections and an incrementally loaded records table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank import schemas
from tablerank.functions import numeric
from tablerank.operators import lookup, views
from tablerank.presets import DEFAULT_TOP_N
from tablerank.sources import batch_log, delimited, exports, landed_parquet, sinks, workbook

TEXT_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("line", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

REJECTED = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])


def _has(name: str) -> Column:
    return F.array_contains(F.col("header"), F.lit(name))


def text_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of every readable file as ``(path, header, line, fields)``, plus rejected files.

    The reader is chosen by suffix: ``.csv`` as CSV, ``.xlsx`` as a workbook,
    ``.parquet`` as Parquet.  Other suffixes, empty files and unreadable files
    (including legacy binary ``.xls`` workbooks) are rejected with a reason.
    """
    suffix = exports.file_suffix("path")
    reader = exports.reader_for(suffix)
    tagged = files.withColumn("_reader", reader)
    unsupported = tagged.filter(F.col("_reader").isNull()).select(
        "path", F.lit(exports.UNSUPPORTED_SUFFIX).alias("reason")
    )
    legacy = tagged.filter(suffix == ".xls").select("path", F.lit(exports.UNPARSABLE).alias("reason"))
    binary = tagged.filter((suffix == ".xlsx") | (suffix == ".parquet"))
    parquet_rows, parquet_rejected = landed_parquet.text_rows(binary.filter((suffix == ".parquet") & (F.col("length") > 0)))
    empty_binary = binary.filter(F.col("length") == 0).select("path", F.lit(exports.EMPTY).alias("reason"))
    binary = binary.filter((suffix == ".xlsx") & (F.col("length") > 0)).select("path", "content")
    damaged = binary.mapInArrow(workbook.readable_files(False), binary.schema).select(
        "path", F.lit(exports.UNPARSABLE).alias("reason")
    )
    binary = binary.mapInArrow(workbook.readable_files(True), binary.schema)

    split = exports.split_csv_files(tagged.filter(F.col("_reader") == "csv"))
    csv_files = split.filter(F.col("line").isNull())
    csv_rejected = csv_files.filter(F.col("status") != delimited.OK).select(
        "path",
        F.when(F.col("status") == delimited.EMPTY, F.lit(exports.EMPTY)).otherwise(F.lit(exports.UNPARSABLE)).alias(
            "reason"
        ),
    )
    csv_rows = split.filter(F.col("line").isNotNull()).select("path", "header", "line", "fields")

    book_rows = sinks.read_workbook_rows(binary)
    rows = csv_rows.unionByName(book_rows).unionByName(parquet_rows)
    rejected = unsupported.unionByName(legacy).unionByName(empty_binary).unionByName(damaged).unionByName(csv_rejected)
    rejected = rejected.unionByName(parquet_rejected.select("path", F.lit(exports.UNPARSABLE).alias("reason")))
    return rows, rejected


def dashboard_from_files(
    files: DataFrame, lookup_table: DataFrame, top_n: int = DEFAULT_TOP_N
) -> tuple[DataFrame, DataFrame]:
    """Dashboard selections straight from landed files, and the files rejected with why.

    Files lacking a required column are rejected.  ``continent`` comes from the
    file when it has that column, else from the lookup; ``population_millions``
    likewise from the file, else derived.  Each file is one selection: its
    ``top_n`` largest rows (nulls last, then file line).
    """
    rows, rejected = text_rows(files)
    missing = exports.missing_columns(F.col("header"))
    usable = rows.filter(F.size(missing) == 0)
    missing_files = rows.filter(F.size(missing) > 0).select("path").distinct().select(
        "path", F.lit(exports.MISSING_COLUMNS).alias("reason")
    )
    typed = usable.select(
        "path",
        "line",
        _has("continent").alias("_has_continent"),
        _has("population_millions").alias("_has_millions"),
        *exports.typed_view_record(exports.csv_field),
    )
    typed = typed.withColumn(
        "population_millions",
        F.when(F.col("_has_millions"), F.col("population_millions")).otherwise(numeric.millions("population_numeric")),
    )
    from_lookup = lookup.with_continent(
        typed.withColumnRenamed("continent", "_file_continent"), lookup_table
    )
    typed = from_lookup.withColumn(
        "continent", F.when(F.col("_has_continent"), F.col("_file_continent")).otherwise(F.col("continent"))
    )
    selected = _top_by_line(typed, top_n)
    selection = views.with_selection_metrics(selected, ["path"])
    out = selection.select(
        "path",
        "position",
        "country_clean",
        "continent",
        "population_numeric",
        "population_millions",
        "share_of_selection",
        "cumulative_pop",
    )
    return out, rejected.unionByName(missing_files)


def _top_by_line(df: DataFrame, top_n: int) -> DataFrame:
    """First ``top_n`` rows per file: largest population first (nulls last), then file line."""
    win = Window.partitionBy("path").orderBy(F.col("population_numeric").desc_nulls_last(), F.col("line").asc())
    return df.withColumn("position", F.row_number().over(win).cast("long")).filter(F.col("position") <= top_n)


# -- incremental ingest ------------------------------------------------------------

FILE_ENTRIES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
RECORDS = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line", T.LongType())] + list(schemas.VIEW_RECORD.fields)
)


def ingest_export_files(spark: SparkSession, files: DataFrame, table: str) -> dict[str, int]:
    """Load landed files not loaded before into the records table at ``table``.

    A file counts as loaded once its (path, modification_time) is committed;
    a new modification time replaces that path's rows.  Rows, the file list
    (with a reason for rejected files) and the commit are written in that
    order, so an interrupted run leaves nothing visible and is simply redone.
    Returns how many files were new.
    """
    seen = batch_log.read_committed(spark, table, "files", FILE_ENTRIES).select("path", "modification_time")
    new = files.join(seen, ["path", "modification_time"], "left_anti")
    new_files = new.select("path", "modification_time").cache()
    try:
        n_new = new_files.count()
        if n_new == 0:
            return {"new_files": 0}
        rows, rejected = exports.ingest_candidates(new)
        batch = batch_log.new_batch_id()
        batch_log.write_part(rows, table, "records", batch)
        entries = new_files.join(rejected, "path", "left")
        batch_log.write_part(entries, table, "files", batch)
        batch_log.commit(spark, table, batch)
        return {"new_files": n_new}
    finally:
        new_files.unpersist()


def ingested_records(spark: SparkSession, table: str) -> DataFrame:
    """Current records: for each path, the rows of its latest committed version."""
    files = batch_log.read_committed(spark, table, "files", FILE_ENTRIES)
    latest = batch_log.latest_per_key(files, ["path"]).select("path", "batch")
    rows = batch_log.read_committed(spark, table, "records", RECORDS)
    return rows.join(latest, ["path", "batch"], "left_semi").drop("batch")


def rejected_files(spark: SparkSession, table: str) -> DataFrame:
    """Files of the latest version of each path that were rejected, with the reason."""
    files = batch_log.read_committed(spark, table, "files", FILE_ENTRIES)
    return batch_log.latest_per_key(files, ["path"]).filter(F.col("reason").isNotNull()).select(
        "path", "modification_time", "reason"
    )
