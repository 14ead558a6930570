"""Read Parquet files that landed as bytes in a table.

The bytes go to files in the shared folder, one sub-folder for each schema
among them, and Spark's own reader takes them from there.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank.session import output_folder
from tablerank.sources import workbook_source
from tablerank.sources.worker import ship_by_value

ship_by_value(workbook_source)

ROWS = "path string, header array<string>, line long, fields array<string>"


def _land(files: DataFrame, folder: str) -> DataFrame:
    """``path``, the ``name`` of its copy and the ``kind`` of its schema, null if the file can't be read."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        fs, root = workbook_source.filesystem(folder)
        for batch in batches:
            names, kinds = [], []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                names.append(hashlib.sha256(path.encode()).hexdigest() + ".parquet")
                try:
                    schema = pq.read_schema(pa.BufferReader(content or b""))  # the footer only
                except (pa.ArrowException, OSError):
                    kinds.append(None)
                    continue
                kinds.append(hashlib.sha256(schema.to_string(show_schema_metadata=False).encode()).hexdigest()[:16])
                target = posixpath.join(root, kinds[-1])
                fs.create_dir(target, recursive=True)
                with fs.open_output_stream(posixpath.join(target, names[-1])) as out:
                    out.write(content)
            columns = [batch.column("path"), pa.array(names, pa.string()), pa.array(kinds, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "name", "kind"])

    return files.select("path", "content").mapInArrow(copy, "path string, name string, kind string").checkpoint()


def _text(field: T.StructField) -> Column:
    """The value as text, whole numbers without an exponent."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        whole = column.try_cast("long")
        return F.when(column == whole, whole.cast("string")).otherwise(column.cast("string"))
    return column.cast("string")


def text_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``(path, content)`` Parquet files as ``(path, header, line, fields)``, and the ``path`` of unreadable ones.

    ``line`` counts the rows of a file from 1.
    """
    spark = files.sparkSession
    folder = output_folder(spark, "landed_parquet")
    landed = _land(files, folder)
    kinds = [r["kind"] for r in landed.select("kind").filter("kind IS NOT NULL").distinct().collect()]  # one per schema
    found = [spark.createDataFrame([], ROWS)]
    for kind in kinds:
        stored = spark.read.parquet(posixpath.join(folder, kind))
        rows = stored.select(
            F.col("_metadata.file_name").alias("name"),
            F.array(*(F.lit(c) for c in stored.columns)).alias("header"),
            (F.col("_metadata.row_index") + 1).alias("line"),
            F.array(*(_text(f) for f in stored.schema.fields)).alias("fields"),
        )
        found.append(rows.join(landed.select("name", "path").distinct(), "name").select("path", "header", "line", "fields"))
    return reduce(DataFrame.unionByName, found), landed.filter("kind IS NULL").select("path")
