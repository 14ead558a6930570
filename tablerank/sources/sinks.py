"""Writers for the enriched table: CSV, JSON records, Parquet and workbooks.

CSV, JSON and Parquet use Spark's file writers (one part file per task);
workbooks go through a Python data source that publishes only committed task
attempts.  :func:`publish` writes any format to a new version folder and then
switches a small manifest to it, so writing again to the same place replaces
what readers see, atomically, and the library never deletes earlier output.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerank.presets import EXPORT_FORMATS
from tablerank.sources import split_files, workbook, workbook_source
from tablerank.sources.worker import ship_by_value

BOM = "\ufeff"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


class UnknownFormat(ValueError):
    """An export format other than csv, excel, json or parquet was requested."""


# -- CSV ------------------------------------------------------------------------

def write_csv(df: DataFrame, path: str) -> None:
    """CSV part files with a header and a UTF-8 byte-order mark, into the new folder ``path``.

    The mark is carried by the first header name, so every part file starts
    with it; quotes inside fields are doubled, nulls are empty fields and empty
    strings are written as ``""``.
    """
    first = df.columns[0]
    df.withColumnRenamed(first, BOM + first).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the given column names and types."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    # The reader turns a field equal to ``nullValue`` into null, and ``""`` into
    # the empty value; a marker no text holds keeps the two apart, so unquoted
    # empty fields come back null and quoted ones as empty strings.
    options["nullValue"] = "\u0000"
    return spark.read.schema(schema).options(**options).option("multiLine", "true").option("mode", "FAILFAST").csv(path)


# -- JSON -----------------------------------------------------------------------

def write_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """One JSON object per line with every key, nulls included; non-ASCII text unescaped.

    Every record names all columns, so ``compression="gzip"`` makes the files
    many times smaller; :func:`read_json` reads either kind.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path, compression=compression)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# -- Parquet --------------------------------------------------------------------

def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# -- workbooks --------------------------------------------------------------------

from tablerank.sources.workbook_source import WorkbookDataSource, filesystem

ship_by_value(workbook)
ship_by_value(workbook_source)


def write_workbooks(
    df: DataFrame, path: str, by: str | None = None, rows_per_workbook: int = workbook.MAX_SHEET_ROWS - 1
) -> None:
    """Workbooks of one sheet (header row, no index) into the new folder ``path``.

    A task writes one workbook per ``rows_per_workbook`` rows, so no sheet
    exceeds the format's row limit.  With ``by``, each value of that column gets
    workbooks of its own in a sub-folder ``<by>=<value>``, without the column.
    """
    if by:
        write_by_value(df, "excel", path, by, rows_per_workbook)
        return
    df.sparkSession.dataSource.register(WorkbookDataSource)
    (
        df.write.format(WorkbookDataSource.name())
        .mode("append")
        .option("path", path)
        .option("rowsPerWorkbook", str(rows_per_workbook))
        .save()
    )


def workbook_files(path: str) -> list[str]:
    """Workbooks directly inside folder ``path``."""
    fs, root = filesystem(path)
    infos = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    prefix = path.rstrip("/")
    return sorted(f"{prefix}/{i.base_name}" for i in infos if i.is_file and i.base_name.endswith(".xlsx"))


WORKBOOK_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("line", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


def read_workbook_rows(files: DataFrame) -> DataFrame:
    """``(path, content)`` workbooks -> ``(path, header, line, fields)`` text rows of the first sheet."""
    return files.select("path", "content").mapInArrow(workbook.workbook_arrow_batches, WORKBOOK_ROWS)


def typed_by_header(rows: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Match text fields to ``schema`` names through each row's header and cast them."""

    def field(name: str, dtype: T.DataType):
        pos = F.array_position(F.col("header"), F.lit(name))
        text = F.get(F.col("fields"), (pos - 1).cast("int"))
        if isinstance(dtype, T.StringType):
            return text.alias(name)
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            whole = F.regexp_replace(text, r"\.0+$", "")
            return whole.try_cast(dtype).alias(name)
        return text.try_cast(dtype).alias(name)

    return rows.select(*keep, *[field(f.name, f.dataType) for f in schema.fields])


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the workbooks in folder ``path`` with ``schema``."""
    files = workbook_files(path)
    if not files:
        return spark.createDataFrame([], schema)
    content = spark.read.format("binaryFile").load(files)
    return typed_by_header(read_workbook_rows(content), schema)


# -- all formats -------------------------------------------------------------------

#: A task holds a text file of one value until it is complete.
TEXT_FILE_ROWS = 1 << 17
WRITERS = {"csv": write_csv, "excel": write_workbooks, "json": write_json, "parquet": write_parquet}
READERS = {"csv": read_csv, "excel": read_workbooks, "json": read_json, "parquet": read_parquet}


def write_by_value(df: DataFrame, fmt: str, path: str, by: str, rows_per_file: int = workbook.MAX_SHEET_ROWS - 1) -> None:
    """Write ``df`` in ``fmt`` into the new folder ``path``, with a sub-folder ``<by>=<value>`` for each value of ``by``.

    Its files hold the other columns, as the writer of the format has them.
    """
    names = [c for c in df.columns if c != by]
    header = []
    if fmt == "csv":
        header = [BOM + names[0], *names[1:]]
        line = F.to_csv(F.struct(*names), CSV_OPTIONS)
    elif fmt == "json":
        line = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    if fmt in ("csv", "json"):
        df = df.select(F.concat(line, F.lit("\n")).alias("line"), by)
        rows_per_file = min(rows_per_file, TEXT_FILE_ROWS)
    split_files.write_split(df.select(*(c for c in df.columns if c != by), by), fmt, path, by, header, rows_per_file)


def check_formats(formats: Sequence[str]) -> list[str]:
    """Distinct requested formats in order; unknown names fail before anything is written."""
    unknown = [f for f in formats if f not in EXPORT_FORMATS]
    if unknown:
        raise UnknownFormat("unknown export format: " + ", ".join(unknown))
    return list(dict.fromkeys(formats))


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    WRITERS[check_formats([fmt])[0]](df, path)


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    return READERS[check_formats([fmt])[0]](spark, path, schema)


# -- published outputs ------------------------------------------------------------

MANIFEST = "_CURRENT"


def publish(df: DataFrame, fmt: str, path: str, **options: str) -> str:
    """Write ``df`` in ``fmt`` to a new version folder under ``path`` and make it current.

    ``options`` are those of the format's writer.

    The manifest ``path/_CURRENT`` is replaced only after the write succeeded,
    so readers see either the previous output or the complete new one.
    Earlier versions stay on disk until an operator removes them.
    """
    fmt = check_formats([fmt])[0]
    version = f"v-{uuid.uuid4().hex}"
    WRITERS[fmt](df, posixpath.join(path, version), **options)
    fs, root = filesystem(path)
    fs.create_dir(root, recursive=True)
    tmp = posixpath.join(root, f"{MANIFEST}.{version}")
    with fs.open_output_stream(tmp) as out:
        out.write(json.dumps({"version": version, "format": fmt}).encode())
    fs.move(tmp, posixpath.join(root, MANIFEST))
    return posixpath.join(path, version)


def current_version(path: str) -> str | None:
    """Folder of the version ``path``'s manifest names, or None before the first write."""
    fs, root = filesystem(path)
    manifest = posixpath.join(root, MANIFEST)
    if fs.get_file_info(manifest).type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(manifest) as f:
        return posixpath.join(path, json.loads(f.read().decode())["version"])


def read_published(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    """The current output of ``path`` read back with ``schema``."""
    folder = current_version(path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return read_format(spark, fmt, folder, schema)
