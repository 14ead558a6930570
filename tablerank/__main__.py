"""Command line: run the scrape job over stored page snapshots.

    python -m tablerank --tables DIR --out DIR [--formats csv,excel,json] [--max-records 50]

Reads ``page_snapshots.parquet`` and ``country_continents.parquet`` from
``--tables``, extracts and enriches every page's table, writes the enriched
rows once per format under ``--out/<format>``, and writes the per-snapshot
status, the report and the dashboard selection (built from the CSV output) as
Parquet under ``--out``.  The Spark session's settings (master, memory,
``spark.checkpoint.dir``) are used as they are.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablerank.plans import etl
from tablerank.presets import DEFAULT_MAX_RECORDS
from tablerank.sources import sinks, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablerank", description="Extract, rank and export stored population tables.")
    parser.add_argument("--tables", required=True, help="folder holding page_snapshots.parquet and country_continents.parquet")
    parser.add_argument("--out", required=True, help="folder for the outputs")
    parser.add_argument("--formats", default="csv,excel,json", help="comma-separated: csv, excel, json, parquet")
    parser.add_argument("--max-records", type=int, default=DEFAULT_MAX_RECORDS, help="rows kept per page table; 0 for all")
    parser.add_argument("--as-of", default=None, help="processing time stamped on every row (ISO format, UTC); default now")
    args = parser.parse_args(argv)

    formats = sinks.check_formats([f for f in args.formats.split(",") if f])
    spark = SparkSession.builder.appName("tablerank").getOrCreate()
    etl.cli_main_run(
        tables.page_snapshots(spark, args.tables),
        tables.country_continents(spark, args.tables),
        args.out,
        formats,
        args.as_of,
        args.max_records or None,
    )


if __name__ == "__main__":
    main()
