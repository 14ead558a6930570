"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

SCRAPE_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("max_records", T.IntegerType()),
        T.StructField("output_formats", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("extraction_seconds", T.DoubleType()),
        T.StructField("transformation_seconds", T.DoubleType()),
        T.StructField("scraper_version", T.StringType()),
    ]
)

SCRAPED_ROWS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("percentage", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

COUNTRY_CONTINENTS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLES = {
    "page_snapshots": PAGE_SNAPSHOTS,
    "scrape_runs": SCRAPE_RUNS,
    "scraped_rows": SCRAPED_ROWS,
    "country_continents": COUNTRY_CONTINENTS,
    "export_files": EXPORT_FILES,
    "place_snapshots": PAGE_SNAPSHOTS,
    "place_runs": SCRAPE_RUNS,
    "place_rows": SCRAPED_ROWS,
}

RAW_COLUMNS = [f.name for f in SCRAPED_ROWS.fields]

# The enriched table: raw record columns, cleaned text, numbers, class, stamp
# and per-run metrics, in output order.
ENRICHED_VALUE_COLUMNS = [
    "rank",
    "country",
    "population",
    "percentage",
    "date",
    "source",
    "population_clean",
    "percentage_clean",
    "country_clean",
    "population_numeric",
    "percentage_numeric",
    "rank_numeric",
    "population_category",
    "processed_at",
    "extraction_year",
    "population_millions",
    "cumulative_percentage",
    "relative_rank",
    "population_diff",
    "population_diff_millions",
]

ENRICHED_TYPES = {
    "run_id": T.LongType(),
    "snapshot_id": T.LongType(),
    "file_name": T.StringType(),
    "page_url": T.StringType(),
    "url": T.StringType(),
    "rank": T.LongType(),
    "country": T.StringType(),
    "population": T.StringType(),
    "percentage": T.StringType(),
    "date": T.StringType(),
    "source": T.StringType(),
    "population_clean": T.StringType(),
    "percentage_clean": T.StringType(),
    "country_clean": T.StringType(),
    "population_numeric": T.LongType(),
    "percentage_numeric": T.DoubleType(),
    "rank_numeric": T.LongType(),
    "population_category": T.StringType(),
    "processed_at": T.StringType(),
    "extraction_year": T.IntegerType(),
    "population_millions": T.DoubleType(),
    "cumulative_percentage": T.DoubleType(),
    "relative_rank": T.LongType(),
    "population_diff": T.LongType(),
    "population_diff_millions": T.DoubleType(),
}


def enriched_schema(columns: list[str]) -> T.StructType:
    """Schema of an enriched table holding ``columns`` in that order."""
    return T.StructType([T.StructField(c, ENRICHED_TYPES[c]) for c in columns])


# A typed record of the dashboard's input, as found in export files.
VIEW_RECORD = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("country_clean", T.StringType()),
        T.StructField("population_numeric", T.LongType()),
        T.StructField("percentage_numeric", T.DoubleType()),
        T.StructField("population_millions", T.DoubleType()),
        T.StructField("population_category", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)
VIEW_RECORD_COLUMNS = [f.name for f in VIEW_RECORD.fields]
