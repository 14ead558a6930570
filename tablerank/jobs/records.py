"""Queries over scraped rows: cleaning, parsing, validity, classes and per-run metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablerank import schemas
from tablerank.functions import numeric, text
from tablerank.operators import records
from tablerank.plans.transform import enriched_columns
from tablerank.plans.transform import transform_records as _transform
from tablerank.session import output_folder
from tablerank.sources import run_table, sinks, tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scraped_rows(spark, data_dir)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_records(_raw(spark, data_dir), group=None)


def clean_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped row's population text with all non-digits removed."""
    return _raw(spark, data_dir).select(
        "run_id", "rank", "population", text.clean_digits("population").alias("population_clean")
    )


def clean_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped row's share text without ``%`` and surrounding white space."""
    return _raw(spark, data_dir).select(
        "run_id", "rank", "percentage", text.clean_percent("percentage").alias("percentage_clean")
    )


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped row's country text cut at the first footnote bracket or parenthesis."""
    return _raw(spark, data_dir).select("run_id", "rank", "country", text.clean_name("country").alias("country_clean"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped row's population, share and rank as numbers, null where unparsable."""
    return records.with_clean_columns(_raw(spark, data_dir)).select(
        "run_id", "rank", "population_numeric", "percentage_numeric", "rank_numeric"
    )


def valid_measure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scraped rows whose population is a number above zero."""
    return _valid(spark, data_dir).select(
        "run_id", "page_url", "rank", "country_clean", "population_numeric", "percentage_numeric"
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class of every valid row."""
    return records.with_size_class(_valid(spark, data_dir)).select(
        "run_id", "rank", "population_numeric", "population_category"
    )


def scale_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population of every valid row in millions, two decimals, halves to even."""
    return records.with_millions(_valid(spark, data_dir)).select(
        "run_id", "rank", "population_numeric", "population_millions"
    )


def processing_stamp(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One processing time and its year on every valid row."""
    return records.with_processing_stamp(_valid(spark, data_dir), as_of).select(
        "run_id", "rank", "processed_at", "extraction_year"
    )


def enriched_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The twenty-column enriched table of every page run, as a lazy DataFrame."""
    return _transform(_raw(spark, data_dir), as_of=as_of)


def transform_records(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None, table: str | None = None
) -> DataFrame:
    """The enriched table written per run to ``table`` (replacing runs written before) and read back.

    Without ``table`` a new folder under the shared checkpoint folder is used.
    """
    root = table or output_folder(spark, "enriched")
    run_table.write_runs(enriched_rows(spark, data_dir, as_of), root, processed=_raw(spark, data_dir).select("run_id"))
    return run_table.read_runs(spark, root, schemas.enriched_schema(enriched_columns(["run_id", "page_url"])))


def cumulative_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share of world population down each run's page order."""
    return enriched_rows(spark, data_dir).select(
        "run_id", "rank", "population_numeric", "percentage_numeric", "cumulative_percentage"
    )


def population_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each valid row by population within its run."""
    return enriched_rows(spark, data_dir).select("run_id", "rank", "population_numeric", "relative_rank")


def gap_to_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute population difference from the previous valid row in page order."""
    return enriched_rows(spark, data_dir).select(
        "run_id", "rank", "population_numeric", "population_diff", "population_diff_millions"
    )


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: distinct records read, valid, invalid and without a readable population."""
    from tablerank.operators.aggregates import quality_counts as _counts

    return _counts(records.distinct_rows(_raw(spark, data_dir)))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that fail validation, with the cleaned population and the reason."""
    rows = records.distinct_rows(raw).withColumn("population_clean", text.clean_digits("population"))
    invalid = rows.filter(~numeric.is_valid_population(numeric.parse_population("population_clean")))
    return invalid.withColumn("reason", records.reject_reason("population_clean"))


QUARANTINE = T.StructType(
    list(schemas.SCRAPED_ROWS.fields)
    + [T.StructField("population_clean", T.StringType()), T.StructField("reason", T.StringType())]
)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every distinct scraped row that fails validation, with why, written to its own table and read back.

    Without ``table`` a new folder under the shared checkpoint folder is used;
    writing again to the same table replaces its content.
    """
    root = table or output_folder(spark, "quarantine")
    sinks.publish(rejected_rows(_raw(spark, data_dir)), "parquet", root)
    return sinks.read_published(spark, "parquet", root, QUARANTINE)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return.  Tests run it
# over the same tables, registered as views under their names, and compare.
# ---------------------------------------------------------------------------

# Unicode White_Space characters as an RE2 class.
_WS = r"[\t\n\x0B\x0C\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def typed_rows_sql(source: str) -> str:
    """CTEs ``cleaned`` and ``typed``: raw rows of ``source`` with cleaned text and parsed numbers."""
    return f"""cleaned AS (
  SELECT *,
    regexp_replace(coalesce(population, ''), '[^\\p{{Nd}}]', '', 'g') AS population_clean,
    {_strip_sql("replace(percentage, '%', '')")} AS percentage_clean,
    {_strip_sql("regexp_extract(country, '^([^\\[(]*)', 1)")} AS country_clean
  FROM {source}
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(population_clean, '[0-9]+')
         THEN TRY_CAST(population_clean AS BIGINT) END AS population_numeric,
    CASE WHEN regexp_full_match(percentage_clean, '{_DECIMAL}')
              AND NOT isinf(TRY_CAST(percentage_clean AS DOUBLE))
         THEN TRY_CAST(percentage_clean AS DOUBLE) END AS percentage_numeric,
    rank AS rank_numeric
  FROM cleaned
)"""


def _millions_sql(x: str) -> str:
    return f"round_even(CAST({x} AS DOUBLE) / CAST(1000000 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE)"


SIZE_CLASS_SQL = """CASE WHEN population_numeric <= 10000000 THEN 'Pequeño'
       WHEN population_numeric <= 50000000 THEN 'Mediano'
       WHEN population_numeric <= 100000000 THEN 'Grande'
       WHEN population_numeric <= 500000000 THEN 'Muy Grande'
       ELSE 'Mega Poblado' END"""

# CTEs ending in ``enriched``: distinct valid rows with class, millions and per-run metrics.
ENRICHED_ROWS_SQL = f"""WITH {typed_rows_sql("(SELECT DISTINCT * FROM scraped_rows)")},
valid AS (SELECT * FROM typed WHERE population_numeric > 0),
order_groups AS (
  SELECT run_id, rank, population_numeric,
         LAG(population_numeric) OVER (PARTITION BY run_id ORDER BY rank, population_numeric DESC) AS previous_population
  FROM (SELECT DISTINCT run_id, rank, population_numeric FROM valid)
),
enriched AS (
  SELECT v.*,
    {SIZE_CLASS_SQL} AS population_category,
    {_millions_sql("v.population_numeric")} AS population_millions,
    CASE WHEN v.percentage_numeric IS NOT NULL THEN
      SUM(v.percentage_numeric) OVER (PARTITION BY v.run_id ORDER BY v.rank, v.population_numeric DESC) END
      AS cumulative_percentage,
    DENSE_RANK() OVER (PARTITION BY v.run_id ORDER BY v.population_numeric DESC) AS relative_rank,
    abs(v.population_numeric - g.previous_population) AS population_diff,
    {_millions_sql("abs(v.population_numeric - g.previous_population)")} AS population_diff_millions
  FROM valid v JOIN order_groups g USING (run_id, rank, population_numeric)
)"""

CLEAN_DIGITS_SQL = f"""WITH {typed_rows_sql("scraped_rows")}
SELECT run_id, rank, population, population_clean FROM typed"""

CLEAN_PERCENT_SQL = f"""WITH {typed_rows_sql("scraped_rows")}
SELECT run_id, rank, percentage, percentage_clean FROM typed"""

CLEAN_NAME_SQL = f"""WITH {typed_rows_sql("scraped_rows")}
SELECT run_id, rank, country, country_clean FROM typed"""

COERCE_NUMERIC_SQL = f"""WITH {typed_rows_sql("scraped_rows")}
SELECT run_id, rank, population_numeric, percentage_numeric, rank_numeric FROM typed"""

VALID_MEASURE_FILTER_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, page_url, rank, country_clean, population_numeric, percentage_numeric FROM valid"""

BUCKETIZE_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, rank, population_numeric, population_category FROM enriched"""

SCALE_ROUND_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, rank, population_numeric, population_millions FROM enriched"""

CUMULATIVE_PERCENTAGE_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, rank, population_numeric, percentage_numeric, cumulative_percentage FROM enriched"""

POPULATION_DENSE_RANK_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, rank, population_numeric, relative_rank FROM enriched"""

GAP_TO_PREVIOUS_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, rank, population_numeric, population_diff, population_diff_millions FROM enriched"""


def transform_records_sql(as_of_text: str) -> str:
    """The enriched table, stamped with ``as_of_text`` ('yyyy-MM-dd HH:mm:ss', UTC)."""
    return f"""{ENRICHED_ROWS_SQL}
SELECT run_id, page_url, rank, country, population, percentage, date, source,
       population_clean, percentage_clean, country_clean, population_numeric, percentage_numeric, rank_numeric,
       population_category, '{as_of_text}' AS processed_at, CAST({as_of_text[:4]} AS INTEGER) AS extraction_year,
       population_millions, cumulative_percentage, relative_rank, population_diff, population_diff_millions
FROM enriched"""


QUALITY_COUNTS_SQL = f"""WITH {typed_rows_sql("(SELECT DISTINCT * FROM scraped_rows)")}
SELECT run_id,
       count(*) AS total_records,
       count(*) FILTER (WHERE population_numeric > 0) AS valid_records,
       count(*) - count(*) FILTER (WHERE population_numeric > 0) AS invalid_records,
       count(*) FILTER (WHERE population_numeric IS NULL) AS null_population
FROM typed GROUP BY run_id"""

REJECTED_ROWS_QUARANTINE_SQL = f"""WITH {typed_rows_sql("(SELECT DISTINCT * FROM scraped_rows)")}
SELECT run_id, page_url, rank, country, population, percentage, date, source, extracted_at, ingested_at,
       population_clean,
       CASE WHEN population_clean = '' THEN 'missing'
            WHEN NOT regexp_full_match(population_clean, '[0-9]+') THEN 'not_ascii_digits'
            WHEN TRY_CAST(population_clean AS BIGINT) IS NULL THEN 'too_large'
            ELSE 'not_positive' END AS reason
FROM typed WHERE population_numeric IS NULL OR population_numeric <= 0"""
