"""Queries that find wrong data: ignored limits, odd figures, unknown names and changed pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.jobs.history import CURRENT_SQL, current_population_upsert
from tablerank.jobs.records import ENRICHED_ROWS_SQL
from tablerank.operators import audits, page_changes, records
from tablerank.sources import tables


def _of_tables(spark: SparkSession, data_dir: str, names: list[str], result) -> DataFrame:
    """``result(name)`` of each table under each other, with ``source_table`` in front."""
    parts = [result(name).select(F.lit(name).alias("source_table"), "*") for name in names]
    return reduce(DataFrame.unionByName, parts)


def run_row_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, rows read beyond its limit and ranks that no row has, for country and place lists."""
    rows = {"scrape_runs": "scraped_rows", "place_runs": "place_rows"}

    def audit(runs: str) -> DataFrame:
        return audits.row_limit_audit(
            tables.read_table(spark, data_dir, runs), tables.read_table(spark, data_dir, rows[runs])
        )

    return _of_tables(spark, data_dir, list(rows), audit)


def cross_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's current population of a country against the median over all pages."""
    return audits.compare_pages(current_population_upsert(spark, data_dir))


def continent_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names without a continent, how often they occur and a likely continent."""
    valid = records.valid_records(tables.scraped_rows(spark, data_dir), group=None)
    return audits.lookup_gaps(valid, tables.country_continents(spark, data_dir))


def page_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, removed or changed between consecutive versions of each country or place list."""

    def changes(name: str) -> DataFrame:
        return page_changes.table_changes(tables.read_table(spark, data_dir, name))

    return _of_tables(spark, data_dir, ["page_snapshots", "place_snapshots"], changes)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the audits return.
# ---------------------------------------------------------------------------


def _row_limit_sql(runs: str, rows: str) -> str:
    return f"""SELECT '{runs}' AS source_table, r.run_id, r.url, r.scraper_version, r.max_records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {rows}) s WHERE s.run_id = r.run_id) AS total_rows,
       (SELECT max(rank) FROM {rows} s WHERE s.run_id = r.run_id) AS last_rank,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {rows}) s
        WHERE s.run_id = r.run_id AND s.rank > r.max_records) AS rows_beyond_limit,
       (SELECT coalesce(greatest(max(rank), 0), 0) - count(DISTINCT rank) FILTER (WHERE rank >= 1)
        FROM {rows} s WHERE s.run_id = r.run_id) AS skipped_ranks
FROM {runs} r"""


RUN_ROW_LIMIT_AUDIT_SQL = f"""{_row_limit_sql("scrape_runs", "scraped_rows")}
UNION ALL
{_row_limit_sql("place_runs", "place_rows")}"""

CROSS_PAGE_CHECK_SQL = f"""{CURRENT_SQL}
SELECT page_url, country_clean, population_numeric, extracted_at,
       count(*) OVER c AS page_count, median(population_numeric) OVER c AS median_population,
       population_numeric / median(population_numeric) OVER c AS ratio
FROM current WINDOW c AS (PARTITION BY country_clean)"""

CONTINENT_LOOKUP_GAPS_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT country_clean, count(*) AS row_count, count(DISTINCT page_url) AS page_count,
       (SELECT CASE WHEN count(DISTINCT continent) = 1 THEN min(continent) END
        FROM country_continents WHERE lower(trim(country)) = lower(trim(country_clean))) AS suggested_continent
FROM valid WHERE country_clean <> '' AND country_clean NOT IN (SELECT country FROM country_continents WHERE country IS NOT NULL)
GROUP BY country_clean"""
