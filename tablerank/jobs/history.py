"""Queries over runs, snapshots and history: URL rules, metadata, versions, current figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.functions import urls
from tablerank.jobs.records import ENRICHED_ROWS_SQL, typed_rows_sql
from tablerank.operators import history, ordered, records
from tablerank.session import checkpoint_dir, output_folder
from tablerank.sources import current_table, tables


def url_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's URL checked with the lenient rule: HTTPS and an allowed domain in the authority."""
    reason = urls.substring_domain_reason("url")
    return tables.scrape_runs(spark, data_dir).select(
        "run_id", "url", reason.isNull().alias("allowed"), reason.alias("reason")
    )


def url_host_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's URL checked with the strict rule: HTTPS and an allowed host or subdomain."""
    reason = urls.host_domain_reason("url")
    return tables.scrape_runs(spark, data_dir).select(
        "run_id",
        "url",
        F.when(urls.is_https("url"), urls.host("url")).alias("host"),
        reason.isNull().alias("allowed"),
        reason.alias("reason"),
    )


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: stored metadata, record counts, URL check and whether rows exceed the limit."""
    from tablerank.operators.aggregates import quality_counts

    raw = tables.scraped_rows(spark, data_dir)
    counts = quality_counts(records.distinct_rows(raw)).drop("null_population")
    top_rank = raw.groupBy("run_id").agg(F.max("rank").alias("_max_rank"))
    runs = tables.scrape_runs(spark, data_dir)
    joined = runs.join(counts, "run_id", "left").join(top_rank, "run_id", "left")
    return joined.select(
        "run_id",
        "status",
        "started_at",
        "extraction_seconds",
        "transformation_seconds",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_records", "valid_records", "invalid_records")],
        urls.substring_domain_reason("url").isNull().alias("url_allowed"),
        F.coalesce(
            F.col("max_records").isNotNull() & (F.col("_max_rank") > F.col("max_records")), F.lit(False)
        ).alias("over_limit"),
    )


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages whose HTML repeats an earlier fetch of the same URL."""
    return history.snapshot_versions(tables.page_snapshots(spark, data_dir))


def latest_snapshot_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each URL, the most recent successful stored page."""
    return history.latest_snapshots(tables.page_snapshots(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_records(tables.scraped_rows(spark, data_dir), group=None)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_population(records.with_clean_columns(records.valid_raw(tables.scraped_rows(spark, data_dir))))


def current_population_upsert(
    spark: SparkSession, data_dir: str, table: str | None = None, batch: int | None = None
) -> DataFrame:
    """Per page and country, the latest valid population seen, merged into ``table``.

    ``batch`` numbers the rows in ``data_dir``; a batch that ``table`` already
    holds is not merged again.  Without a number the figures themselves name
    the batch, so new ones are always merged and equal ones only once.  Without
    ``table`` a new folder under the shared checkpoint folder is used.
    """
    root = table or output_folder(spark, "current_population")
    current = _current(spark, data_dir)
    if batch is None and table:
        checkpoint_dir(spark)
        current = current.checkpoint()
        batch = (current.agg(F.bit_xor(F.xxhash64(*current.columns))).first()[0] or 0) % 2**62
    current_table.merge(current, root, batch or 0)
    return current_table.read(spark, root)


def country_population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and country, population reported by each run in time order with the change."""
    return history.population_history(records.with_clean_columns(records.valid_raw(tables.scraped_rows(spark, data_dir))))


def whole_table_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank, running total and gap over the whole current table as one group."""
    current = _current(spark, data_dir).select("page_url", "country_clean", "population_numeric")
    return ordered.global_size_metrics(current, "population_numeric", ["page_url", "country_clean"])


def approx_population_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per page URL, approximate quartiles of valid populations across all runs.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a URL holding a large share of the rows costs no more memory
    than any other; rank error is at most ``1/accuracy`` of the group.
    """
    valid = _valid(spark, data_dir)
    qs = F.percentile_approx("population_numeric", [0.25, 0.5, 0.75], accuracy)
    out = valid.groupBy("page_url").agg(F.count(F.lit(1)).alias("row_count"), qs.alias("_q"))
    return out.select(
        "page_url",
        "row_count",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
    )


def approx_distinct_countries(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per page URL, an estimate of the number of distinct cleaned country names."""
    valid = _valid(spark, data_dir).filter(F.col("country_clean").isNotNull())
    return valid.groupBy("page_url").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("country_clean", rsd).alias("distinct_countries"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the run, snapshot and history queries return.
# ---------------------------------------------------------------------------

_AUTHORITY_SQL = "regexp_extract(url, '^[^/]*//([^/?#]*)', 1)"
_HOST_SQL = f"lower(regexp_replace(regexp_replace({_AUTHORITY_SQL}, '^.*@', ''), ':[0-9]*$', ''))"
_LENIENT_REASON_SQL = f"""CASE WHEN NOT starts_with(url, 'https://') THEN 'not_https'
       WHEN NOT (contains({_AUTHORITY_SQL}, 'atlaswiki.example') OR contains({_AUTHORITY_SQL}, 'en.atlaswiki.example'))
         THEN 'domain_not_allowed' END"""
_STRICT_REASON_SQL = f"""CASE WHEN NOT starts_with(url, 'https://') THEN 'not_https'
       WHEN NOT ({_HOST_SQL} IN ('atlaswiki.example', 'en.atlaswiki.example')
                 OR ends_with({_HOST_SQL}, '.atlaswiki.example') OR ends_with({_HOST_SQL}, '.en.atlaswiki.example'))
         THEN 'domain_not_allowed' END"""

URL_ALLOWLIST_SQL = f"""SELECT run_id, url, ({_LENIENT_REASON_SQL}) IS NULL AS allowed, {_LENIENT_REASON_SQL} AS reason
FROM scrape_runs"""

URL_HOST_ALLOWLIST_SQL = f"""SELECT run_id, url, CASE WHEN starts_with(url, 'https://') THEN {_HOST_SQL} END AS host,
       ({_STRICT_REASON_SQL}) IS NULL AS allowed, {_STRICT_REASON_SQL} AS reason
FROM scrape_runs"""

RUN_METADATA_SQL = f"""WITH {typed_rows_sql("(SELECT DISTINCT * FROM scraped_rows)")},
counts AS (
  SELECT run_id, count(*) AS total_records, count(*) FILTER (WHERE population_numeric > 0) AS valid_records,
         max(rank) AS max_rank
  FROM typed GROUP BY run_id
)
SELECT r.run_id, r.status, r.started_at, r.extraction_seconds, r.transformation_seconds,
       coalesce(c.total_records, 0) AS total_records, coalesce(c.valid_records, 0) AS valid_records,
       coalesce(c.total_records - c.valid_records, 0) AS invalid_records,
       ({_LENIENT_REASON_SQL.replace("url", "r.url")}) IS NULL AS url_allowed,
       coalesce(r.max_records IS NOT NULL AND c.max_rank > r.max_records, false) AS over_limit
FROM scrape_runs r LEFT JOIN counts c USING (run_id)"""

SNAPSHOT_DEDUP_SQL = """SELECT snapshot_id, url,
       first_value(snapshot_id) OVER version AS canonical_snapshot_id,
       snapshot_id <> first_value(snapshot_id) OVER version AS is_duplicate,
       count(*) OVER (PARTITION BY url, html) AS version_count
FROM page_snapshots WHERE html IS NOT NULL
WINDOW version AS (PARTITION BY url, html ORDER BY fetched_at, snapshot_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

LATEST_SNAPSHOT_PER_URL_SQL = """SELECT url, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
       max(fetched_at) AS fetched_at, count(*) AS snapshot_count
FROM page_snapshots WHERE http_status = 200 AND html IS NOT NULL GROUP BY url"""

# CTE ``current``: the latest valid named row per page and country.
CURRENT_SQL = f"""{ENRICHED_ROWS_SQL},
current AS (
  SELECT page_url, country_clean, run_id, rank, population_numeric, percentage_numeric, extracted_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY page_url, country_clean
      ORDER BY extracted_at DESC, run_id DESC, rank, population_numeric DESC, percentage_numeric DESC NULLS LAST) AS pick
    FROM valid WHERE country_clean IS NOT NULL AND country_clean <> ''
  ) WHERE pick = 1
)"""

CURRENT_POPULATION_UPSERT_SQL = f"""{CURRENT_SQL}
SELECT * FROM current"""

COUNTRY_POPULATION_HISTORY_SQL = f"""{ENRICHED_ROWS_SQL},
per_run AS (
  SELECT page_url, country_clean, run_id,
         arg_min(population_numeric, (rank, -population_numeric, extracted_at)) AS population_numeric,
         arg_min(extracted_at, (rank, -population_numeric, extracted_at)) AS extracted_at
  FROM valid WHERE country_clean IS NOT NULL AND country_clean <> ''
  GROUP BY page_url, country_clean, run_id
)
SELECT page_url, country_clean, run_id, extracted_at, population_numeric,
       LAG(population_numeric) OVER w AS previous_population,
       population_numeric - LAG(population_numeric) OVER w AS change
FROM per_run
WINDOW w AS (PARTITION BY page_url, country_clean ORDER BY extracted_at, run_id)"""

WHOLE_TABLE_RUNNING_METRICS_SQL = f"""{CURRENT_SQL}
SELECT page_url, country_clean, population_numeric,
       DENSE_RANK() OVER (ORDER BY population_numeric DESC) AS global_dense_rank,
       CAST(sum(population_numeric) OVER (ORDER BY population_numeric DESC, page_url, country_clean
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS running_population,
       LAG(population_numeric) OVER (ORDER BY population_numeric DESC, page_url, country_clean)
         - population_numeric AS gap_to_previous
FROM current"""
