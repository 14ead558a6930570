"""Report queries per page run: statistics, totals, shares, leader, classes, display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.functions import display
from tablerank.jobs.records import ENRICHED_ROWS_SQL, enriched_rows
from tablerank.operators import aggregates, metrics, views
from tablerank.plans.transform import transform_records
from tablerank.sources import tables
from tablerank.presets import DEFAULT_HEAD_ROWS


def _enriched_and_hot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """The enriched rows and the oversized runs (or None), found by one cheap count used for both."""
    raw = tables.scraped_rows(spark, data_dir)
    hot, tasks = metrics.group_sizes(raw, "run_id")
    return transform_records(raw, hot_rows=None, hot=hot, tasks=tasks), hot


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics of population, share and millions per run."""
    enriched, hot = _enriched_and_hot(spark, data_dir)
    return aggregates.summary_statistics(enriched, hot=hot)


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean and count of valid rows per run."""
    return aggregates.kpi_totals(enriched_rows(spark, data_dir))


def top_k_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined share of the first ten rows in page order and in size order, per run."""
    enriched, hot = _enriched_and_hot(spark, data_dir)
    return aggregates.top_k_share(enriched, hot=hot)


def leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid row of each run in page order."""
    return aggregates.leader(enriched_rows(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per size class and run, empty classes included."""
    return aggregates.category_distribution(enriched_rows(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report figures of every run."""
    enriched, hot = _enriched_and_hot(spark, data_dir)
    return aggregates.analysis_report(enriched, hot=hot)


def display_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched row under the report's display names: rank, name, millions, share, class."""
    return enriched_rows(spark, data_dir).select("run_id", *views.display_columns())


def head_n(spark: SparkSession, data_dir: str, n: int = DEFAULT_HEAD_ROWS) -> DataFrame:
    """The report's top table per run: the first n valid rows in page order under display names."""
    top = aggregates.head_rows(enriched_rows(spark, data_dir), n)
    return top.select("run_id", "position", *views.display_columns())


def format_report(report: DataFrame, group: str = "run_id") -> DataFrame:
    """Headline report figures as display text."""
    return report.select(
        group,
        display.billions_text(F.col("total_population")).alias("total_text"),
        display.millions_text(F.col("mean_population")).alias("mean_text"),
        display.percent_text(F.col("top10_share")).alias("top10_text"),
        display.grouped_integer(F.col("total_population")).alias("total_grouped"),
        display.fixed(F.col("leader_millions"), 2).alias("leader_text"),
    )


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's headline figures as text, per run."""
    return format_report(analysis_report(spark, data_dir))


def kpi_card_text(kpis: DataFrame, group: str = "run_id") -> DataFrame:
    """The four dashboard cards as text, from totals and the top-ten share by size."""
    return kpis.select(
        group,
        display.billions_text(F.col("total_population")).alias("total_card"),
        F.concat(F.lit("En "), F.col("country_count").cast("string"), F.lit(" países")).alias("subtitle"),
        display.millions_text(F.col("mean_population")).alias("mean_card"),
        display.percent_text(F.col("share_size_order")).alias("top10_card"),
        F.col("country_count").cast("string").alias("count_card"),
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards per run: total, mean, top-ten share by size, count."""
    enriched, hot = _enriched_and_hot(spark, data_dir)
    return kpi_card_text(aggregates.kpi_figures(enriched, hot=hot))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the report queries return.
# ---------------------------------------------------------------------------


_STAT_COLUMNS = ("population_numeric", "percentage_numeric", "population_millions")


def _stat_select(name: str, expr: str) -> str:
    values = ", ".join(f"CAST({expr.format(c=c)} AS DOUBLE) AS {c}" for c in _STAT_COLUMNS)
    return f"SELECT run_id, '{name}' AS statistic, {values} FROM enriched GROUP BY run_id"


SUMMARY_STATISTICS_SQL = f"""{ENRICHED_ROWS_SQL}
""" + "\nUNION ALL\n".join(
    _stat_select(name, expr)
    for name, expr in (
        ("count", "count({c})"),
        ("mean", "avg(CAST({c} AS DOUBLE))"),
        ("std", "stddev_samp(CAST({c} AS DOUBLE))"),
        ("min", "min({c})"),
        ("25%", "quantile_cont(CAST({c} AS DOUBLE), 0.25)"),
        ("50%", "quantile_cont(CAST({c} AS DOUBLE), 0.5)"),
        ("75%", "quantile_cont(CAST({c} AS DOUBLE), 0.75)"),
        ("max", "max({c})"),
    )
)

# CTE ``ordered``: enriched rows with their positions in page order and in size order.
_ORDERED_SQL = f"""{ENRICHED_ROWS_SQL},
ordered AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY run_id
      ORDER BY rank, population_numeric DESC, percentage_numeric DESC NULLS LAST, country_clean NULLS LAST) AS page_pos,
    ROW_NUMBER() OVER (PARTITION BY run_id
      ORDER BY population_numeric DESC, rank, percentage_numeric DESC NULLS LAST) AS size_pos
  FROM enriched
)"""

KPI_TOTALS_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, CAST(sum(population_numeric) AS DECIMAL(38,0)) AS total_population,
       avg(CAST(population_numeric AS DOUBLE)) AS mean_population, count(*) AS country_count
FROM enriched GROUP BY run_id"""

TOP_K_SHARE_SQL = f"""{_ORDERED_SQL}
SELECT run_id,
       coalesce(sum(percentage_numeric) FILTER (WHERE page_pos <= 10), 0.0) AS share_page_order,
       coalesce(sum(percentage_numeric) FILTER (WHERE size_pos <= 10), 0.0) AS share_size_order
FROM ordered GROUP BY run_id"""

LEADER_SQL = f"""{_ORDERED_SQL}
SELECT run_id, country_clean AS leader_country, population_millions AS leader_millions, rank AS leader_rank
FROM ordered WHERE page_pos = 1"""

CATEGORY_DISTRIBUTION_SQL = f"""{ENRICHED_ROWS_SQL},
labels AS (
  SELECT * FROM (VALUES ('Pequeño', 1), ('Mediano', 2), ('Grande', 3), ('Muy Grande', 4), ('Mega Poblado', 5))
    AS t(population_category, bin_order)
),
counts AS (SELECT run_id, population_category, count(*) AS n FROM enriched GROUP BY ALL)
SELECT r.run_id, l.population_category, CAST(l.bin_order AS INTEGER) AS bin_order,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT DISTINCT run_id FROM enriched) r CROSS JOIN labels l
LEFT JOIN counts c ON c.run_id = r.run_id AND c.population_category = l.population_category"""

_REPORT_SQL = f"""{_ORDERED_SQL},
report AS (
  SELECT run_id,
    CAST(sum(population_numeric) AS DECIMAL(38,0)) AS total_population,
    avg(CAST(population_numeric AS DOUBLE)) AS mean_population,
    count(*) AS row_count,
    max(country_clean) FILTER (WHERE page_pos = 1) AS leader_country,
    max(population_millions) FILTER (WHERE page_pos = 1) AS leader_millions,
    coalesce(sum(percentage_numeric) FILTER (WHERE page_pos <= 10), 0.0) AS top10_share,
    count(*) FILTER (WHERE population_category = 'Pequeño') AS n_pequeno,
    count(*) FILTER (WHERE population_category = 'Mediano') AS n_mediano,
    count(*) FILTER (WHERE population_category = 'Grande') AS n_grande,
    count(*) FILTER (WHERE population_category = 'Muy Grande') AS n_muy_grande,
    count(*) FILTER (WHERE population_category = 'Mega Poblado') AS n_mega_poblado
  FROM ordered GROUP BY run_id
)"""

ANALYSIS_REPORT_SQL = f"""{_REPORT_SQL}
SELECT * FROM report"""

FORMAT_METRICS_SQL = f"""{_REPORT_SQL}
SELECT run_id,
       printf('%.2fB', CAST(total_population AS DOUBLE) / 1e9) AS total_text,
       printf('%.1fM', mean_population / 1e6) AS mean_text,
       printf('%.1f%%', top10_share) AS top10_text,
       format('{{:,}}', TRY_CAST(total_population AS BIGINT)) AS total_grouped,
       printf('%.2f', leader_millions) AS leader_text
FROM report"""

KPI_CARDS_SQL = f"""{_ORDERED_SQL}
SELECT run_id,
       printf('%.2fB', CAST(CAST(sum(population_numeric) AS DECIMAL(38,0)) AS DOUBLE) / 1e9) AS total_card,
       'En ' || count(*) || ' países' AS subtitle,
       printf('%.1fM', avg(CAST(population_numeric AS DOUBLE)) / 1e6) AS mean_card,
       printf('%.1f%%', coalesce(sum(percentage_numeric) FILTER (WHERE size_pos <= 10), 0.0)) AS top10_card,
       CAST(count(*) AS VARCHAR) AS count_card
FROM ordered GROUP BY run_id"""

_DISPLAY_SQL = (
    'rank AS "Ranking", country_clean AS "País", population_millions AS "Población (M)", '
    'percentage_numeric AS "% Mundial", population_category AS "Categoría"'
)

DISPLAY_PROJECTION_SQL = f"""{ENRICHED_ROWS_SQL}
SELECT run_id, {_DISPLAY_SQL} FROM enriched"""

HEAD_N_SQL = f"""{_ORDERED_SQL}
SELECT run_id, page_pos AS position, {_DISPLAY_SQL} FROM ordered WHERE page_pos <= 10"""
