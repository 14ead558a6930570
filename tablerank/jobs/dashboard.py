"""Dashboard queries per page run: prepared view, selections and the data behind each chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerank.jobs.records import ENRICHED_ROWS_SQL
from tablerank.operators import lookup, metrics, records, views
from tablerank.presets import ALL_CONTINENTS, DEFAULT_TOP_N
from tablerank.sources import tables


VIEW_COLUMNS = (
    "run_id",
    "rank",
    "country_clean",
    "population_numeric",
    "percentage_numeric",
    "population_millions",
    "population_category",
    "continent",
    "view_position",
)


def _view(spark: SparkSession, data_dir: str, positions: bool = False) -> DataFrame:
    """The prepared view.

    Selections cut each run to its largest rows before anything is gathered by
    run.  ``positions`` needs whole runs in order, so oversized ones are looked
    for first (one cheap count) and then ranked in ranges.
    """
    raw = tables.scraped_rows(spark, data_dir)
    hot = metrics.hot_groups(raw, "run_id") if positions else None
    valid = records.valid_records(raw, "run_id" if positions and hot is None else None)
    view = views.prepare_view(valid, tables.country_continents(spark, data_dir), hot=hot)
    return view.select(*VIEW_COLUMNS)


def prepare_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with millions, size class, continent and position by size."""
    return _view(spark, data_dir, positions=True)


def group_filter(spark: SparkSession, data_dir: str, continent: str = ALL_CONTINENTS) -> DataFrame:
    """The prepared view restricted to one continent, or whole for 'all'."""
    return views.group_filter(prepare_view(spark, data_dir), continent)


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continent of every distinct cleaned country name, 'Other' when unknown."""
    valid = records.with_clean_columns(records.valid_raw(tables.scraped_rows(spark, data_dir)))
    names = valid.select("country_clean").filter(F.col("country_clean").isNotNull()).distinct()
    return lookup.with_continent(names, tables.country_continents(spark, data_dir)).select(
        "country_clean", "continent"
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each valid row by population within its run, ties by rank."""
    return prepare_view(spark, data_dir).select(
        "run_id", "rank", "country_clean", "population_numeric", F.col("view_position").alias("sort_position")
    )


def dashboard_view(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N, continent: str = ALL_CONTINENTS
) -> DataFrame:
    """The dashboard selection of every run with shares, running total and detail flag."""
    selection = views.dashboard_selection(_view(spark, data_dir), top_n, continent)
    return selection.select(
        "run_id",
        "position",
        "country_clean",
        "continent",
        "population_numeric",
        "population_millions",
        "percentage_numeric",
        "population_category",
        "share_of_selection",
        "cumulative_pop",
        "in_detail",
    )


def filtered_top_n(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N, continent: str = ALL_CONTINENTS
) -> DataFrame:
    """The top_n largest rows of each run after an optional continent filter."""
    selected = views.top_rows(views.group_filter(_view(spark, data_dir), continent), ["run_id"], top_n)
    return selected.select("run_id", "position", "rank", "country_clean", "continent", "population_numeric")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered names and millions behind the bar and line charts."""
    return dashboard_view(spark, data_dir).select("run_id", "position", "country_clean", "population_millions")


def selection_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running population of each selection in billions."""
    return dashboard_view(spark, data_dir).select("run_id", "position", "country_clean", "cumulative_pop")


def share_of_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's share of its selection's total population (the pie)."""
    return views.share_by_name(dashboard_view(spark, data_dir)).select(
        "run_id", "country_clean", "population", "share"
    )


def selection_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size classes present in each selection, with row counts."""
    return views.class_counts_present(dashboard_view(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection population per continent and per continent and country (the treemap)."""
    return views.hierarchy(dashboard_view(spark, data_dir)).select(
        "run_id", "level", "continent", "country_clean", "population"
    )


def hierarchy_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted mean millions per treemap node."""
    return views.hierarchy(dashboard_view(spark, data_dir)).select(
        "run_id", "level", "continent", "country_clean", "weighted_millions"
    )


def detail_table(spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N, continent: str = ALL_CONTINENTS) -> DataFrame:
    """The dashboard's detail table per run: the first min(top_n, 15) selected rows under display names."""
    selection = views.dashboard_selection(_view(spark, data_dir), top_n, continent)
    return views.detail_rows(selection, top_n)


def continent_top_n(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """The largest rows of every run and continent, computed in one pass."""
    selected = views.top_rows(_view(spark, data_dir), ["run_id", "continent"], top_n)
    return selected.select("run_id", "continent", "position", "rank", "country_clean", "population_numeric")


def category_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows and population per run, continent and size class."""
    return views.category_by_continent(_view(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the dashboard queries return.
# ---------------------------------------------------------------------------

# CTEs ending in ``view`` (prepare_view's rows) and ``selection`` (top 20 per run, all continents).
_VIEW_SQL = f"""{ENRICHED_ROWS_SQL},
lookup AS (SELECT country AS country_clean, min(continent) AS continent FROM country_continents GROUP BY 1),
view AS (
  SELECT e.run_id, e.rank, e.country_clean, e.population_numeric, e.percentage_numeric, e.population_millions,
         e.population_category, coalesce(l.continent, 'Other') AS continent,
         RANK() OVER (PARTITION BY e.run_id ORDER BY e.population_numeric DESC, e.rank) AS view_position
  FROM enriched e LEFT JOIN lookup l ON l.country_clean = e.country_clean
),
positioned AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY population_numeric DESC, rank,
                               country_clean NULLS LAST, percentage_numeric DESC NULLS LAST) AS position
  FROM view
),
selection AS (
  SELECT *,
    CAST(population_numeric AS DOUBLE)
      / sum(CAST(population_numeric AS DOUBLE)) OVER (PARTITION BY run_id) AS share_of_selection,
    sum(CAST(population_numeric AS DOUBLE)) OVER (PARTITION BY run_id ORDER BY position
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e9 AS cumulative_pop,
    position <= 15 AS in_detail
  FROM positioned WHERE position <= 20
)"""

PREPARE_VIEW_SQL = f"""{_VIEW_SQL}
SELECT * FROM view"""

GROUP_FILTER_SQL = PREPARE_VIEW_SQL

LOOKUP_WITH_DEFAULT_SQL = f"""{_VIEW_SQL}
SELECT DISTINCT country_clean, continent FROM view WHERE country_clean IS NOT NULL"""

SORT_BY_MEASURE_SQL = f"""{_VIEW_SQL}
SELECT run_id, rank, country_clean, population_numeric, view_position AS sort_position FROM view"""

DASHBOARD_VIEW_SQL = f"""{_VIEW_SQL}
SELECT run_id, position, country_clean, continent, population_numeric, population_millions, percentage_numeric,
       population_category, share_of_selection, cumulative_pop, in_detail
FROM selection"""

FILTERED_TOP_N_SQL = f"""{_VIEW_SQL}
SELECT run_id, position, rank, country_clean, continent, population_numeric FROM selection"""

CHART_SERIES_SQL = f"""{_VIEW_SQL}
SELECT run_id, position, country_clean, population_millions FROM selection"""

SELECTION_RUNNING_TOTAL_SQL = f"""{_VIEW_SQL}
SELECT run_id, position, country_clean, cumulative_pop FROM selection"""

SHARE_OF_SELECTION_SQL = f"""{_VIEW_SQL}
SELECT run_id, country_clean, CAST(sum(population_numeric) AS DECIMAL(38,0)) AS population,
       sum(CAST(population_numeric AS DOUBLE))
         / sum(sum(CAST(population_numeric AS DOUBLE))) OVER (PARTITION BY run_id) AS share
FROM selection GROUP BY run_id, country_clean"""

SELECTION_CATEGORY_COUNTS_SQL = f"""{_VIEW_SQL}
SELECT run_id, population_category, count(*) AS row_count FROM selection GROUP BY ALL"""

_HIERARCHY_SQL = f"""{_VIEW_SQL},
named AS (SELECT * FROM selection WHERE country_clean IS NOT NULL AND country_clean <> ''),
nodes AS (
  SELECT run_id, 'continent' AS level, continent, CAST(NULL AS VARCHAR) AS country_clean,
         CAST(sum(population_numeric) AS DECIMAL(38,0)) AS population,
         sum(CAST(population_numeric AS DOUBLE) * population_millions)
           / sum(CAST(population_numeric AS DOUBLE)) AS weighted_millions
  FROM named GROUP BY run_id, continent
  UNION ALL
  SELECT run_id, 'country', continent, country_clean,
         CAST(sum(population_numeric) AS DECIMAL(38,0)),
         sum(CAST(population_numeric AS DOUBLE) * population_millions) / sum(CAST(population_numeric AS DOUBLE))
  FROM named GROUP BY run_id, continent, country_clean
)"""

HIERARCHY_ROLLUP_SQL = f"""{_HIERARCHY_SQL}
SELECT run_id, level, continent, country_clean, population FROM nodes"""

HIERARCHY_WEIGHTED_MEAN_SQL = f"""{_HIERARCHY_SQL}
SELECT run_id, level, continent, country_clean, weighted_millions FROM nodes"""

CONTINENT_TOP_N_SQL = f"""{_VIEW_SQL}
SELECT run_id, continent, position, rank, country_clean, population_numeric FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, continent ORDER BY population_numeric DESC, rank,
                               country_clean NULLS LAST, percentage_numeric DESC NULLS LAST) AS position
  FROM view
) WHERE position <= 5"""

CATEGORY_BY_CONTINENT_SQL = f"""{_VIEW_SQL}
SELECT run_id, continent, population_category, count(*) AS row_count,
       CAST(sum(population_numeric) AS DECIMAL(38,0)) AS population
FROM view GROUP BY ALL"""

DETAIL_TABLE_SQL = f"""{_VIEW_SQL}
SELECT run_id, position, country_clean AS "País", population_millions AS "Población (M)",
       percentage_numeric AS "% Mundial"
FROM selection WHERE position <= 15"""
