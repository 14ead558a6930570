"""Physical plans keep the shapes the jobs are designed for."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from conftest import data_dir
from tablerank.jobs import dashboard
from tablerank.operators import records, views
from tablerank.plans.transform import transform_records
from tablerank.sources import tables

PYTHON_NODES = re.compile(r"MapInArrow|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_enriched_table_has_one_shuffle_and_no_python(spark):
    enriched = transform_records(tables.scraped_rows(spark, data_dir("sf0.001")), as_of="2026-01-01T00:00:00")
    plan = _plan(enriched)
    assert not PYTHON_NODES.search(plan)
    assert _exchanges(plan) == 1
    assert "SinglePartition" not in plan


def test_lookup_is_broadcast_and_selection_is_cut_before_the_shuffle(spark):
    folder = data_dir("sf0.001")
    enriched = transform_records(tables.scraped_rows(spark, folder), as_of="2026-01-01T00:00:00")
    view = views.prepare_view(enriched, tables.country_continents(spark, folder))
    plan = _plan(views.dashboard_selection(view))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


def test_selections_gather_only_the_largest_rows_of_a_run(spark):
    """Copies collapse before rows move, and whole runs never meet in one task."""
    for query in (dashboard.dashboard_view, dashboard.continent_top_n, dashboard.filtered_top_n):
        plan = _plan(query(spark, data_dir("sf0.001")))
        by_run = re.search(r"Exchange hashpartitioning\(run_id#\d+L?(, continent#\d+)?, \d+\)", plan)
        spread = re.search(r"Exchange hashpartitioning\((?!run_id#\d+L?(, continent#\d+)?, \d)", plan)
        # Plans print from the result down to the scan.
        assert plan.index("WindowGroupLimit") < by_run.start() < plan.index("Partial", by_run.start()) < spread.start()
        assert plan.index("HashAggregate", spread.start())


def test_a_run_of_copies_is_spread_over_tasks(spark):
    # A made-up run: one row copied 20,000 times beside 20,000 different ones.
    rows = spark.range(40_000).select(
        F.lit(1).cast("long").alias("run_id"),
        F.when(F.col("id") < 20_000, F.lit("same")).otherwise(F.concat(F.lit("n"), "id")).alias("country"),
        F.lit(1).alias("rank"),
        F.lit("5,000").alias("population"),
        F.lit("1%").alias("percentage"),
    )
    valid = records.valid_records(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        held = [r["count"] for r in valid.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(held) == 20_001 and max(held) < 5_000
