"""Large tables are dealt to more tasks, not to larger ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tablerank.operators import metrics
from tablerank.plans.transform import transform_records


def _raw(spark, rows: int):
    return spark.range(rows).select(
        (F.col("id") % 400).alias("run_id"), F.lit("u").alias("page_url"), F.col("id").alias("rank"),
        *[F.lit("7").alias(c) for c in ("country", "population", "percentage", "date", "source")],
    )


@pytest.mark.parametrize(("rows", "tasks"), [(4000, 40), (12000, 120)])
def test_the_enriched_table_has_tasks_of_bounded_size(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(metrics, "TASK_ROWS", 100)
    enriched = transform_records(_raw(spark, rows))
    assert enriched.count() == rows
    assert enriched.rdd.getNumPartitions() == tasks
