"""Whole-table ordered metrics computed in ranges equal the single-window result."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablerank.operators import ordered


def test_ranges_stitch_to_the_single_window_result(spark):
    # Made-up values with long runs of ties, so equal values cross range borders.
    rows = [(f"page{i % 7}", f"name{i}", (i // 37) * 1000 + (i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "page_url string, country_clean string, population_numeric long")
    previous = {
        key: spark.conf.get(key)
        for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    }
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_parts = df.orderBy(F.col("population_numeric").desc()).select(F.spark_partition_id()).distinct()
        assert sorted_parts.count() > 5
        got = ordered.global_size_metrics(df, "population_numeric", ["page_url", "country_clean"])
        got_rows = sorted(map(tuple, got.collect()))
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)

    order = Window.orderBy(F.col("population_numeric").desc(), "page_url", "country_clean")
    expected = df.select(
        "page_url",
        "country_clean",
        "population_numeric",
        F.dense_rank().over(Window.orderBy(F.col("population_numeric").desc())).cast("long").alias("global_dense_rank"),
        F.sum("population_numeric").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("running_population"),
        (F.lag("population_numeric").over(order) - F.col("population_numeric")).alias("gap_to_previous"),
    )
    assert got_rows == sorted(map(tuple, expected.collect()))


def test_ranks_by_range_match_one_window_and_split_long_ties(spark):
    # Made-up runs: one of 4,000 rows tied in size and rank, one with short ties, and one without a run id.
    rows = [("tied", 5, 1, f"name{i}") for i in range(4000)] + [("tied", 9, 1, "top"), ("tied", 4, 1, "low"), ("tied", 4, 1, "low2")]
    rows += [("mixed", i // 300, i % 2, f"name{i}") for i in range(2000)] + [(None, 1, 1, "a"), (None, 1, 1, "b"), (None, 0, 1, "c")]
    df = spark.createDataFrame(rows, "run string, size long, rank long, name string").repartition(7)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ordered.rank_by_range(df, "run", [-F.col("size"), F.col("rank")], "position")
        got_rows = sorted(map(tuple, got.collect()), key=repr)
        dealt = df.repartitionByRange("run", -F.col("size"), F.col("rank"), F.xxhash64(*df.columns))
        largest = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    window = Window.partitionBy("run").orderBy(F.col("size").desc(), "rank")
    expected = df.withColumn("position", F.rank().over(window).cast("long"))
    assert got_rows == sorted(map(tuple, expected.collect()), key=repr)
    assert largest < 1000
    assert ordered.rank_by_range(df.limit(0), "run", [F.col("rank")], "position").count() == 0
