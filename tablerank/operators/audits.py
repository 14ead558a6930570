"""Checks that find wrong data: ignored row limits, odd populations and names without a continent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerank.functions import text
from tablerank.operators.history import named_valid
from tablerank.operators.records import distinct_rows

#: Value ranges per doubling of the value; at most 63 times as many per key.
_RANGES_PER_DOUBLING = 64


def row_limit_audit(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run, its distinct rows, those ranked beyond ``max_records`` and the ranks that no row has.

    Rows are counted per run and rank before they meet the run's limit, so
    only narrow counts are joined.
    """
    ranks = distinct_rows(rows).groupBy("run_id", "rank").agg(F.count(F.lit(1)).alias("_rows"))
    limits = runs.select("run_id", F.col("max_records").alias("_limit")).distinct()
    beyond = F.when(F.col("rank") > F.col("_limit"), F.col("_rows")).otherwise(0)
    counts = ranks.join(limits, "run_id").groupBy("run_id", "_limit").agg(
        F.sum("_rows").alias("total_rows"),
        F.max("rank").alias("last_rank"),
        F.sum(beyond).alias("rows_beyond_limit"),
        F.count(F.when(F.col("rank") >= 1, 1)).alias("_used"),
    )
    same_run = (runs["run_id"] == counts["run_id"]) & runs["max_records"].eqNullSafe(counts["_limit"])
    skipped = F.greatest(F.col("last_rank"), F.lit(0)) - F.col("_used")
    return runs.join(counts, same_run, "left").select(
        runs["run_id"],
        "url",
        "scraper_version",
        "max_records",
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        "last_rank",
        F.coalesce("rows_beyond_limit", F.lit(0)).cast("long").alias("rows_beyond_limit"),
        F.coalesce(skipped, F.lit(0)).cast("long").alias("skipped_ranks"),
    )


def group_medians(df: DataFrame, key: str, value: str, count: str, median: str) -> DataFrame:
    """Exact median of the positive numbers ``value`` per ``key``, and how many there are.

    Equal values are counted first.  Counts per range of values then show which
    range holds the middle, and only that range is put in order, so a key with
    very many values isn't sorted in one task.
    """
    values = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_range", F.floor(F.log2(value) * _RANGES_PER_DOUBLING)
    )
    lower, upper = F.floor((F.col(count) + 1) / 2), F.floor(F.col(count) / 2) + 1
    up_to = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (
        values.groupBy(key, "_range")
        .agg(F.sum("_n").alias("_size"))
        .withColumn(count, F.sum("_size").over(Window.partitionBy(key)))
        .withColumn("_before", F.sum("_size").over(up_to) - F.col("_size"))
        .filter((F.col("_before") < upper) & (lower <= F.col("_before") + F.col("_size")))
    )
    in_range = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = values.join(middle, [key, "_range"]).withColumn("_last", F.col("_before") + F.sum("_n").over(in_range))

    def holds(position):
        return ((F.col("_last") - F.col("_n") < position) & (position <= F.col("_last"))).cast("int")

    half = F.col(value).cast("double") / 2 * (holds(lower) + holds(upper))
    return placed.groupBy(key).agg(F.max(count).alias(count), F.sum(half).alias(median))


def compare_pages(current: DataFrame) -> DataFrame:
    """Each page's current population of a country against the median over all pages that list it."""
    medians = group_medians(current, "country_clean", "population_numeric", "page_count", "median_population")
    return current.join(medians, "country_clean").select(
        "page_url",
        "country_clean",
        "population_numeric",
        "extracted_at",
        "page_count",
        "median_population",
        (F.col("population_numeric") / F.col("median_population")).alias("ratio"),
    )


def lookup_gaps(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Names of valid rows that the lookup lacks, how often they occur and a likely continent.

    A continent is suggested when all entries that differ from the name only in
    case and surrounding white space agree on it.
    """

    def folded(name: str):
        return F.lower(text.strip_unicode(name))

    per_page = named_valid(valid).groupBy("country_clean", "page_url").agg(F.count(F.lit(1)).alias("_rows"))
    names = per_page.groupBy("country_clean").agg(
        F.sum("_rows").alias("row_count"), F.count("page_url").alias("page_count")
    )
    missing = names.join(lookup.select(F.col("country").alias("country_clean")), "country_clean", "left_anti")
    near = lookup.groupBy(folded("country").alias("_folded")).agg(
        F.when(F.min("continent") == F.max("continent"), F.min("continent")).alias("suggested_continent")
    )
    return missing.withColumn("_folded", folded("country_clean")).join(near, "_folded", "left").select(
        "country_clean", "row_count", "page_count", "suggested_continent"
    )
