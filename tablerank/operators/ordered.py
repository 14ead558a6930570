"""Order-dependent metrics over very large groups, without single-task windows.

A window over one huge partition runs in one task.  These helpers cut the
ordered rows into ranges, compute the window inside each range in parallel,
and stitch ranges together with a small per-range summary (totals, last
value, distinct counts) that is itself windowed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerank.session import checkpoint_dir


def bucketed_lag(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: str,
    output: str,
) -> DataFrame:
    """``lag(value)`` per ``keys`` in ``order``, computed per bucket of each key.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    the month of a timestamp that leads the order).  Each (key, bucket) is one
    window partition; the first row of a bucket takes the last value of the
    key's previous non-empty bucket.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_local_prev", F.lag(value).over(local))
    last = rows.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    prior = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(*keys, "_bucket", F.lag("_last").over(prior).alias("_prior_last"))
    rows = rows.join(last, [*keys, "_bucket"], "left")
    return rows.withColumn(output, F.coalesce(F.col("_local_prev"), F.col("_prior_last"))).drop(
        "_bucket", "_local_prev", "_prior_last"
    )


def global_size_metrics(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Dense rank, running total and gap over the whole table as one group.

    Order: ``value`` descending, then ``tiebreak`` ascending (which must make
    the order total).  Adds ``global_dense_rank``, ``running_population`` and
    ``gap_to_previous`` (previous row's value minus this row's).

    The table is range-partitioned by the order (a distributed sort with
    sampled, balanced boundaries), each range is tagged with its partition
    number and written to the checkpoint folder so the tagging cannot change
    on recomputation, and the per-range windows are stitched with a summary
    of one row per range.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(value).desc()] + [F.col(c).asc() for c in tiebreak]
    ranged = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    local = Window.partitionBy("_range").orderBy(*order)
    # Dense rank counts distinct values only, so its window orders by the value alone.
    by_value = Window.partitionBy("_range").orderBy(F.col(value).desc())
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        ranged.withColumn("_local_dense", F.dense_rank().over(by_value))
        .withColumn("_local_sum", F.sum(F.col(value).cast("decimal(38,0)")).over(running))
        .withColumn("_local_prev", F.lag(value).over(local))
    )
    summary = ranged.groupBy("_range").agg(
        F.sum(F.col(value).cast("decimal(38,0)")).alias("_sum"),
        F.count_distinct(value).alias("_ndv"),
        F.max(value).alias("_first"),
        F.min(value).alias("_last"),
    )
    prior = Window.orderBy("_range")
    before = prior.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_prev_last", F.lag("_last").over(prior))
        .withColumn("_shared", F.when(F.col("_first") == F.col("_prev_last"), 1).otherwise(0))
        .select(
            "_range",
            "_prev_last",
            "_shared",
            F.coalesce(F.sum("_sum").over(before), F.lit(0).cast("decimal(38,0)")).alias("_sum_before"),
            (
                F.coalesce(F.sum("_ndv").over(before), F.lit(0))
                - F.coalesce(F.sum("_shared").over(before), F.lit(0))
            ).alias("_ndv_before"),
        )
    )
    # One summary row per range: the number of ranges is the number of sort
    # partitions, so this side is small whatever the table size.
    rows = rows.join(F.broadcast(summary), "_range")
    return rows.select(
        *df.columns,
        (F.col("_ndv_before") + F.col("_local_dense") - F.col("_shared")).cast("long").alias("global_dense_rank"),
        (F.col("_sum_before") + F.col("_local_sum")).cast("decimal(38,0)").alias("running_population"),
        (F.coalesce(F.col("_local_prev"), F.col("_prev_last")) - F.col(value)).cast("long").alias("gap_to_previous"),
    )


def rank_by_range(df: DataFrame, group: str, key: Sequence[Column], output: str) -> DataFrame:
    """``rank()`` per ``group`` in ascending order of ``key``, for groups too large for one task.

    The rows are dealt into ranges of the order, with rows that tie in ``key``
    spread by a hash of all their columns, so a long run of ties covers several
    ranges.  Each range is ranked in its own task.  Ties carried over from an
    earlier range take the rank at which the run began, known from a summary
    of one row per group and range.  The ranges are written to the checkpoint
    folder so that a recomputed task cannot deal them anew.
    """
    checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_key", F.struct(*key))
    ranged = (
        keyed.repartitionByRange(F.col(group), F.col("_key"), F.xxhash64(*df.columns))
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    rows = ranged.withColumn("_local", F.rank().over(Window.partitionBy(group, "_range").orderBy("_key")))
    ranges = rows.groupBy(group, "_range").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_key").alias("_first"),
        F.max("_key").alias("_last"),
        F.max("_local").alias("_last_local"),
    )
    by_range = Window.partitionBy(group).orderBy("_range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        "_continues", F.col("_first").eqNullSafe(F.lag("_last").over(by_range))
    )
    # Where the range's last key begins; null if the whole range continues an earlier key.
    begins = F.when(~F.col("_continues") | (F.col("_first") != F.col("_last")), F.col("_before") + F.col("_last_local"))
    ranges = ranges.withColumn("_begins", begins).select(
        F.col(group).alias("_group"),
        F.col("_range").alias("_of"),
        "_before",
        F.when(F.col("_continues"), F.col("_first")).alias("_carried"),
        F.last("_begins", ignorenulls=True).over(earlier).alias("_carried_rank"),
    )
    # One row per range, and one more per group that begins inside a range.
    placed = rows.join(F.broadcast(ranges), (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
    position = F.when(F.col("_key") == F.col("_carried"), F.col("_carried_rank")).otherwise(
        F.col("_before") + F.col("_local")
    )
    return placed.select(*df.columns, position.cast("long").alias(output))
