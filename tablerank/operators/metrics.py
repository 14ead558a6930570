"""Per-group running metrics of the enriched table.

For every valid row of a group (a page run, or a stored snapshot):

* ``cumulative_percentage`` -- running sum of the share in page order;
* ``relative_rank``         -- dense rank by population, largest first;
* ``population_diff``       -- absolute difference from the previous row in
  page order (raw and in millions).

Page order is ``rank`` ascending, then population descending; rows equal in
both form one order group and share their running values.

Plan: the rows are hash-partitioned once by ``group`` and every step reuses
that partitioning -- the de-duplication and both window sorts -- so the
whole table crosses the network once.

A group with more than ``hot_rows`` rows (found by a count over the group
column alone, before any cleaning) would be a straggler.  When such groups
exist, rows are partitioned by ``(group, _bucket)`` instead, where
``_bucket`` is null for ordinary groups and a rank range for hot ones; each
range is windowed in its own task, and the ranges are stitched with a
summary of one row per range.  Only those groups'
rows take the extra steps for the dense rank, which needs distinct values
across ranges.  The set of hot groups holds at most ``rows / hot_rows`` keys,
which bounds its broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerank.functions.numeric import round_half_even

HOT_GROUP_ROWS = 1 << 20
#: A task sorts its rows several times; this many take some 300 MB.
TASK_ROWS = 1 << 18
RANK_RANGE = 1 << 18
VALUE_RANGE_BITS = 16

P = "population_numeric"
PCT = "percentage_numeric"
BUCKET = "_bucket"


def group_sizes(raw: DataFrame, group: str, hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame | None, int | None]:
    """Groups with more than ``hot_rows`` raw rows as ``(group)``, and the number of tasks that the rows need.

    The first is None without such groups, and the second where a task for
    each core is enough.  Reads only the group column and counts with a map-side
    partial step.  The check runs at once, so a plan without oversized groups
    (the usual case) has no split branch at all and reads its input once.
    """
    sizes = raw.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    rows, largest = sizes.agg(F.sum("_n"), F.max("_n")).first()
    tasks = -(-(rows or 0) // TASK_ROWS)
    hot = sizes.filter(F.col("_n") > hot_rows).select(group) if (largest or 0) > hot_rows else None
    return hot, tasks if tasks > raw.sparkSession.sparkContext.defaultParallelism else None


def hot_groups(raw: DataFrame, group: str, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame | None:
    """The oversized groups found by :func:`group_sizes`."""
    return group_sizes(raw, group, hot_rows)[0]


def partition_by_page(
    rows: DataFrame,
    group: str,
    hot: DataFrame | None = None,
    rank_range: int = RANK_RANGE,
    tasks: int | None = None,
) -> DataFrame:
    """Hash-partition rows by ``group``, or by ``(group, _bucket)`` when some groups are hot.

    ``tasks`` fixes the number of partitions.  Without it Spark merges them up
    to a size in compressed bytes, which large tables turn into a million rows each.

    ``_bucket`` is added only with ``hot`` groups: null for ordinary groups
    and the rank range ``floor(rank / rank_range)`` for hot ones.  Every later
    step groups by a superset of these columns, so none shuffles again.
    """
    number = [tasks] if tasks else []
    if hot is None:
        return rows.repartition(*number, group)
    flagged = hot.select(group, F.lit(True).alias("_hot"))
    tagged = rows.join(F.broadcast(flagged), group, "left").withColumn(
        BUCKET, F.when(F.col("_hot"), F.floor(F.col("rank") / F.lit(rank_range))).cast("long")
    ).drop("_hot")
    return tagged.repartition(*number, group, BUCKET)


def _previous_group_value(win, rank: str = "rank", value: str = P) -> Column:
    """Value of the preceding order group (rank, value desc) within ``win``; null for the first.

    ``lag`` looks at the previous row, which may be a peer of the same order
    group; the value is therefore taken at each group's first row and carried
    to its peers.
    """
    prev_rank = F.lag(rank).over(win)
    prev_value = F.lag(value).over(win)
    starts = prev_rank.isNull() | (prev_rank != F.col(rank)) | (prev_value != F.col(value))
    at_start = F.when(starts, prev_value)
    return F.last(at_start, ignorenulls=True).over(win.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _local_metrics(df: DataFrame, group: str) -> DataFrame:
    """Metrics within each group, or each ``(group, _bucket)`` when rows carry a bucket."""
    keys = [group, BUCKET] if BUCKET in df.columns else [group]
    page = Window.partitionBy(*keys).orderBy(F.col("rank").asc(), F.col(P).desc())
    size = Window.partitionBy(*keys).orderBy(F.col(P).desc())
    return (
        df.withColumn("_cum", F.sum(PCT).over(page))
        .withColumn("_prev", _previous_group_value(page))
        .withColumn("_dense", F.dense_rank().over(size).cast("long"))
    )


def _stitched(local: DataFrame, group: str, value_bits: int) -> DataFrame:
    """Rows of split groups with metrics over their whole group.

    Running share: add the shares of earlier ranges.  Previous value: in a
    range's first order group, the last value of the previous range.  Dense
    rank: distinct values are bucketed by value range, ranked within their
    range and offset by the distinct values of all larger ranges.
    """
    ranges = local.groupBy(group, BUCKET).agg(
        F.sum(PCT).alias("_range_sum"),
        F.max_by(F.col(P), F.struct(F.col("rank"), (-F.col(P)).alias("neg_p"))).alias("_range_last"),
    )
    by_range = Window.partitionBy(group).orderBy(BUCKET)
    ranges = ranges.select(
        group,
        BUCKET,
        F.sum("_range_sum").over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
        F.lag("_range_last").over(by_range).alias("_prev_range_last"),
    )
    rows = local.join(ranges, [group, BUCKET], "left")
    rows = rows.withColumn("_cum", F.col("_cum") + F.coalesce(F.col("_offset"), F.lit(0.0))).withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_prev_range_last"))
    )

    values = local.select(group, P).distinct().withColumn("_vb", F.shiftright(F.col(P), value_bits))
    in_range = Window.partitionBy(group, "_vb").orderBy(F.col(P).desc())
    values = values.withColumn("_local_rank", F.row_number().over(in_range))
    counts = values.groupBy(group, "_vb").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy(F.col("_vb").desc())
    counts = counts.select(
        group,
        "_vb",
        F.coalesce(F.sum("_n").over(above.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above"),
    )
    ranked = values.join(counts, [group, "_vb"]).select(
        group, P, (F.col("_above") + F.col("_local_rank")).cast("long").alias("_global_dense")
    )
    rows = rows.join(ranked, [group, P], "left").withColumn("_dense", F.col("_global_dense"))
    return rows.drop("_offset", "_prev_range_last", "_global_dense")


def add_page_metrics(
    df: DataFrame, group: str = "run_id", split: bool = False, value_bits: int = VALUE_RANGE_BITS
) -> DataFrame:
    """Add ``cumulative_percentage``, ``relative_rank``, ``population_diff`` and
    ``population_diff_millions`` per ``group`` over valid rows.

    ``df`` comes from :func:`partition_by_page` and holds only distinct valid
    rows with ``rank``, ``population_numeric`` and ``percentage_numeric``;
    ``split`` tells whether some groups were cut into rank ranges.  Output
    columns are the input columns (``_bucket`` dropped) followed by the four
    metrics; row order is not meaningful.
    """
    columns = [c for c in df.columns if c != BUCKET]
    local = _local_metrics(df, group)
    inner = ["_cum", "_prev", "_dense"]
    if split:
        plain = local.filter(F.col(BUCKET).isNull())
        parts = _stitched(local.filter(F.col(BUCKET).isNotNull()), group, value_bits)
        local = plain.select(columns + inner).unionByName(parts.select(columns + inner))
    return local.select(
        *columns,
        F.when(F.col(PCT).isNotNull(), F.col("_cum")).alias("cumulative_percentage"),
        F.col("_dense").alias("relative_rank"),
        F.abs(F.col(P) - F.col("_prev")).alias("population_diff"),
        round_half_even(F.abs(F.col(P) - F.col("_prev")).cast("double") / F.lit(1_000_000.0), 2).alias(
            "population_diff_millions"
        ),
    )
