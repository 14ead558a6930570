"""Per-group report aggregates over valid (or enriched) rows.

All of these are hash aggregates with a map-side partial step, so a group
holding a large share of the rows is combined before the shuffle.  Only
``summary_statistics`` keeps a group's values (exact quartiles); see there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerank.presets import DEFAULT_BINS, SUMMARY_STATISTICS, TOP_K_SHARE, SizeBins
from tablerank.session import checkpoint_dir

P = "population_numeric"
PCT = "percentage_numeric"


def total_population() -> Column:
    """Exact sum of population, which can pass 64 bits."""
    return F.sum(F.col(P).cast("decimal(19,0)")).cast("decimal(38,0)")


def mean_population() -> Column:
    """Mean population in double precision (defined even when the total overflows a long)."""
    return F.avg(F.col(P).cast("double"))


def page_order_key() -> Column:
    """Sort key of page order: rank, population desc, share desc (nulls last), name (nulls last)."""
    return F.struct(
        F.col("rank"),
        (-F.col(P)).alias("neg_p"),
        F.col(PCT).isNull().alias("pct_null"),
        (-F.coalesce(F.col(PCT), F.lit(0.0))).alias("neg_pct"),
        F.col("country_clean").isNull().alias("name_null"),
        F.coalesce(F.col("country_clean"), F.lit("")).alias("name"),
    )


def page_order(group: str) -> Window:
    return Window.partitionBy(group).orderBy(F.col("rank").asc(), F.col(P).desc(), F.col(PCT).desc_nulls_last())


def size_order(group: str) -> Window:
    return Window.partitionBy(group).orderBy(F.col(P).desc(), F.col("rank").asc(), F.col(PCT).desc_nulls_last())


def quality_counts(distinct_raw: DataFrame, group: str = "run_id") -> DataFrame:
    """Records read, valid, invalid and without a readable population, per group.

    ``distinct_raw`` holds de-duplicated raw rows with a ``population`` cell.
    """
    from tablerank.operators.records import population_number

    n = population_number()
    return distinct_raw.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(n.isNotNull() & (n > 0)).alias("valid_records"),
        F.count_if(n.isNull()).alias("null_population"),
    ).select(
        group,
        "total_records",
        "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        "null_population",
    )


def kpi_totals(valid: DataFrame, group: str = "run_id") -> DataFrame:
    """Total and mean population and row count per group; filters never apply."""
    return valid.groupBy(group).agg(
        total_population().alias("total_population"),
        mean_population().alias("mean_population"),
        F.count(F.lit(1)).alias("country_count"),
    )


def first_k_share(valid: DataFrame, order: Window, k: int, group: str, name: str) -> DataFrame:
    """Per group, the summed share of the first ``k`` rows in ``order`` (0 when none is non-null).

    Filtering on the row number lets the planner cut every group to ``k``
    rows before the shuffle (a partial window group limit), so a group of any
    size sends only ``k`` rows per task across the network.
    """
    top = valid.withColumn("_pos", F.row_number().over(order)).filter(F.col("_pos") <= k)
    return top.groupBy(group).agg(F.coalesce(F.sum(PCT), F.lit(0.0)).alias(name))


def split_hot(df: DataFrame, hot: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """``(ordinary, oversized)`` rows, by a broadcast of the bounded set of oversized groups."""
    flagged = df.join(F.broadcast(hot.select(group, F.lit(True).alias("_hot"))), group, "left")
    return flagged.filter(F.col("_hot").isNull()).drop("_hot"), flagged.filter(F.col("_hot")).drop("_hot")


def _top_k_share_one_pass(valid: DataFrame, group: str, k: int) -> DataFrame:
    ranked = valid.withColumn("_page_pos", F.row_number().over(page_order(group))).withColumn(
        "_size_pos", F.row_number().over(size_order(group))
    )
    return ranked.groupBy(group).agg(
        F.coalesce(F.sum(F.when(F.col("_page_pos") <= k, F.col(PCT))), F.lit(0.0)).alias("share_page_order"),
        F.coalesce(F.sum(F.when(F.col("_size_pos") <= k, F.col(PCT))), F.lit(0.0)).alias("share_size_order"),
    )


def top_k_share(valid: DataFrame, group: str = "run_id", k: int = TOP_K_SHARE, hot: DataFrame | None = None) -> DataFrame:
    """Summed share of the first ``k`` rows in page order and in size order.

    Ordinary groups are numbered in one pass over their partition; ``hot``
    groups are cut to ``k`` rows per task before any shuffle.
    """
    if hot is None:
        return _top_k_share_one_pass(valid, group, k)
    plain, large = split_hot(valid, hot, group)
    page = first_k_share(large, page_order(group), k, group, "share_page_order")
    size = first_k_share(large, size_order(group), k, group, "share_size_order")
    return _top_k_share_one_pass(plain, group, k).unionByName(page.join(size, group))


def kpi_figures(valid: DataFrame, group: str = "run_id", k: int = TOP_K_SHARE, hot: DataFrame | None = None) -> DataFrame:
    """Dashboard card figures: total, mean, count and top-k share by size."""
    figures = [
        total_population().alias("total_population"),
        mean_population().alias("mean_population"),
        F.count(F.lit(1)).alias("country_count"),
    ]
    if hot is None:
        ranked = valid.withColumn("_size_pos", F.row_number().over(size_order(group)))
        share = F.coalesce(F.sum(F.when(F.col("_size_pos") <= k, F.col(PCT))), F.lit(0.0)).alias("share_size_order")
        return ranked.groupBy(group).agg(*figures, share)
    shares = top_k_share(valid, group, k, hot).select(group, "share_size_order")
    return valid.groupBy(group).agg(*figures).join(shares, group)


def leader(enriched: DataFrame, group: str = "run_id") -> DataFrame:
    """The first valid row in page order; the report calls it the most populous."""
    first = F.min_by(F.struct("country_clean", "population_millions", "rank"), page_order_key())
    return enriched.groupBy(group).agg(first.alias("_l")).select(
        group,
        F.col("_l.country_clean").alias("leader_country"),
        F.col("_l.population_millions").alias("leader_millions"),
        F.col("_l.rank").alias("leader_rank"),
    )


def class_counts(df: DataFrame, bins: SizeBins = DEFAULT_BINS) -> list[Column]:
    """One ``count_if`` per size class, smallest first, named ``_c1``.."""
    return [
        F.count_if(F.col("population_category") == label).alias(f"_c{i}")
        for i, label in enumerate(bins.labels, start=1)
    ]


def category_distribution(enriched: DataFrame, group: str = "run_id", bins: SizeBins = DEFAULT_BINS) -> DataFrame:
    """Rows per size class for every group with valid rows, empty classes included."""
    counts = enriched.groupBy(group).agg(*class_counts(enriched, bins))
    pairs = ", ".join(
        f"'{label}', {i}, _c{i}" for i, label in enumerate(bins.labels, start=1)
    )
    return counts.select(
        group,
        F.expr(f"stack({len(bins.labels)}, {pairs}) as (population_category, bin_order, row_count)"),
    ).select(group, "population_category", F.col("bin_order").cast("int"), F.col("row_count").cast("long"))


QUARTILES = (0.25, 0.5, 0.75)


def exact_quartiles(rows: DataFrame, group: str, column: str, name: str) -> DataFrame:
    """Per group, the interpolated quartiles of ``column`` as array ``name``, without holding a group in one task.

    The non-null values are sorted by ``(group, value)`` over range
    partitions, checkpointed so the ranges stay fixed, and numbered by range
    offset plus position within the range; only the rows at the two order
    statistics around each quartile are kept and interpolated.
    """
    checkpoint_dir(rows.sparkSession)
    values = rows.select(group, F.col(column).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    ranged = values.orderBy(group, "_x").withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        group,
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    local = Window.partitionBy(group, "_range").orderBy("_x")
    numbered = ranged.withColumn("_local", F.row_number().over(local)).join(counts, [group, "_range"])
    numbered = numbered.withColumn("_pos", F.col("_before") + F.col("_local") - 1)
    targets = [(F.col("_total") - 1) * F.lit(q) for q in QUARTILES]
    wanted = F.lit(False)
    for t in targets:
        wanted = wanted | (F.col("_pos") == F.floor(t)) | (F.col("_pos") == F.ceil(t))
    picked = numbered.filter(wanted)
    parts = []
    for t in targets:
        lo = F.max(F.when(F.col("_pos") == F.floor(t), F.col("_x")))
        hi = F.max(F.when(F.col("_pos") == F.ceil(t), F.col("_x")))
        pos = F.max(t)
        parts.append(F.when(F.ceil(pos) == F.floor(pos), lo).otherwise((F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi))
    return picked.groupBy(group).agg(F.array(*parts).alias(name))


def summary_statistics(
    enriched: DataFrame,
    group: str = "run_id",
    columns: tuple[str, ...] = (P, PCT, "population_millions"),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column, per group.

    Quartiles are exact (linear interpolation between order statistics).  For
    ordinary groups the aggregate keeps each group's distinct values; ``hot``
    groups get theirs from :func:`exact_quartiles`, which never holds a group
    in one task.
    """

    def moments(i: int, c: str) -> list[Column]:
        x = F.col(c).cast("double")
        return [
            F.count(x).cast("double").alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"std_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]

    quartiles = [F.percentile(F.col(c).cast("double"), F.array(*[F.lit(q) for q in QUARTILES])).alias(f"q_{i}")
                 for i, c in enumerate(columns)]
    aggs = [a for i, c in enumerate(columns) for a in moments(i, c)]
    if hot is None:
        stats = enriched.groupBy(group).agg(*aggs, *quartiles)
    else:
        plain, large = split_hot(enriched, hot, group)
        large_stats = large.groupBy(group).agg(*aggs)
        for i, c in enumerate(columns):
            large_stats = large_stats.join(exact_quartiles(large, group, c, f"q_{i}"), group, "left")
        stats = plain.groupBy(group).agg(*aggs, *quartiles).unionByName(large_stats)
    fields = {"count": "count_{}", "mean": "mean_{}", "std": "std_{}", "min": "min_{}", "max": "max_{}"}
    rows = []
    for name in SUMMARY_STATISTICS:
        if name in fields:
            values = [f"{fields[name].format(i)}" for i in range(len(columns))]
        else:
            q = {"25%": 0, "50%": 1, "75%": 2}[name]
            values = [f"q_{i}[{q}]" for i in range(len(columns))]
        rows.append(f"'{name}', " + ", ".join(values))
    names = ", ".join(columns)
    return stats.select(
        group, F.expr(f"stack({len(rows)}, {', '.join(rows)}) as (statistic, {names})")
    )


def analysis_report(
    enriched: DataFrame,
    group: str = "run_id",
    k: int = TOP_K_SHARE,
    bins: SizeBins = DEFAULT_BINS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """The console report per group: totals, mean, count, leader, top-k share and class counts.

    One pass with the page-order number for ordinary groups; ``hot`` groups
    take their top-k share from rows cut to ``k`` per task before the shuffle.
    """
    first = F.min_by(F.struct("country_clean", "population_millions"), page_order_key())
    figures = [
        total_population().alias("total_population"),
        mean_population().alias("mean_population"),
        F.count(F.lit(1)).alias("row_count"),
        first.alias("_l"),
        *class_counts(enriched, bins),
    ]
    share = F.coalesce(F.sum(F.when(F.col("_page_pos") <= k, F.col(PCT))), F.lit(0.0)).alias("top10_share")
    if hot is None:
        ranked = enriched.withColumn("_page_pos", F.row_number().over(page_order(group)))
        out = ranked.groupBy(group).agg(*figures, share)
    else:
        plain, large = split_hot(enriched, hot, group)
        ranked = plain.withColumn("_page_pos", F.row_number().over(page_order(group)))
        large_out = large.groupBy(group).agg(*figures).join(
            first_k_share(large, page_order(group), k, group, "top10_share"), group
        )
        out = ranked.groupBy(group).agg(*figures, share).unionByName(large_out)
    names = ["n_pequeno", "n_mediano", "n_grande", "n_muy_grande", "n_mega_poblado"]
    return out.select(
        group,
        "total_population",
        "mean_population",
        "row_count",
        F.col("_l.country_clean").alias("leader_country"),
        F.col("_l.population_millions").alias("leader_millions"),
        "top10_share",
        *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names, start=1)],
    )


def head_rows(enriched: DataFrame, n: int, group: str = "run_id") -> DataFrame:
    """The first ``n`` valid rows of each group in page order, with ``position``; never sorted by size.

    The per-group limit runs partially before the shuffle, so only each
    task's first ``n`` rows per group move.
    """
    order = Window.partitionBy(group).orderBy(
        F.col("rank").asc(), F.col(P).desc(), F.col(PCT).desc_nulls_last(), F.col("country_clean").asc_nulls_last()
    )
    return enriched.withColumn("position", F.row_number().over(order).cast("long")).filter(F.col("position") <= n)
