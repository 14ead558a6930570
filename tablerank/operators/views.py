"""Dashboard tables: the prepared view, per-run selections and their chart data.

A selection is the ``top_n`` largest rows of each run after an optional
continent filter.  It is cut with a per-run ``row_number`` limit, which the
planner evaluates partially before the shuffle, so only the top rows of each
run move across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerank.functions import numeric
from tablerank.operators.aggregates import total_population
from tablerank.operators.lookup import with_continent
from tablerank.operators.ordered import rank_by_range
from tablerank.presets import (
    ALL_CONTINENTS,
    DEFAULT_BINS,
    DEFAULT_TOP_N,
    DETAIL_ROWS,
    DISPLAY_NAMES,
    DISPLAY_SOURCES,
    VIEW_REQUIRED_COLUMNS,
    SizeBins,
)

P = "population_numeric"
PCT = "percentage_numeric"


class MissingColumns(ValueError):
    """The dashboard input lacks a required column."""


def require_columns(df: DataFrame, required: Sequence[str] = VIEW_REQUIRED_COLUMNS) -> None:
    """Fail unless ``df`` has every required column (checked on the schema only)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns("input lacks required columns: " + ", ".join(missing))


def selection_order(tiebreak: Sequence[str] = ("rank",)) -> list[Column]:
    """Largest first, then the tie-breakers, name (nulls last), share desc (nulls last)."""
    return (
        [F.col(P).desc_nulls_last()]
        + [F.col(c).asc() for c in tiebreak]
        + [F.col("country_clean").asc_nulls_last(), F.col(PCT).desc_nulls_last()]
    )


def prepare_view(
    valid: DataFrame,
    lookup: DataFrame,
    group: str = "run_id",
    bins: SizeBins = DEFAULT_BINS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Valid rows with millions, size class, continent and position by size.

    ``view_position`` is 1 plus the number of rows of the group with a larger
    population, or an equal one and a smaller rank.  It is one window per
    group, except for the ``hot`` groups (from a cheap count, see
    :func:`tablerank.operators.metrics.hot_groups`), which are ranked in ranges
    so that no task holds a whole oversized group, or all rows of one size.
    """
    require_columns(valid)
    df = valid
    if "population_millions" not in df.columns:
        df = df.withColumn("population_millions", numeric.millions(P))
    if "population_category" not in df.columns:
        df = df.withColumn("population_category", numeric.size_class(P, bins))
    df = with_continent(df, lookup)
    by_size = Window.partitionBy(group).orderBy(F.col(P).desc(), F.col("rank").asc())
    if hot is None:
        return df.withColumn("view_position", F.rank().over(by_size).cast("long"))
    flagged = df.join(F.broadcast(hot.select(group, F.lit(True).alias("_hot"))), group, "left")
    plain = flagged.filter(F.col("_hot").isNull()).drop("_hot")
    large = flagged.filter(F.col("_hot")).drop("_hot")
    plain = plain.withColumn("view_position", F.rank().over(by_size).cast("long"))
    return plain.unionByName(rank_by_range(large, group, [-F.col(P), F.col("rank")], "view_position"))


def group_filter(view: DataFrame, continent: str = ALL_CONTINENTS) -> DataFrame:
    """Rows of one continent, or all rows when the choice is ``'all'``."""
    if continent == ALL_CONTINENTS:
        return view
    return view.filter(F.col("continent") == F.lit(continent))


def top_rows(
    view: DataFrame,
    partition: Sequence[str],
    top_n: int,
    tiebreak: Sequence[str] = ("rank",),
) -> DataFrame:
    """First ``top_n`` rows of each partition in selection order, with ``position``."""
    win = Window.partitionBy(*partition).orderBy(*selection_order(tiebreak))
    return view.withColumn("position", F.row_number().over(win).cast("long")).filter(F.col("position") <= top_n)


def with_selection_metrics(selection: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Share of the selection total, running total in billions and the detail flag."""
    whole = Window.partitionBy(*partition)
    running = Window.partitionBy(*partition).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    p = F.col(P).cast("double")
    return (
        selection.withColumn("share_of_selection", p / F.sum(p).over(whole))
        .withColumn("cumulative_pop", F.sum(p).over(running) / F.lit(1e9))
        .withColumn("in_detail", F.col("position") <= DETAIL_ROWS)
    )


def dashboard_selection(
    view: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    continent: str = ALL_CONTINENTS,
    group: str = "run_id",
) -> DataFrame:
    """The dashboard's rows per group: filter, top ``top_n``, shares and running total."""
    selected = top_rows(group_filter(view, continent), [group], top_n)
    return with_selection_metrics(selected, [group])


def share_by_name(selection: DataFrame, group: str = "run_id") -> DataFrame:
    """Each name's share of its selection's total; equal names are summed, null is one name."""
    per_name = selection.groupBy(group, "country_clean").agg(
        total_population().alias("population"), F.sum(F.col(P).cast("double")).alias("_population")
    )
    share = F.col("_population") / F.sum("_population").over(Window.partitionBy(group))
    return per_name.withColumn("share", share).drop("_population")


def class_counts_present(selection: DataFrame, group: str = "run_id") -> DataFrame:
    """Rows per size class within each selection, listing only classes present."""
    return selection.groupBy(group, "population_category").agg(F.count(F.lit(1)).alias("row_count"))


def hierarchy(selection: DataFrame, group: str = "run_id") -> DataFrame:
    """Population and weighted mean millions per continent and per (continent, country).

    Rows without a name are left out; there is no grand-total node.
    """
    named = selection.filter(F.col("country_clean").isNotNull() & (F.col("country_clean") != ""))
    nodes = named.groupingSets(
        [[group, "continent"], [group, "continent", "country_clean"]], group, "continent", "country_clean"
    ).agg(
        total_population().alias("population"),
        F.sum(F.col(P).cast("double")).alias("_population"),
        F.sum(F.col(P).cast("double") * F.col("population_millions")).alias("_weighted"),
        F.grouping_id().alias("_gid"),
    )
    return nodes.select(
        group,
        F.when(F.col("_gid") == 1, F.lit("continent")).otherwise(F.lit("country")).alias("level"),
        "continent",
        "country_clean",
        "population",
        F.try_divide(F.col("_weighted"), F.col("_population")).alias("weighted_millions"),
    )


def category_by_continent(view: DataFrame, group: str = "run_id") -> DataFrame:
    """Rows and population per continent and size class."""
    return view.groupBy(group, "continent", "population_category").agg(
        F.count(F.lit(1)).alias("row_count"), total_population().alias("population")
    )


def display_columns(names: Sequence[str] = DISPLAY_NAMES, sources: Sequence[str] = DISPLAY_SOURCES) -> list[Column]:
    """The report's display projection: each source column under its display name."""
    return [F.col(src).alias(name) for src, name in zip(sources, names)]


def detail_rows(selection: DataFrame, top_n: int = DEFAULT_TOP_N, group: str = "run_id") -> DataFrame:
    """The dashboard's detail table: the first ``min(top_n, 15)`` selected rows, name, millions and share."""
    shown = display_columns(DISPLAY_NAMES[1:4], DISPLAY_SOURCES[1:4])
    return selection.filter(F.col("position") <= min(top_n, DETAIL_ROWS)).select(group, "position", *shown)
