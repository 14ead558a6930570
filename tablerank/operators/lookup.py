"""Country -> continent lookup with a default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.presets import OTHER_CONTINENT


def continent_dimension(lookup: DataFrame, key: str = "country", value: str = "continent") -> DataFrame:
    """The lookup as ``(country_clean, continent)`` with one row per key.

    Keys are expected to be unique; should a key repeat, the smallest value wins
    so the join can never multiply rows.
    """
    return lookup.groupBy(F.col(key).alias("country_clean")).agg(F.min(value).alias("continent"))


def with_continent(
    df: DataFrame,
    lookup: DataFrame,
    default: str = OTHER_CONTINENT,
    key: str = "country",
    value: str = "continent",
) -> DataFrame:
    """Add ``continent`` by exact, case-sensitive match on ``country_clean``.

    Names without a match, and null names, get ``default``.  The lookup is a
    small fixed dimension; the planner broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    dim = continent_dimension(lookup, key, value)
    if "continent" in df.columns:
        df = df.drop("continent")
    return df.join(dim, "country_clean", "left").withColumn(
        "continent", F.coalesce(F.col("continent"), F.lit(default))
    )
