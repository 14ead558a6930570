"""Cleaning and validation of raw table records.

Raw records carry the five cell texts of a page-table row.  These steps add the
cleaned text, the parsed numbers and the validity rule every report relies on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.functions import numeric, text
from tablerank.presets import DEFAULT_BINS, SizeBins


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column count once.

    Planned as a hash aggregate with a map-side partial step, so copies of a
    row collapse before the shuffle even when one row is repeated very often.
    """
    return df.distinct()


def population_number(population: str = "population"):
    """Parsed population of a raw population cell."""
    return numeric.parse_population(text.clean_digits(population))


def valid_raw(df: DataFrame, population: str = "population") -> DataFrame:
    """Keep raw rows whose population parses to a number above zero."""
    return df.filter(numeric.is_valid_population(population_number(population)))


def with_clean_columns(df: DataFrame) -> DataFrame:
    """Add cleaned text and parsed numbers to raw records.

    Adds ``population_clean``, ``percentage_clean``, ``country_clean``,
    ``population_numeric``, ``percentage_numeric`` and ``rank_numeric``.
    """
    return (
        df.withColumn("population_clean", text.clean_digits("population"))
        .withColumn("percentage_clean", text.clean_percent("percentage"))
        .withColumn("country_clean", text.clean_name("country"))
        .withColumn("population_numeric", numeric.parse_population("population_clean"))
        .withColumn("percentage_numeric", numeric.parse_decimal("percentage_clean"))
        .withColumn("rank_numeric", F.col("rank").cast("long"))
    )


def valid_records(df: DataFrame, group: str | None = None) -> DataFrame:
    """Distinct valid raw rows with their cleaned columns.

    The validity filter runs before the shuffle so only valid rows move; it
    depends on the population cell alone, so de-duplicating afterwards gives
    the same rows.  Rows are spread by their content, and copies collapse
    before they move.  A job that windows over whole page groups can name
    ``group`` to share one shuffle by it; every group must then fit one task.
    """
    valid = valid_raw(df)
    if group is not None:
        valid = valid.repartition(group)
    return with_clean_columns(distinct_rows(valid))


def with_size_class(df: DataFrame, bins: SizeBins = DEFAULT_BINS) -> DataFrame:
    return df.withColumn("population_category", numeric.size_class("population_numeric", bins))


def with_millions(df: DataFrame) -> DataFrame:
    return df.withColumn("population_millions", numeric.millions("population_numeric"))


def resolve_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    """The job's single processing time, in UTC, to whole seconds.

    ``None`` means now.  A naive datetime or text is taken as UTC.
    """
    if as_of is None:
        value = dt.datetime.now(dt.timezone.utc)
    elif isinstance(as_of, str):
        value = dt.datetime.fromisoformat(as_of)
    else:
        value = as_of
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(microsecond=0)


def with_processing_stamp(df: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stamp rows with one processing time as text and its year (UTC).

    The stamp is computed once on the driver and enters the plan as a literal,
    so every row and every output of the job agree.
    """
    stamp = resolve_as_of(as_of)
    return df.withColumn("processed_at", F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S"))).withColumn(
        "extraction_year", F.lit(stamp.year).cast("int")
    )


def reject_reason(population_clean: str = "population_clean"):
    """Why a row's population is not valid: missing, non-ASCII digits, too large or not positive."""
    c = F.col(population_clean)
    return (
        F.when(c == "", F.lit("missing"))
        .when(~c.rlike(r"^[0-9]+$"), F.lit("not_ascii_digits"))
        .when(c.try_cast("bigint").isNull(), F.lit("too_large"))
        .otherwise(F.lit("not_positive"))
    )
