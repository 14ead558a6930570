"""Raw records -> the twenty-column enriched table, per page run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tablerank import schemas
from tablerank.operators import metrics, records
from tablerank.presets import DEFAULT_BINS, SizeBins


def enriched_columns(keys: list[str]) -> list[str]:
    return list(keys) + schemas.ENRICHED_VALUE_COLUMNS


def transform_records(
    raw: DataFrame,
    as_of: dt.datetime | str | None = None,
    group: str = "run_id",
    keys: tuple[str, ...] = ("run_id", "page_url"),
    bins: SizeBins = DEFAULT_BINS,
    hot_rows: int | None = metrics.HOT_GROUP_ROWS,
    rank_range: int = metrics.RANK_RANGE,
    value_bits: int = metrics.VALUE_RANGE_BITS,
    hot: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Clean, validate, classify, stamp and rank raw records.

    ``raw`` holds ``rank`` and the five cell texts plus the ``keys`` columns;
    ``group`` names the column whose rows form one page table.  Rows identical
    in every column count once; only rows with a population above zero remain.
    Ranks are kept as read, so rows dropped earlier leave gaps.

    The validity filter runs before the one shuffle, so only valid rows move;
    it depends on the population cell alone, so de-duplicating afterwards
    gives the same rows.  ``hot_rows=None`` skips the search for oversized
    groups, for inputs whose groups are bounded by construction (a limited
    number of records per page) or expensive to read twice.  ``rank_range``
    and ``value_bits`` size the pieces an oversized group is cut into.  A
    caller that has already called :func:`metrics.group_sizes` passes its results
    as ``hot`` and ``tasks``.
    """
    if hot is None and hot_rows is not None:
        hot, tasks = metrics.group_sizes(raw, group, hot_rows)
    valid = metrics.partition_by_page(records.valid_raw(raw), group, hot, rank_range, tasks)
    valid = records.with_clean_columns(records.distinct_rows(valid))
    valid = records.with_size_class(valid, bins)
    valid = records.with_processing_stamp(valid, as_of)
    valid = records.with_millions(valid)
    enriched = metrics.add_page_metrics(valid, group=group, split=hot is not None, value_bits=value_bits)
    return enriched.select(enriched_columns(list(keys)))
