"""Display text for report and dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with ``decimals`` digits, no grouping, rounded half to even on the exact double.

    ``format_number`` rounds the exact binary value (2.675 gives ``2.67``), the
    same as Python's format specifiers; its grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def grouped_integer(x: Column) -> Column:
    """An integer, also one beyond 64 bits, with ``,`` between groups of three digits."""
    return F.format_number(x, 0)


def billions_text(x: Column) -> Column:
    return F.concat(fixed(x.cast("double") / F.lit(1e9), 2), F.lit("B"))


def millions_text(x: Column) -> Column:
    return F.concat(fixed(x.cast("double") / F.lit(1e6), 1), F.lit("M"))


def percent_text(x: Column) -> Column:
    return F.concat(fixed(x.cast("double"), 1), F.lit("%"))
