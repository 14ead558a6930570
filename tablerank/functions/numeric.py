"""Parsing cleaned text into numbers, size classes and rounded millions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablerank.presets import DEFAULT_BINS, SizeBins

# A plain decimal literal: optional sign, digits with at most one point and at
# least one digit, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_population(clean: Column | str) -> Column:
    """ASCII digits only, within 64 bits, as a long; anything else gives null."""
    c = _col(clean)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def parse_decimal(clean: Column | str) -> Column:
    """A plain decimal literal as a double; other text and infinities give null."""
    c = _col(clean)
    value = F.when(c.rlike(DECIMAL_LITERAL), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_valid_population(numeric: Column | str) -> Column:
    """A row is valid when its population parsed to a number above zero."""
    n = _col(numeric)
    return n.isNotNull() & (n > 0)


def size_class(numeric: Column | str, bins: SizeBins = DEFAULT_BINS) -> Column:
    """Label of the right-closed bin holding the population; null for p <= 0 or null."""
    p = _col(numeric)
    expr = F.when(p <= 0, F.lit(None).cast("string"))
    for bound, label in zip(bins.upper_bounds, bins.labels):
        expr = expr.when(p <= bound, F.lit(label))
    return expr.when(p.isNotNull(), F.lit(bins.labels[-1]))


def size_class_order(label: Column | str, bins: SizeBins = DEFAULT_BINS) -> Column:
    """1-based position of a size label, smallest class first."""
    lab = _col(label)
    expr = None
    for i, name in enumerate(bins.labels, start=1):
        expr = F.when(lab == name, F.lit(i)) if expr is None else expr.when(lab == name, F.lit(i))
    return expr


def round_half_even(x: Column, digits: int) -> Column:
    """Scale by 10**digits, round to the nearest integer with halves to even, scale back.

    All in double precision, which is how array libraries round; Spark's
    ``round``/``bround`` round the decimal expansion instead and differ on ties.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def millions(numeric: Column | str) -> Column:
    """Population in millions, two decimals, halves to even."""
    return round_half_even(_col(numeric).cast("double") / F.lit(1_000_000.0), 2)
