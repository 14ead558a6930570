"""Text cleaning of raw table cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white-space character (space, tab, newlines, no-break space, ...).
_WS = r"\p{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+\z", "")


def clean_digits(c: Column | str) -> Column:
    """Keep only decimal digits of any script; a null input gives ``''``.

    Separators, signs, decimal points and footnote markers all disappear, so
    ``'1,000,000[4]'`` becomes ``'10000004'`` and ``'-5'`` becomes ``'5'``.
    """
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^\p{Nd}]", "")


def clean_percent(c: Column | str) -> Column:
    """Drop every ``%`` and strip Unicode white space; null stays null."""
    return strip_unicode(F.regexp_replace(_col(c), "%", ""))


def clean_name(c: Column | str) -> Column:
    """Text before the first ``[`` or ``(``, stripped; may be empty; null stays null."""
    return strip_unicode(F.regexp_extract(_col(c), r"^([^\[(]*)", 1))
