"""URL rules deciding which pages the scraper may read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablerank.presets import ALLOWED_DOMAINS

NOT_HTTPS = "not_https"
DOMAIN_NOT_ALLOWED = "domain_not_allowed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_https(url: Column | str) -> Column:
    """True when the URL starts with ``https://`` exactly (case-sensitive)."""
    return F.coalesce(_col(url).startswith("https://"), F.lit(False))


def authority(url: Column | str) -> Column:
    """Text after ``//`` up to the first ``/``, ``?`` or ``#``."""
    return F.regexp_extract(_col(url), r"^[^/]*//([^/?#]*)", 1)


def host(url: Column | str) -> Column:
    """Authority without a user part (up to the last ``@``) or ``:port``, lower-cased."""
    no_user = F.regexp_replace(authority(url), r"^.*@", "")
    return F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))


def substring_domain_reason(url: Column | str, domains: Sequence[str] = ALLOWED_DOMAINS) -> Column:
    """Reject reason under the lenient rule, null when allowed.

    HTTPS prefix, then some allowed domain must occur anywhere in the authority,
    compared case-sensitively.  So ``atlaswiki.example@elsewhere.test`` passes.
    """
    auth = authority(url)
    contains_any = F.lit(False)
    for d in domains:
        contains_any = contains_any | auth.contains(d)
    return (
        F.when(~is_https(url), F.lit(NOT_HTTPS))
        .when(~contains_any, F.lit(DOMAIN_NOT_ALLOWED))
        .otherwise(F.lit(None).cast("string"))
    )


def host_domain_reason(url: Column | str, domains: Sequence[str] = ALLOWED_DOMAINS) -> Column:
    """Reject reason under the strict rule, null when allowed.

    HTTPS prefix, then the lower-cased host must equal an allowed domain or be
    one of its subdomains.
    """
    h = host(url)
    matches = F.lit(False)
    for d in domains:
        d = d.lower()
        matches = matches | (h == d) | h.endswith("." + d)
    return (
        F.when(~is_https(url), F.lit(NOT_HTTPS))
        .when(~matches, F.lit(DOMAIN_NOT_ALLOWED))
        .otherwise(F.lit(None).cast("string"))
    )
