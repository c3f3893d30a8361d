"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation, and none of them depends on the session time
zone: hours and day spans are computed from epoch microseconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text accepted as an instant: date, 'T' or one space,
# HH:MM:SS with an optional fraction, then 'Z' or a +-HH:MM offset, and nothing after it.  Hours,
# minutes and seconds are range-checked here; impossible calendar dates are
# rejected by the cast itself.
ISO_INSTANT_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# A review-comment URL that names a pull request: '/pulls/' and ASCII digits at
# the very end of the text (\z, so a trailing newline does not match).
PULLS_URL_REGEX = r"^(.*)/pulls/([0-9]+)\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: str | Column) -> Column:
    """ISO-8601 text to a UTC instant; anything malformed becomes NULL.

    The regular expression gates the shape, and ``try_cast`` rejects
    impossible dates, so no value can fail the job.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT_REGEX), text.try_cast("timestamp"))


def text_length(c: str | Column) -> Column:
    """Number of Unicode code points, 0 for NULL."""
    return F.coalesce(F.length(_col(c)), F.lit(0)).cast("int")


def pr_number_from_url(c: str | Column) -> Column:
    """The integer after a trailing '/pulls/', NULL when the URL has none."""
    digits = F.regexp_extract(_col(c), PULLS_URL_REGEX, 2)
    return F.when(digits != "", digits.try_cast("bigint"))


def repo_url_from_pulls_url(c: str | Column) -> Column:
    """The part of a '/pulls/<n>' URL before '/pulls/', NULL otherwise."""
    url = _col(c)
    return F.when(url.rlike(PULLS_URL_REGEX), F.regexp_extract(url, PULLS_URL_REGEX, 1))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed, fractional days from ``start`` to ``end`` (NULL if either is)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_DAY))


def utc_hour(c: str | Column) -> Column:
    """Hour of day 0-23 in UTC, independent of the session time zone."""
    micros_of_day = F.pmod(F.unix_micros(_col(c)), F.lit(_MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(_MICROS_PER_HOUR)).cast("int")


def is_finite_number(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def agent_slug(value: str) -> str:
    """Column-name suffix for a category: lower case, runs of other characters
    replaced by one underscore, leading and trailing underscores removed."""
    return re.sub(r"[^a-z0-9]+", "_", value.lower()).strip("_")
