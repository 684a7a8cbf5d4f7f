"""Date helpers for ISO date-time texts such as ``2014-11-30T00:00:00Z``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the date-time texts in the extracts (an ISO 8601 instant).
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
# Stricter: a full date and time with its zone, as deliveries have to write them.
DELIVERED_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, strict: bool = True) -> Column:
    """ISO text to a timestamp instant; null and ``''`` stay null.

    Strict parsing raises on malformed text (ANSI mode); lenient parsing gives null.
    """
    s = F.nullif(_col(c), F.lit(""))
    return F.to_timestamp(s) if strict else F.try_to_timestamp(s)


def is_datetime(c, pattern: str = ISO_DATETIME_PATTERN) -> Column:
    """True when the text has the shape of ``pattern`` and names a date that exists (no 2015-13-45)."""
    return _col(c).rlike(pattern) & parse_timestamp(c, strict=False).isNotNull()


def iso_date(c) -> Column:
    """Calendar date, in UTC, of the instant that an ISO text names.

    The whole text counts: an offset may move the date, and trailing text that is no time
    fails like any malformed date.
    """
    return F.to_date(F.to_utc_timestamp(parse_timestamp(c), F.current_timezone()))


def year_text(c) -> Column:
    """Four-digit year of an ISO text, ``''`` when missing."""
    return F.coalesce(F.date_format(iso_date(c), "yyyy"), F.lit(""))


def date_parts(c, prefix: str) -> list[Column]:
    """Year, day of month and weekday (Monday 0 .. Sunday 6) of an ISO text."""
    d = iso_date(c)
    return [
        F.year(d).alias(f"{prefix}year"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.weekday(d).alias(f"{prefix}weekday"),
    ]
