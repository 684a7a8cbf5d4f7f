"""Text helpers for project records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker that the projects extract uses for "no sector".
SECTOR_NULL_MARKER = "!$!0"
# Sector values carry codes after the first "!" that is followed by anything,
# and old values start with this historic tag.
SECTOR_CODE_PATTERN = "!.+"
HISTORIC_PREFIX_PATTERN = r"^\(Historic\)"
# Amount digits are grouped in thousands with this separator.
THOUSANDS_SEPARATOR = ","
# Digits, optionally grouped in thousands.
GROUPED_AMOUNT_PATTERN = r"^([0-9]{1,3}(,[0-9]{3})*|[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c, sep: str = ";") -> Column:
    """Text before the first ``sep`` (the whole text when there is none), untrimmed."""
    return F.substring_index(_col(c), sep, 1)


def null_sentinel(c, sentinel: str = SECTOR_NULL_MARKER) -> Column:
    """Null when the whole cell equals ``sentinel``."""
    return F.nullif(_col(c), F.lit(sentinel))


def clean_sector(c, blank_missing: bool = False) -> Column:
    """Sector name without its codes and historic tag.

    The bare marker becomes null; otherwise everything from the first ``!`` that has
    a character after it is removed, then one leading ``(Historic)``. Nothing is
    trimmed. With ``blank_missing`` a missing sector becomes ``''`` first, as the
    feature table stores it.
    """
    s = _col(c)
    if blank_missing:
        s = F.coalesce(s, F.lit(""))
    s = null_sentinel(s)
    s = F.regexp_replace(s, SECTOR_CODE_PATTERN, "")
    return F.regexp_replace(s, HISTORIC_PREFIX_PATTERN, "")


def parse_amount(c, strict: bool = True) -> Column:
    """Whole amount from comma-grouped text: ``'103,101'`` gives 103101.

    Null and ``''`` give null. With ``strict`` a malformed amount raises (under ANSI
    mode); otherwise it gives null.
    """
    digits = F.nullif(F.replace(_col(c), F.lit(THOUSANDS_SEPARATOR), F.lit("")), F.lit(""))
    return digits.cast("bigint") if strict else digits.try_cast("bigint")


def amount_is_valid(c, pattern: str = GROUPED_AMOUNT_PATTERN) -> Column:
    """True when the text has the shape of ``pattern`` and its number fits a bigint."""
    return _col(c).rlike(pattern) & parse_amount(c, strict=False).isNotNull()
