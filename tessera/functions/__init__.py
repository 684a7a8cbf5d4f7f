"""Column -> Column helpers. All are built-in Spark expressions, so they stay in codegen."""

from tessera.functions.text import clean_sector, first_token, null_sentinel, parse_amount
from tessera.functions.dates import date_parts, iso_date, parse_timestamp, year_text
from tessera.functions.numeric import nan_to_null

__all__ = [
    "clean_sector",
    "first_token",
    "null_sentinel",
    "parse_amount",
    "date_parts",
    "iso_date",
    "parse_timestamp",
    "year_text",
    "nan_to_null",
]
