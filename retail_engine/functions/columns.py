"""Text and date expressions used by the cleaners.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO timestamps as the shop systems send them: date, 'T' or a space, time with
# optional fraction, optional trailing 'Z' (always UTC).
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

# Order dates come in four layouts, tried in this order (four-digit years only).
ORDER_DATE_LAYOUTS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
)

# A word is a run of letters, marks and digits; everything else delimits words.
_WORD_OR_GAP = r"([\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_trim(col: Column | str) -> Column:
    """Lower-cased text with spaces trimmed at both ends."""
    return F.lower(F.trim(_c(col)))


def upper_trim(col: Column | str) -> Column:
    """Upper-cased text with spaces trimmed at both ends."""
    return F.upper(F.trim(_c(col)))


def blank_to_null(col: Column | str) -> Column:
    """Trim spaces at both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def flag(col: Column | str) -> Column:
    """Text flag: true only when the trimmed, lower-cased text is 'true'; never NULL."""
    return F.coalesce(lower_trim(col) == F.lit("true"), F.lit(False))


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    Unlike Spark's ``initcap`` (space-delimited only), hyphens and any other
    punctuation also start a new word, so 'winston-salem' becomes 'Winston-Salem'.
    """
    parts = F.regexp_extract_all(_c(col), F.lit(_WORD_OR_GAP), 1)
    titled = F.transform(
        parts, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(_c(col).isNotNull(), F.array_join(titled, ""))


def utc_timestamp(value: dt.datetime | str) -> Column:
    """A constant UTC timestamp; Spark would read a plain datetime in the driver's own time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp")


def parse_iso_timestamp(col: Column | str) -> Column:
    """ISO text with 'T' or a space and an optional 'Z', read as UTC; else NULL."""
    text = _c(col)
    utc_text = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def parse_ymd_date(col: Column | str) -> Column:
    """Year-month-day text with dashes; NULL when malformed or not a real date."""
    text = _c(col)
    pattern, layout = ORDER_DATE_LAYOUTS[0]
    return F.when(text.rlike(pattern), F.try_to_date(text, layout))


def parse_order_date(col: Column | str) -> Column:
    """The first of the four order-date layouts that yields a valid date, else NULL."""
    text = _c(col)
    return F.coalesce(
        *[F.when(text.rlike(pattern), F.try_to_date(text, layout)) for pattern, layout in ORDER_DATE_LAYOUTS]
    )
