"""Exact money and ratio arithmetic.

Amounts arrive as integer cents.  Ratios and averages are rounded half away from
zero on exact integers, never through a pre-rounded decimal average or a double:
``round(n / d, s) = sign(n*d) * ((2*|n|*10^s + |d|) div (2*|d|)) / 10^s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents_to_amount(col: Column | str, precision: int = 2, out_type: str | None = None) -> Column:
    """Integer cents to a decimal amount, rounded half away from zero to ``precision``."""
    out_type = out_type or f"decimal(18,{precision})"
    amount = _c(col).cast("decimal(20,0)") / F.lit(100)
    return F.round(amount, precision).cast(out_type)


def convert_cents(df, columns: dict[str, str] | list[str], precision: int = 2):
    """Replace or add amount columns converted from integer cents.

    ``columns`` maps cent columns to output names (a list keeps the names).
    """
    mapping = columns if isinstance(columns, dict) else {c: c for c in columns}
    out = f"decimal(18,{precision})"
    return df.withColumns({name: cents_to_amount(src, precision, out) for src, name in mapping.items()})


def unscaled(col: Column | str, scale: int) -> Column:
    """A decimal of the given scale as an exact integer count of its smallest unit."""
    return (_c(col) * F.lit(10**scale)).cast(_INT)


def _idiv(num: Column, den: Column) -> Column:
    """Floor division of non-negative exact integers (den > 0)."""
    return ((num - F.pmod(num, den)) / den).cast(_INT)


def round_div(num: Column | str, den: Column | str, scale: int, out_type: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places; NULL when den is 0 or NULL.

    ``num`` and ``den`` must be exact integers (counts, or amounts via :func:`unscaled`).
    """
    n = _c(num).cast(_INT)
    d = _c(den).cast(_INT)
    mag = _idiv(F.lit(2) * F.abs(n) * F.lit(10**scale) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    value = (signed / F.lit(10**scale)).cast(out_type or f"decimal(38,{scale})")
    return F.when(d != 0, value)


def pct(part: Column | str, whole: Column | str, scale: int, out_type: str | None = None) -> Column:
    """``part * 100 / whole`` for integer counts, rounded half away from zero; NULL if whole is 0."""
    return round_div(_c(part).cast(_INT) * F.lit(100), whole, scale, out_type)
