"""Numeric parsing and rendering column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_TEXT = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_float(c) -> Column:
    """Text to a 32-bit float; surrounding spaces ignored, anything else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def try_long(c) -> Column:
    """Text to a 64-bit integer; surrounding spaces ignored, anything else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def double_text(c, null_text: str = "") -> Column:
    """A double as decimal text that reads back as the same double."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


def format_fixed(c, decimals: int = 2) -> Column:
    """``decimals`` decimals, correctly rounded from the exact binary value, ties to even.

    ``format_number`` with a plain pattern uses Java's DecimalFormat, which rounds
    half-even on the exact binary value of the double (unlike ``format_string``).
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern))


def format_percent(c, decimals: int = 2) -> Column:
    """A percentage with ``decimals`` decimals and a ``%`` sign."""
    return F.concat(format_fixed(c, decimals), F.lit("%"))
