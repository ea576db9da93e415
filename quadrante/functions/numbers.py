"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_decimal_comma(col: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """Text such as ``-1234,56`` to a decimal. Thousands dots are removed first;
    empty text, ``-`` and any other unparsable text become null."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.replace(F.replace(F.trim(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    valid = cleaned.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(valid, cleaned).try_cast(f"decimal({precision},{scale})")


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double half-to-even at ``digits`` decimals, the way NumPy and pandas
    round (scale, round to the nearest even integer, scale back)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null when the divisor is zero or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))
