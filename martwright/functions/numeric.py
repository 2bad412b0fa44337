"""Exact numeric helpers: marker-aware measure parsing and exact rounding.

Means and shares are rounded once from their exact value, computed on exact
integers, never from an already-rounded floating or decimal intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census text that means "no value": blank, a dash, or "(X)".
MISSING_MARKERS = ("", "-", "(X)")

# An optional sign, digits and an optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure_is_valid(col: Column | str, markers=MISSING_MARKERS) -> Column:
    """True when the text is NULL, a missing-value marker or a well-formed number."""
    c = _col(col)
    return c.isNull() | c.isin(*markers) | c.rlike(NUMBER_PATTERN)


def parse_measure(col: Column | str) -> Column:
    """Text measure to DOUBLE: a well-formed number gives its value, anything else NULL."""
    c = _col(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def exact_sum(col: Column | str) -> Column:
    """Sum of an integer column as DECIMAL(38,0): exact, no BIGINT overflow."""
    return F.sum(_col(col).cast("decimal(38,0)"))


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor of x / y for integral decimals x >= 0, y > 0."""
    return ((x - x % y) / y).cast("decimal(38,0)")


def round_ratio_half_away(num: Column, den: Column, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` must be integral (counts or exact integer sums) and ``den``
    positive.  NULL when either is NULL or ``den`` is 0.  Returns DECIMAL(38, scale).
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    magnitude = _floor_div(F.abs(n) * factor * two + d, d * two)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    result = (signed / factor).cast(f"decimal(38,{scale})")
    return F.when(d > 0, result)


def exact_mean_half_away(col: Column | str, scale: int = 0) -> Column:
    """Aggregate: exact mean of the non-NULL integer values, rounded half away from zero.

    NULL when the group has no value.
    """
    c = _col(col)
    return round_ratio_half_away(exact_sum(c), F.count(c), scale)


def share_half_away(part: Column, whole: Column, scale: int = 4) -> Column:
    """``part / whole`` as DECIMAL(24, scale), rounded half away from zero."""
    return round_ratio_half_away(part, whole, scale).cast(f"decimal(24,{scale})")


def bround0(col: Column) -> Column:
    """Round a double to a whole number, halves to the even neighbour."""
    return F.bround(col, 0)
