"""Conditional labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_if_below(col: Column | str, threshold, low: str, high: str) -> Column:
    """``low`` when the value is NULL or below ``threshold``, else ``high``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c >= threshold, F.lit(high)).otherwise(F.lit(low))


def label_threshold(col: Column | str, threshold, low: str, high: str) -> Column:
    """``low`` below ``threshold``, ``high`` at or above it, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < threshold, F.lit(low)).when(c >= threshold, F.lit(high))
