"""Ordered selections: top-k with ranks and the n-th row of an order.

All of them sort with ``TakeOrderedAndProject`` (a bounded heap per partition),
never a full global sort, and need a unique tie-breaker for a stable answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1-based ``rank`` column first."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows that already sit in one partition.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def nth_row(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The ``n``-th row (1-based) of ``order``; empty when there are fewer rows."""
    return df.orderBy(*order).offset(n - 1).limit(1)
