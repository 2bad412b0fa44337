"""Join helpers.

Small dimensions are broadcast only behind a proven bound on their row count;
above the bound the join falls back to a shuffle join, where adaptive execution
splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def row_bound(*frames: DataFrame) -> int:
    """An upper bound on rows derived from ``frames``: the sum of their counts, in one job.

    Meant for plain table scans, whose counts come from file metadata.
    """
    stacked = None
    for f in frames:
        ones = f.select(F.lit(1).alias("one"))
        stacked = ones if stacked is None else stacked.unionByName(ones)
    return stacked.count() if stacked is not None else 0


def checked_broadcast(df: DataFrame, bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when its proven row bound is small enough, else ask for a sort-merge join.

    Above the bound the join must not be broadcast on Spark's size estimate (which
    comes from compressed file sizes), so the merge hint is explicit; adaptive
    execution can then split skewed partitions of the other side.
    """
    return F.broadcast(df) if bound <= max_rows else df.hint("merge")
