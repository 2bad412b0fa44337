"""As-of joins: to each row the latest earlier row of another table with the same key.

Time is cut into blocks, and a task sees one key in one block, so a key with very many rows is spread over many tasks.  What a
block needs from those before it is one row, the last of the nearest block that has any, and is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 7 * 86_400


def last_before(rows: DataFrame, events: DataFrame, keys: list[str], at: str, tie: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``rows`` with the struct ``last``: the columns of the latest of ``events`` that has the same ``keys`` and an earlier time ``at``.

    Of events at the same time the one with the greatest ``tie`` counts.  Rows without an earlier event, without a time or with a null key get a null.
    """
    block = F.floor(F.unix_micros(at) / (1_000_000 * block_seconds)).alias("block__")
    event = F.struct(at, tie, *[c for c in events.columns if c not in (at, tie, *keys)])
    events = events.dropna(subset=[at, *keys]).select(*keys, at, block, event.alias("event__"))
    both = events.unionByName(rows.select(*keys, at, block, F.struct(*rows.columns).alias("row__")), allowMissingColumns=True)
    # Rows come before events of the same time, which are not earlier.
    inside = Window.partitionBy(*keys, "block__").orderBy(at, F.col("event__").isNotNull(), f"event__.{tie}").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("last__", F.last("event__", ignorenulls=True).over(inside)).filter("row__ is not null")

    # One row per key and block.
    blocks = both.groupBy(*keys, "block__").agg(F.max("event__").alias("event__"))
    before = Window.partitionBy(*keys).orderBy("block__").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, "block__", F.last("event__", ignorenulls=True).over(before).alias("carried__"))
    return found.join(carried, [*keys, "block__"], "left").select("row__.*", F.coalesce("last__", "carried__").alias("last"))
