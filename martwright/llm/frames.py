"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only the tasks it was running, and nothing before this point is computed twice.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


FEW_KEYS = 1_000_000
MANY_ROWS = 10_000
MAX_HOT_KEYS = 50_000


def meet(rows: DataFrame, ones: DataFrame, on: str, count: str) -> DataFrame:
    """``rows`` joined with the one row of ``ones``, a stored table, that has the same ``on``; ``count`` there says about how many rows it will meet.

    Up to ``FEW_KEYS`` rows of ``ones`` are sent to all tasks.  With more of them both sides are shuffled, and keys with very many rows are dealt over several
    tasks, each of which gets their row of ``ones``.  A key counts as such from a fixed share of all rows on, so there are never more than
    ``MAX_HOT_KEYS`` of them to tell the tasks about, however large the tables are.
    """
    keys, total = ones.agg(F.count("*"), F.coalesce(F.sum(count), F.lit(0))).first()
    if keys <= FEW_KEYS:
        return rows.join(F.broadcast(ones), on)
    share = max(MANY_ROWS, -(-total // MAX_HOT_KEYS))
    hot = ones.filter(F.col(count) > share).select(on, F.ceil(F.col(count) / share).alias("deals__"))
    deal = F.pmod(F.xxhash64(*rows.columns), F.coalesce("deals__", F.lit(1)))
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn("deal__", deal).drop("deals__")
    copies = ones.withColumn("deal__", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(1), F.ceil(F.col(count) / share)) - 1)))
    return dealt.join(copies, [on, "deal__"]).drop("deal__")
