"""How far the average place income per victim race could differ by chance.

All incidents of a place share its income, so chance acts on places, not on incidents.  Places are drawn again and again with
replacement, each with all its incidents of the group.  How often a place is drawn follows a Poisson distribution and depends only on a hash of the place and
the number of the draw, so all draws are made in one pass, places are never gathered, and every run gives the same limits.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import race_group
from martwright.plans.warehouse import enriched_incidents

DRAWS = 1_000
FEWEST_PLACES = 10
HASH_STEPS = 1 << 32


def times_drawn(*key: Column | str) -> Column:
    """A Poisson number with mean 1 that depends on ``key`` alone."""
    draw = F.pmod(F.xxhash64(*key), F.lit(HASH_STEPS))
    chances = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    times = F.lit(12)
    for k, upto in reversed(list(enumerate(chances))):
        times = F.when(draw < int(upto * HASH_STEPS), F.lit(k)).otherwise(times)
    return times


def mean_intervals(rows: DataFrame, group: str, place: list[str], measure: str, draws: int = DRAWS) -> DataFrame:
    """Per ``group``: ``n`` rows, ``n_places``, the ``mean`` of ``measure``, and the limits ``low`` and ``high`` that hold 95% of the means drawn.

    Rows of one place are expected to share their measure.  Groups with fewer than ``FEWEST_PLACES`` places get no limits.
    """
    places = rows.filter(F.col(measure).isNotNull()).groupBy(group, *place).agg(F.count(F.lit(1)).alias("n"), F.sum(measure).alias("total"))
    means = places.groupBy(group).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_places"), (F.sum("total") / F.sum("n")).alias("mean"))
    drawn = places.select(group, *place, "n", "total", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
    times = times_drawn(*place, "draw")
    drawn = drawn.select(group, "draw", (times * F.col("n")).alias("n"), (times * F.col("total")).alias("total")).groupBy(group, "draw").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))
    limits = drawn.groupBy(F.col(group).alias("_group")).agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    enough = F.col("n_places") >= FEWEST_PLACES
    return means.join(limits, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, "n", "n_places", "mean", *[F.when(enough, F.col("limits")[k]).alias(name) for k, name in enumerate(("low", "high"))])


def mart_income_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average income of the places where incidents occurred, per victim race, with its limits."""
    rows = enriched_incidents(spark, data_dir).withColumn("race", race_group("race"))
    return mean_intervals(rows, "race", ["_k_state", "_k_city"], "median_income").withColumnRenamed("mean", "avg_median_income")
