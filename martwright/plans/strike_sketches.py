"""Distinct airlines for any range of dates, from a small stored sketch of each day instead of the strikes themselves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import run_folder
from martwright.sources.store import read_sink
from martwright.sources.tables import read_table

SKETCH_SCHEMA = "flight_date date, n_strikes bigint, airlines binary"
PRECISION = 12  # 4,096 registers, an error of about 1.6%


def add_days(strikes: DataFrame, table: str) -> None:
    """Add a sketch of every day that the table in folder ``table`` lacks; days it has are neither read again nor changed.

    A day is one row, so a run that breaks off leaves whole days, and the next run adds the others.
    """
    held = read_sink(strikes.sparkSession, table, SKETCH_SCHEMA).select("flight_date")
    days = (strikes.filter(F.col("flight_date").isNotNull()).join(F.broadcast(held), "flight_date", "left_anti").groupBy("flight_date")
            .agg(F.count(F.lit(1)).alias("n_strikes"), F.hll_sketch_agg("airline", F.lit(PRECISION)).alias("airlines")))
    days.coalesce(1).write.mode("append").parquet(table)


def airlines_between(spark: SparkSession, table: str, ranges: list[tuple[date, date]]) -> DataFrame:
    """For each range of dates, both ends included: ``n_strikes``, and ``n_airlines`` as the merged sketches estimate it."""
    asked = spark.createDataFrame(ranges, "first_date date, last_date date")
    # A few ranges are laid over one row per day.
    each_day = asked.withColumn("flight_date", F.explode(F.sequence("first_date", "last_date")))
    return (read_sink(spark, table, SKETCH_SCHEMA).join(F.broadcast(each_day), "flight_date").groupBy("first_date", "last_date")
            .agg(F.sum("n_strikes").alias("n_strikes"), F.hll_sketch_estimate(F.hll_union_agg("airlines")).alias("n_airlines")))


def strike_range_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strikes and distinct airlines in every year and in every quarter of the strike records."""
    table = f"{run_folder(spark, 'strike_range_sketches')}/days"
    add_days(read_table(spark, data_dir, "bird_strikes"), table)
    first, last = read_sink(spark, table, SKETCH_SCHEMA).agg(F.min("flight_date"), F.max("flight_date")).first()
    ranges = [] if first is None else [
        (date(year, month, 1), date(year, month + months - 1, 31 if month + months - 1 in (3, 12) else 30))
        for year in range(first.year, last.year + 1) for months in (3, 12) for month in range(1, 13, months)]
    return airlines_between(spark, table, ranges)
