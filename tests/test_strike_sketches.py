"""Distinct airlines from stored daily sketches."""

from datetime import date

from pyspark.sql import functions as F

from martwright.plans.strike_sketches import SKETCH_SCHEMA, add_days, airlines_between, strike_range_sketches
from martwright.sources.tables import read_table


def test_ranges_are_close_to_exact_counts_and_new_days_add_one_file(spark, scratch):
    # Made-up strikes: many airlines, so that the estimate is tested.
    strikes = spark.range(60_000).select((F.expr("date '2010-01-01'") + (F.col("id") % 300).cast("int")).alias("flight_date"),
                                         F.concat(F.lit("Air "), F.xxhash64("id") % 9_000).alias("airline"))
    early = strikes.filter("flight_date < '2010-10-27'")
    add_days(early, f"{scratch}/days")
    before = set(spark.read.schema(SKETCH_SCHEMA).parquet(f"{scratch}/days").inputFiles())
    add_days(strikes, f"{scratch}/days")
    after = set(spark.read.schema(SKETCH_SCHEMA).parquet(f"{scratch}/days").inputFiles())
    assert before < after and len(after - before) == 1
    ranges = [(date(2010, 1, 1), date(2010, 12, 31)), (date(2010, 3, 5), date(2010, 3, 5)), (date(2010, 2, 1), date(2010, 4, 30))]
    found = {(r.first_date, r.last_date): r for r in airlines_between(spark, f"{scratch}/days", ranges).collect()}
    for first, last in ranges:
        exact = strikes.filter(F.col("flight_date").between(first, last)).agg(F.count("*"), F.count_distinct("airline")).first()
        assert found[first, last].n_strikes == exact[0] and abs(found[first, last].n_airlines - exact[1]) <= 0.05 * exact[1]


def test_every_dated_strike_counts_once(spark, sf0001):
    found = strike_range_sketches(spark, sf0001).collect()
    dated = read_table(spark, sf0001, "bird_strikes").filter("flight_date is not null").count()
    years = [r for r in found if (r.last_date - r.first_date).days > 300]
    assert sum(r.n_strikes for r in years) == dated and sum(r.n_strikes for r in found) == 2 * dated
