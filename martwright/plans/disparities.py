"""Which race the victims are of, against the people who live where it happened.

Both jobs use the current version of each incident, so re-sent rows change nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import race_group
from martwright.operators.joins import checked_broadcast
from martwright.plans.dimensions import cleaned_dimension, cleaned_dimensions, dimension_row_bound, match_keys
from martwright.plans.incidents import latest_versions
from martwright.plans.warehouse import RACE_SHARE_COLUMNS, enrich
from martwright.sources.store import store_table
from martwright.sources.tables import read_table

PLACE_MEASURES = ["share_black", "median_income", "avg_poverty_rate", "percent_completed_hs"]
PENALTY = 0.0005  # times the sum of squared coefficients


def _current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(read_table(spark, data_dir, "incidents").select("id", "received_at", "state", "city", "race"))


def race_disparity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and race, victims of that race against the number its population share suggests.

    All races are counted side by side in one aggregate over the incidents.
    """
    shares = cleaned_dimension(spark, data_dir, "race_share").select(*match_keys(), *RACE_SHARE_COLUMNS.values())
    placed = _current_incidents(spark, data_dir).select(
        F.upper("state").alias("state"), race_group("race").alias("race"), *match_keys("state", "city")).filter(
        F.col("race") != "").join(checked_broadcast(shares, dimension_row_bound(spark, data_dir)), ["_k_state", "_k_city"])
    counted = placed.groupBy("state").agg(*[
        F.struct(F.lit(race).alias("race"), F.count(share).alias("n"),
                 F.count_if((F.col("race") == race) & F.col(share).isNotNull()).alias("observed"),
                 (F.sum(share) / 100).alias("expected")).alias(race)
        for race, share in RACE_SHARE_COLUMNS.items()])
    return (counted.select("state", F.inline(F.array(*RACE_SHARE_COLUMNS))).filter("n > 0")
            .withColumn("ratio", F.try_divide("observed", "expected")))


def race_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of a logistic regression of "the victim is Black" on four measures of the place.

    The measures are standardised, so each ratio is for one standard deviation.  Incidents are first counted
    per combination of measures, which the number of places bounds, and the model is fitted to these
    weighted rows.  There is no result when all or none of the victims are Black.
    """
    enriched = enrich(_current_incidents(spark, data_dir), cleaned_dimensions(spark, data_dir), dimension_row_bound(spark, data_dir))
    counted = store_table(
        enriched.filter(F.col("race") != "").dropna(subset=PLACE_MEASURES)
        .groupBy(*PLACE_MEASURES, (race_group("race") == "B").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight")), "race_odds_rows")
    return odds_ratios(counted, PLACE_MEASURES)


def odds_ratios(counted: DataFrame, measures: list[str], penalty: float = PENALTY) -> DataFrame:
    """``term``, ``odds_ratio`` and ``n`` for rows of ``measures``, a ``label`` of 0 or 1 and a ``weight``."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    spark, result = counted.sparkSession, "term string, odds_ratio double, n long"
    weight = F.col("weight")
    total = counted.agg(F.sum("weight").alias("n"), F.sum(weight * F.col("label")).alias("positive"),
                        *[(F.sum(weight * F.col(m)) / F.sum("weight")).alias(m) for m in measures]).first()
    if not total.n or total.positive in (0, total.n):
        return spark.createDataFrame([], result)
    spread = counted.agg(*[F.sqrt(F.sum(weight * (F.col(m) - total[m]) ** 2) / total.n).alias(m) for m in measures]).first()
    # A constant measure can miss its mean by rounding alone.
    scaled = [((F.col(m) - total[m]) / spread[m] if spread[m] > 1e-9 * abs(total[m]) else F.lit(0.0)).alias(m) for m in measures]
    rows = VectorAssembler(inputCols=measures, outputCol="features").transform(counted.select("label", "weight", *scaled))
    # The library halves the sum of squares.
    model = LogisticRegression(weightCol="weight", regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=500).fit(rows)
    terms = zip(["intercept", *measures], [model.intercept, *model.coefficients.toArray().tolist()], strict=True)
    return spark.createDataFrame([(term, math.exp(c), int(total.n)) for term, c in terms], result)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

def _disparity_sql() -> str:
    from martwright.plans.dimensions import DIMENSIONS, cleaned_sql
    from martwright.plans.incidents import REFERENCE_SQL as INCIDENT_SQL

    placed = (f"SELECT upper(i.state) AS state, upper(i.race) AS own, r.* EXCLUDE (state) FROM ({INCIDENT_SQL['incident_current']}) i "
              f"JOIN ({cleaned_sql(DIMENSIONS['race_share'])}) r ON lower(strip_accents(i.state)) = lower(strip_accents(r.state)) "
              f"AND lower(strip_accents(i.city)) = lower(strip_accents(r.city_cleaned)) WHERE i.race <> ''")
    races = " UNION ALL ".join(f"SELECT state, '{race}' AS race, own, {share} AS share FROM placed"
                               for race, share in RACE_SHARE_COLUMNS.items())
    return (f"WITH placed AS ({placed}) SELECT state, race, count(*) AS n, count(*) FILTER (WHERE own = race) AS observed, "
            f"sum(share) / 100 AS expected, CASE WHEN sum(share) > 0 THEN count(*) FILTER (WHERE own = race) / (sum(share) / 100) "
            f"END AS ratio FROM ({races}) WHERE share IS NOT NULL GROUP BY state, race")


REFERENCE_SQL = {"race_disparity_by_state": _disparity_sql()}
