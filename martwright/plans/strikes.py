"""Ad-hoc queries over the bird-strike table.

Storage order is ascending ``strike_id``.  Where a question groups "ignoring case
and accents", the group key is the folded text and the group is reported by its
smallest spelling in binary order.  Ordered answers use a unique tie-breaker
(``strike_id``) so the same data always gives the same row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import days_since, iso_week, month_start
from martwright.functions.labels import label_if_below
from martwright.functions.numeric import exact_mean_half_away, exact_sum
from martwright.functions.text import fold, starts_with_either_case
from martwright.operators.ordering import nth_row, top_k_ranked
from martwright.sources.tables import read_table

# Speeds below this many knots (or unknown) are LOW SPEED.
HIGH_SPEED_FROM = 100


def _strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bird_strikes")


def _speed_category() -> F.Column:
    return label_if_below("speed", HIGH_SPEED_FROM, "LOW SPEED", "HIGH SPEED")


def _folded_groups(df: DataFrame, col: str, *aggs) -> DataFrame:
    """Group by the folded text of ``col`` (NULL its own group), reporting the smallest spelling."""
    return df.groupBy(fold(col).alias("_k")).agg(F.min(col).alias(col), *aggs).drop("_k")


def strike_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strikes per flight phase, rarest first; the NULL phase group reports 0."""
    counted = _folded_groups(_strikes(spark, data_dir), "phase_of_flight",
                             F.count("phase_of_flight").alias("n"))
    return counted.orderBy(F.col("n").asc(), F.col("phase_of_flight").asc_nulls_first())


def strike_phase_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean cost per phase rounded half away from zero, highest first."""
    averaged = _folded_groups(_strikes(spark, data_dir), "phase_of_flight",
                              exact_mean_half_away("cost", 0).cast("bigint").alias("avg_cost"))
    return averaged.orderBy(F.col("avg_cost").desc_nulls_last(), F.col("phase_of_flight").asc_nulls_first())


def _short_state(col: str = "state") -> F.Column:
    return F.octet_length(F.col(col)) < 5


def _avg_speed() -> F.Column:
    return exact_mean_half_away("speed", 4).cast("decimal(24,4)").alias("avg_speed")


def strike_short_state_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per state with a name under 5 bytes, filtering rows before grouping."""
    kept = _strikes(spark, data_dir).filter(F.col("state").isNotNull() & _short_state())
    return (_folded_groups(kept, "state", _avg_speed())
            .orderBy(F.col("avg_speed").desc_nulls_last(), F.col("state").asc()))


def strike_short_state_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same question asked by grouping every state first, then keeping short names."""
    grouped = _folded_groups(_strikes(spark, data_dir), "state", _avg_speed())
    return (grouped.filter(F.col("state").isNotNull() & _short_state())
            .orderBy(F.col("avg_speed").desc_nulls_last(), F.col("state").asc()))


def strike_monthly_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_strikes(spark, data_dir).filter(F.col("flight_date").isNotNull())
            .groupBy(month_start("flight_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cost") > 0).alias("n_damaging"),
                 F.coalesce(exact_sum("cost"), F.lit(0)).cast("bigint").alias("total_cost")))


def strike_top_airlines_by_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    totals = (_strikes(spark, data_dir).filter(F.col("airline").isNotNull())
              .groupBy("airline")
              .agg(F.coalesce(exact_sum("cost"), F.lit(0)).cast("bigint").alias("total_cost"),
                   F.count(F.lit(1)).alias("n")))
    return top_k_ranked(totals, [F.col("total_cost").desc(), F.col("airline").asc()], k)


def strike_damage_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_strikes(spark, data_dir)
            .groupBy("state", F.year("flight_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cost") > 0).alias("n_damaging"),
                 F.coalesce(exact_sum("cost"), F.lit(0)).cast("bigint").alias("total_cost"),
                 F.avg("cost").cast("double").alias("avg_cost")))


def strike_distinct_airlines_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct airlines (relative standard deviation ``rsd``)."""
    return _strikes(spark, data_dir).agg(F.approx_count_distinct("airline", rsd).cast("double").alias("approx_n"))


def strike_cost_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per exact phase text (rank error <= n/accuracy)."""
    qs = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (_strikes(spark, data_dir)
            .groupBy("phase_of_flight")
            .agg(F.count("cost").alias("n"), qs.alias("_q"))
            .select("phase_of_flight", "n", F.col("_q")[0].cast("int").alias("p50_cost"),
                    F.col("_q")[1].cast("int").alias("p90_cost")))


def strike_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_strikes(spark, data_dir)
            .groupBy("aircraft", _speed_category().alias("speed_category"))
            .agg(F.count(F.lit(1)).alias("n")))


def strike_state_at_row(spark: SparkSession, data_dir: str, position: int = 145) -> DataFrame:
    """The state of the strike at 1-based ``position`` in storage order."""
    return nth_row(_strikes(spark, data_dir).select("strike_id", "state"), [F.col("strike_id")], position)


def strike_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strikes(spark, data_dir).agg(F.max("flight_date").alias("flight_date"))


def strike_nth_costliest(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n-th row by cost descending (NULL costs last), counting rows, not distinct costs."""
    return nth_row(_strikes(spark, data_dir), [F.col("cost").desc_nulls_last(), F.col("strike_id")], n)


def strike_state_cost_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strikes(spark, data_dir).filter(F.col("state").isNotNull() & F.col("cost").isNotNull())


def strike_second_with_state_and_size(spark: SparkSession, data_dir: str, position: int = 2) -> DataFrame:
    kept = (_strikes(spark, data_dir)
            .filter((F.col("state") != "") & (F.col("bird_size") != ""))
            .select("strike_id", "state", "bird_size"))
    return nth_row(kept, [F.col("strike_id")], position)


def strike_week52_days(spark: SparkSession, data_dir: str, state: str = "Calder",
                       as_of: _dt.date = _dt.date(2024, 1, 1), week: int = 52) -> DataFrame:
    """Days from each week-``week`` strike in ``state`` (case and accents ignored) to ``as_of``."""
    target = fold(F.lit(state))
    return (_strikes(spark, data_dir)
            .filter(F.col("flight_date").isNotNull() & (fold("state") == target)
                    & (iso_week("flight_date") == week))
            .select("strike_id", "flight_date", days_since("flight_date", as_of).alias("days_elapsed")))


def strike_speed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strikes(spark, data_dir).select("strike_id", "aircraft", "airline", "speed",
                                            _speed_category().alias("speed_category"))


def strike_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strikes(spark, data_dir).agg(F.count_distinct(fold("aircraft")).alias("n"))


def strike_lowest_speed_h(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row by speed ascending, NULL speeds first, among aircraft starting with H or h."""
    kept = _strikes(spark, data_dir).filter(starts_with_either_case("aircraft", "H"))
    return (kept.select("strike_id", "aircraft", "speed")
            .orderBy(F.col("speed").asc_nulls_first(), F.col("strike_id")).limit(1))


def strike_min_speed_h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest known speed among aircraft starting with H or h, with the aircraft of that row."""
    kept = _strikes(spark, data_dir).filter(starts_with_either_case("aircraft", "H"))
    best = kept.agg(F.min(F.when(F.col("speed").isNotNull(),
                                 F.struct("speed", "strike_id", "aircraft"))).alias("_b"))
    return best.select(F.col("_b.aircraft").alias("aircraft"), F.col("_b.speed").alias("min_speed"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_STRIKE_COLS = "strike_id, aircraft, airline, state, flight_date, phase_of_flight, bird_size, cost, speed"


def _half_away_sql(s: str, c: str, scale_factor: int) -> str:
    return (f"CASE WHEN {c} > 0 THEN sign({s}) * ((2 * abs({s}) * {scale_factor} + {c}) // (2 * {c})) END")


_AVG_SPEED_SQL = (f"CAST(CAST({_half_away_sql('sum(speed)', 'count(speed)', 10000)} AS DECIMAL(24,0)) "
                  f"* CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4))")

REFERENCE_SQL = {
    "strike_phase_counts": ("SELECT min(phase_of_flight) AS phase_of_flight, count(phase_of_flight) AS n "
                            "FROM bird_strikes GROUP BY lower(strip_accents(phase_of_flight))"),
    "strike_phase_avg_cost": (f"SELECT min(phase_of_flight) AS phase_of_flight, CAST("
                              f"{_half_away_sql('sum(cost)', 'count(cost)', 1)} AS BIGINT) AS avg_cost "
                              f"FROM bird_strikes GROUP BY lower(strip_accents(phase_of_flight))"),
    "strike_short_state_avg_speed": (f"SELECT min(state) AS state, {_AVG_SPEED_SQL} AS avg_speed FROM bird_strikes "
                                     f"WHERE state IS NOT NULL AND strlen(state) < 5 "
                                     f"GROUP BY lower(strip_accents(state))"),
    "strike_short_state_having": (f"SELECT * FROM (SELECT min(state) AS state, {_AVG_SPEED_SQL} AS avg_speed "
                                  f"FROM bird_strikes GROUP BY lower(strip_accents(state))) "
                                  f"WHERE state IS NOT NULL AND strlen(state) < 5"),
    "strike_monthly_damage": ("SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS n, "
                              "count(*) FILTER (WHERE cost > 0) AS n_damaging, CAST(coalesce(sum(cost), 0) AS BIGINT) "
                              "AS total_cost FROM bird_strikes WHERE flight_date IS NOT NULL GROUP BY 1"),
    "strike_top_airlines_by_cost": (
        "SELECT CAST(rank AS INTEGER) AS rank, airline, total_cost, n FROM (SELECT airline, total_cost, n, "
        "row_number() OVER (ORDER BY total_cost DESC, airline) AS rank FROM (SELECT airline, "
        "CAST(coalesce(sum(cost), 0) AS BIGINT) AS total_cost, count(*) AS n FROM bird_strikes "
        "WHERE airline IS NOT NULL GROUP BY airline)) WHERE rank <= 10"),
    "strike_damage_by_state_year": ("SELECT state, CAST(year(flight_date) AS INTEGER) AS year, count(*) AS n, "
                                    "count(*) FILTER (WHERE cost > 0) AS n_damaging, CAST(coalesce(sum(cost), 0) "
                                    "AS BIGINT) AS total_cost, avg(cost) AS avg_cost FROM bird_strikes GROUP BY 1, 2"),
    "strike_label_counts": ("SELECT aircraft, CASE WHEN speed IS NULL OR speed < 100 THEN 'LOW SPEED' "
                            "ELSE 'HIGH SPEED' END AS speed_category, count(*) AS n FROM bird_strikes GROUP BY 1, 2"),
    "strike_state_at_row": "SELECT strike_id, state FROM bird_strikes ORDER BY strike_id LIMIT 1 OFFSET 144",
    "strike_latest_date": "SELECT max(flight_date) AS flight_date FROM bird_strikes",
    "strike_nth_costliest": (f"SELECT {_STRIKE_COLS} FROM bird_strikes ORDER BY cost DESC NULLS LAST, strike_id "
                             f"LIMIT 1 OFFSET 49"),
    "strike_state_cost_present": (f"SELECT {_STRIKE_COLS} FROM bird_strikes "
                                  f"WHERE state IS NOT NULL AND cost IS NOT NULL"),
    "strike_second_with_state_and_size": ("SELECT strike_id, state, bird_size FROM bird_strikes WHERE state <> '' "
                                          "AND bird_size <> '' ORDER BY strike_id LIMIT 1 OFFSET 1"),
    "strike_week52_days": ("SELECT strike_id, flight_date, CAST(DATE '2024-01-01' - flight_date AS INTEGER) "
                           "AS days_elapsed FROM bird_strikes WHERE flight_date IS NOT NULL AND "
                           "lower(strip_accents(state)) = 'calder' AND weekofyear(flight_date) = 52"),
    "strike_speed_category": ("SELECT strike_id, aircraft, airline, speed, CASE WHEN speed IS NULL OR speed < 100 "
                              "THEN 'LOW SPEED' ELSE 'HIGH SPEED' END AS speed_category FROM bird_strikes"),
    "strike_distinct_aircraft": ("SELECT count(DISTINCT lower(strip_accents(aircraft))) AS n FROM bird_strikes"),
    "strike_lowest_speed_h": ("SELECT strike_id, aircraft, speed FROM bird_strikes WHERE aircraft LIKE 'H%' "
                              "OR aircraft LIKE 'h%' ORDER BY speed ASC NULLS FIRST, strike_id LIMIT 1"),
    "strike_min_speed_h": ("SELECT (SELECT aircraft FROM bird_strikes WHERE (aircraft LIKE 'H%' OR aircraft LIKE 'h%') "
                           "AND speed IS NOT NULL ORDER BY speed, strike_id LIMIT 1) AS aircraft, "
                           "(SELECT min(speed) FROM bird_strikes WHERE aircraft LIKE 'H%' OR aircraft LIKE 'h%') "
                           "AS min_speed"),
}
