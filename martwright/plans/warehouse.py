"""The incident warehouse: enrichment, the stored warehouse and its data marts.

Every incident row is left-joined to the four cleaned place dimensions on
(state, city) = (state, city_cleaned), ignoring case and accents.  The four
dimensions are first conformed into one profile row per place key, so the
fact table is joined once, not four times.  The profile is broadcast when the
raw dimension row counts prove it small; the fact is then never shuffled for
the join, and a place holding a large share of incidents costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numeric import bround0, share_half_away
from martwright.functions.text import race_group
from martwright.operators.joins import checked_broadcast, row_bound
from martwright.functions.labels import label_threshold
from martwright.plans.dimensions import (
    DIMENSIONS, MAJORITY_THRESHOLD, cleaned_dimension, cleaned_dimensions, dimension_row_bound, match_keys,
    profile_by_key)
from martwright.sources.store import (
    is_published, open_published, parts, publish_version, publish_view, published_version, store_table, write_version)
from martwright.sources.tables import read_table

WAREHOUSE_COLUMNS = ["id", "city", "state", "race", "share_black", "black_pop_ratio",
                     "percent_completed_hs", "median_income", "avg_poverty_rate"]

WAREHOUSE_SCHEMA = ("id bigint, city string, state string, race string, share_black double, black_pop_ratio string, "
                    "percent_completed_hs double, median_income double, avg_poverty_rate double")

# Which load brought a stored row: the first one, or a batch of a stream.
LOAD = "load"
FIRST_LOAD = "first"

MATCH_FLAGS = [f"_m_{name}" for name in DIMENSIONS]


def fact_keys(incidents: DataFrame, exact_text: bool = False) -> DataFrame:
    load = [c for c in incidents.columns if c == LOAD]
    return incidents.select("id", "city", "state", "race", *load, *match_keys("state", "city", exact_text))


def enrich(incidents: DataFrame, cleaned: dict[str, DataFrame], bound: int,
           multiplicity: bool = False, exact_text: bool = False) -> DataFrame:
    """Incident rows with every warehouse measure and a match column per dimension.

    Places match ignoring case and accents; ``exact_text`` matches the text as written.
    """
    profile = profile_by_key(cleaned, multiplicity, exact_text)
    return enrich_with_profile(incidents, profile, bound, exact_text)


def enrich_with_profile(incidents: DataFrame, profile: DataFrame, bound: int,
                        exact_text: bool = False) -> DataFrame:
    """Left-join incidents to a place profile (one row per state and city key)."""
    keyed = fact_keys(incidents, exact_text)
    return keyed.join(checked_broadcast(profile, bound), ["_k_state", "_k_city"], "left")


def enriched_incidents(spark: SparkSession, data_dir: str, exact_text: bool = False) -> DataFrame:
    """Warehouse columns plus ``_m_<dim>`` match flags, computed lazily."""
    incidents = read_table(spark, data_dir, "incidents")
    return enrich(incidents, cleaned_dimensions(spark, data_dir), dimension_row_bound(spark, data_dir),
                  exact_text=exact_text)


def warehouse_frame(spark: SparkSession, data_dir: str, exact_text: bool = False) -> DataFrame:
    """The nine-column warehouse, computed lazily (not stored)."""
    return enriched_incidents(spark, data_dir, exact_text).select(*WAREHOUSE_COLUMNS)


def check_row_counts(source_rows: int, warehouse_rows: int) -> None:
    if source_rows != warehouse_rows:
        raise RuntimeError(f"warehouse has {warehouse_rows} rows but the fact has {source_rows}")


def accept_warehouse(warehouse: DataFrame, source_rows: int, name: str = "warehouse") -> DataFrame:
    """Store ``warehouse`` and publish it as ``name`` once it has as many rows as its source.

    A version with another row count stays unpublished and raises an error, so readers keep the previous one.
    """
    return publish_complete(warehouse.sparkSession, write_loads(warehouse.withColumn(LOAD, F.lit(FIRST_LOAD)), name), source_rows, name)


def write_loads(warehouse: DataFrame, name: str) -> str:
    return write_version(warehouse.select(*WAREHOUSE_COLUMNS, LOAD), name, [LOAD])


def publish_complete(spark: SparkSession, path: str, source_rows: int, name: str) -> DataFrame:
    stored = spark.read.schema(f"{WAREHOUSE_SCHEMA}, {LOAD} string").parquet(path).drop(LOAD)
    check_row_counts(source_rows, stored.count())
    publish_version(spark, name, path)
    stored.createOrReplaceTempView(name)
    return stored


def open_warehouse(spark: SparkSession, name: str = "warehouse") -> DataFrame:
    """The rows of the published warehouse ``name``, those that streams added included, with the load that brought each."""
    return open_published(spark, name, f"{WAREHOUSE_SCHEMA}, {LOAD} string")


def revise_warehouse(spark: SparkSession, dimension_dir: str, name: str = "warehouse") -> DataFrame:
    """Give every row of the published warehouse ``name`` the measures of the place tables in ``dimension_dir``.

    Rows that came by stream are kept and stay marked, so a stream that is resumed afterwards adds none twice.  Readers get the
    earlier version until the new one is complete.  If a stream adds rows meanwhile, the new version lacks them: it is
    not published, and an error asks for another run.
    """
    loads = parts(spark, published_version(spark, name), LOAD)
    # A stream only ever repeats its latest batch, so earlier ones can join the first load, which keeps the table in few folders.
    latest = {load.rsplit("-", 1)[0]: load for load in loads if load != FIRST_LOAD}
    held = open_warehouse(spark, name).withColumn(LOAD, F.when(F.col(LOAD).isin(*latest.values()), F.col(LOAD)).otherwise(FIRST_LOAD))
    path = write_loads(enrich(held, cleaned_dimensions(spark, dimension_dir), dimension_row_bound(spark, dimension_dir)), name)
    return publish_complete(spark, path, open_warehouse(spark, name).count(), name)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four cleaned dimensions and the warehouse, reconcile row counts, and publish it."""
    return build_warehouse_of(read_table(spark, data_dir, "incidents"), data_dir)


def build_warehouse_of(incidents: DataFrame, dimension_dir: str, name: str = "warehouse") -> DataFrame:
    """The warehouse of these ``incidents``, published as ``name``.

    A name under which a stream has added rows is refused, as they would be lost; see :func:`revise_warehouse`.
    """
    spark = incidents.sparkSession
    if is_published(spark, name) and set(parts(spark, published_version(spark, name), LOAD)) - {FIRST_LOAD}:
        raise RuntimeError(f"{name} holds rows that a stream added; revise it, or build the warehouse under another name")
    cleaned = cleaned_dimensions(spark, dimension_dir)
    stored = {dim: store_table(df, f"clean_{DIMENSIONS[dim].table}") for dim, df in cleaned.items()}
    return accept_warehouse(enrich(incidents, stored, row_bound(*stored.values())), incidents.count(), name)


# --- data marts over a warehouse DataFrame -------------------------------------------------

def _total_over_groups(col: str) -> F.Column:
    # Runs over the aggregated groups only (a handful of rows), never over raw rows.
    return F.sum(col).over(Window.partitionBy())


def mart_incident_count_of(warehouse: DataFrame) -> DataFrame:
    return warehouse.agg(F.count(F.lit(1)).alias("n"))


def mart_distribution_of(warehouse: DataFrame) -> DataFrame:
    grouped = warehouse.groupBy(race_group("race").alias("race")).agg(
        F.count("race").alias("n"), F.count(F.lit(1)).alias("_rows"))
    return grouped.select("race", "n", share_half_away(F.col("n"), _total_over_groups("_rows")).alias("proportion"))


def mart_majority_minority_of(warehouse: DataFrame, race: str = "B") -> DataFrame:
    grouped = (warehouse.filter(F.upper("race") == race.upper())
               .groupBy("black_pop_ratio").agg(F.count(F.lit(1)).alias("n")))
    return grouped.select("black_pop_ratio", "n",
                          share_half_away(F.col("n"), _total_over_groups("n")).alias("proportion"))


def _stats(measure: str, label: str) -> list:
    m = F.col(measure)
    return [bround0(F.avg(m)).alias(f"avg_{label}"), bround0(F.min(m)).alias(f"min_{label}"),
            bround0(F.max(m)).alias(f"max_{label}"), bround0(F.stddev_pop(m)).alias(f"std_{label}")]


def _stats_mart(warehouse: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    for measure, label in pairs:
        aggs += _stats(measure, label)
    return warehouse.groupBy(race_group("race").alias("race")).agg(*aggs)


def mart_poverty_stats_of(warehouse: DataFrame) -> DataFrame:
    return _stats_mart(warehouse, [("avg_poverty_rate", "poverty_rate")])


def mart_income_stats_of(warehouse: DataFrame) -> DataFrame:
    return _stats_mart(warehouse, [("median_income", "median_income")])


def mart_income_and_poverty_of(warehouse: DataFrame) -> DataFrame:
    return _stats_mart(warehouse, [("median_income", "median_income"), ("avg_poverty_rate", "poverty_rate")])


def mart_schooling_stats_of(warehouse: DataFrame) -> DataFrame:
    return _stats_mart(warehouse, [("percent_completed_hs", "completed_hs")])


MARTS = {
    "mart_incident_count": mart_incident_count_of,
    "mart_distribution": mart_distribution_of,
    "mart_majority_minority": mart_majority_minority_of,
    "mart_poverty_stats": mart_poverty_stats_of,
    "mart_income_stats": mart_income_stats_of,
    "mart_income_and_poverty": mart_income_and_poverty_of,
}


def _view_share_sql(n: str, total: str) -> str:
    """Spark SQL: n / total rounded half away from zero to 4 decimals, exactly (non-negative counts)."""
    return f"CAST(CAST((2 * {n} * 10000 + {total}) div (2 * {total}) AS DECIMAL(38,0)) / 10000 AS DECIMAL(24,4))"


def _view_stats_sql(measure: str, label: str) -> str:
    return ", ".join(f"CAST(bround({fn}({measure}), 0) AS DOUBLE) AS {name}_{label}"
                     for fn, name in (("avg", "avg"), ("min", "min"), ("max", "max"), ("stddev_pop", "std")))


def mart_view_sql(source: str = "warehouse") -> dict[str, str]:
    """The marts as Spark SQL over the view ``source``; a view defined by this text reads the
    current warehouse each time it is queried."""
    race = "upper(race)"
    return {
        "mart_incident_count": f"SELECT count(*) AS n FROM {source}",
        "mart_distribution": (
            f"SELECT race, n, {_view_share_sql('n', 'total')} AS proportion FROM (SELECT {race} AS race, "
            f"count(race) AS n, sum(count(*)) OVER () AS total FROM {source} GROUP BY {race})"),
        "mart_majority_minority": (
            f"SELECT black_pop_ratio, n, {_view_share_sql('n', 'total')} AS proportion FROM (SELECT black_pop_ratio, "
            f"count(*) AS n, sum(count(*)) OVER () AS total FROM {source} WHERE {race} = 'B' "
            f"GROUP BY black_pop_ratio)"),
        "mart_poverty_stats": (f"SELECT {race} AS race, count(*) AS n, "
                               f"{_view_stats_sql('avg_poverty_rate', 'poverty_rate')} FROM {source} GROUP BY {race}"),
        "mart_income_stats": (f"SELECT {race} AS race, count(*) AS n, "
                              f"{_view_stats_sql('median_income', 'median_income')} FROM {source} GROUP BY {race}"),
        "mart_income_and_poverty": (
            f"SELECT {race} AS race, count(*) AS n, {_view_stats_sql('median_income', 'median_income')}, "
            f"{_view_stats_sql('avg_poverty_rate', 'poverty_rate')} FROM {source} GROUP BY {race}"),
    }


def publish_marts(spark: SparkSession, warehouse_view: str = "warehouse") -> dict[str, DataFrame]:
    """Publish every mart as a named view that reads the stored warehouse on each access.

    The views are defined by SQL text over the view name, so repointing
    ``warehouse_view`` at a new stored version changes what every mart reads.
    """
    return {name: publish_view(spark, name, sql) for name, sql in mart_view_sql(warehouse_view).items()}


def open_marts(spark: SparkSession, name: str = "warehouse") -> dict[str, DataFrame]:
    """Open the published warehouse ``name`` in this session, with every mart as a view over it."""
    open_warehouse(spark, name).drop(LOAD).createOrReplaceTempView(name)
    return publish_marts(spark, name)


def mart_figures(marts: dict[str, DataFrame]) -> DataFrame:
    """Every number of the marts as one row: ``mart``, ``grp`` (its race or majority label), ``figure``, ``value``."""
    parts = []
    for name, mart in marts.items():
        groups = [c for c in mart.columns if c in ("race", "black_pop_ratio")]
        figures = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value"))
                            for c in mart.columns if c not in groups])
        group = F.col(groups[0]) if groups else F.lit(None).cast("string")
        parts.append(mart.select(F.lit(name).alias("mart"), group.alias("grp"), F.inline(figures)))
    return reduce(DataFrame.unionByName, parts)


# --- jobs taking (spark, data_dir) ---------------------------------------------------------

def published_mart_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the warehouse, then read every mart by name in a session that built none of them."""
    build_warehouse(spark, data_dir)
    figures = mart_figures(open_marts(spark.newSession()))
    return spark.read.schema(figures.schema).parquet(write_version(figures, "mart_figures"))


def mart_incident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_incident_count_of(warehouse_frame(spark, data_dir))


def mart_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_distribution_of(warehouse_frame(spark, data_dir))


def mart_majority_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_majority_minority_of(warehouse_frame(spark, data_dir))


def mart_poverty_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_poverty_stats_of(warehouse_frame(spark, data_dir))


def mart_income_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_income_stats_of(warehouse_frame(spark, data_dir))


def mart_income_and_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_income_and_poverty_of(warehouse_frame(spark, data_dir))


def mart_schooling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_schooling_stats_of(warehouse_frame(spark, data_dir))


INCOME_BANDS = [(30000, "under_30000"), (50000, "30000_to_49999"), (75000, "50000_to_74999")]


def income_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per band of the place median income, with each band's share."""
    income = F.col("median_income")
    band = F.when(income.isNull(), F.lit("unknown"))
    for upper, label in INCOME_BANDS:
        band = band.when(income < upper, F.lit(label))
    band = band.otherwise(F.lit("75000_plus"))
    grouped = warehouse_frame(spark, data_dir).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select("band", "n", (F.col("n") / _total_over_groups("n")).cast("double").alias("share"))


def median_income_by_race_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the place median income per race, one value per incident.

    ``percentile_approx`` keeps a bounded sketch per group, so a race holding most
    rows never gathers its values in one task.
    """
    income = F.col("median_income")
    return (warehouse_frame(spark, data_dir)
            .groupBy(race_group("race").alias("race"))
            .agg(F.count(income).alias("n"),
                 F.percentile_approx(income, 0.5, accuracy).cast("double").alias("approx_median")))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension, incident rows that found a place and rows that did not."""
    enriched = enriched_incidents(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"_m_{name}")).alias(f"_hit_{name}") for name in DIMENSIONS]
    counted = enriched.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("dimension"), F.col(f"_hit_{name}").alias("matched"),
                     (F.col("_rows") - F.col(f"_hit_{name}")).alias("unmatched"),
                     (F.col(f"_hit_{name}") / F.col("_rows")).cast("double").alias("match_rate"))
            for name in DIMENSIONS]
    return counted.select(F.inline(F.array(*rows)))


def unmatched_of(enriched: DataFrame) -> DataFrame:
    """Exact (state, city) pairs of enriched incidents that matched no dimension, with row counts."""
    no_match = F.lit(True)
    for flag in MATCH_FLAGS:
        no_match = no_match & F.col(flag).isNull()
    return enriched.filter(no_match).groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"))


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact (state, city) pairs of incidents that no cleaned dimension knows."""
    return unmatched_of(enriched_incidents(spark, data_dir))


# Race codes and the census share column of the same group.
RACE_SHARE_COLUMNS = {"W": "share_white", "B": "share_black", "N": "share_native_american",
                      "A": "share_asian", "H": "share_hispanic"}


def own_race_majority_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each race with a census share, incidents where that race is a local minority or majority.

    The race-share dimension is matched as in the warehouse; the share of the
    victim's own race labels the place ``minority`` (below 50), ``majority`` (50
    or more) or NULL (no match or no share).  ``proportion`` is the group's share
    of that race's incidents, rounded half away from zero to 4 decimals.
    """
    cleaned = cleaned_dimension(spark, data_dir, "race_share")
    shares = cleaned.select(*match_keys(), *RACE_SHARE_COLUMNS.values())
    bound = dimension_row_bound(spark, data_dir)
    fact = (read_table(spark, data_dir, "incidents")
            .select(race_group("race").alias("race"), *match_keys("state", "city"))
            .filter(F.col("race").isin(*RACE_SHARE_COLUMNS)))
    joined = fact.join(checked_broadcast(shares, bound), ["_k_state", "_k_city"], "left")
    own_share = None
    for code, column in RACE_SHARE_COLUMNS.items():
        own_share = (F.when(F.col("race") == code, F.col(column)) if own_share is None
                     else own_share.when(F.col("race") == code, F.col(column)))
    label = label_threshold(own_share, MAJORITY_THRESHOLD, "minority", "majority")
    grouped = joined.groupBy("race", label.alias("own_race_ratio")).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over at most three aggregated rows per race.
    total = F.sum("n").over(Window.partitionBy("race"))
    return grouped.select("race", "own_race_ratio", "n", share_half_away(F.col("n"), total).alias("proportion"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows against warehouse rows for the intended and the literal cleaning.

    The literal warehouse repeats an incident once per combination of matching
    dimension rows, so its size is the sum over incidents of the product of the
    per-dimension match counts; it is computed from those counts without
    materialising the multiplied rows.  Both modes' counts ride on one profile,
    so the fact table is scanned and joined once.
    """
    incidents = read_table(spark, data_dir, "incidents")
    bound = dimension_row_bound(spark, data_dir)
    key = ["_k_state", "_k_city"]
    intent = profile_by_key(cleaned_dimensions(spark, data_dir), multiplicity=True)
    literal = profile_by_key(cleaned_dimensions(spark, data_dir, literal=True), multiplicity=True)
    counts = (intent.select(*key, *[F.col(f).alias(f"_i{f}") for f in MATCH_FLAGS])
              .join(literal.select(*key, *[F.col(f).alias(f"_l{f}") for f in MATCH_FLAGS]), key, "full_outer"))
    # The profile holds one row per place key, so its size is bounded by the raw dimension rows.
    joined = fact_keys(incidents).join(checked_broadcast(counts, bound), key, "left")

    def copies(prefix: str) -> F.Column:
        product = F.lit(1).cast("bigint")
        for flag in MATCH_FLAGS:
            product = product * F.coalesce(F.col(f"{prefix}{flag}"), F.lit(1)).cast("bigint")
        return F.coalesce(F.sum(product), F.lit(0)).cast("bigint")

    counted = joined.agg(F.count(F.lit(1)).alias("source_rows"), copies("_i").alias("intent_rows"),
                         copies("_l").alias("literal_rows"))
    modes = [F.struct(F.lit(mode).alias("mode"), F.col("source_rows"), F.col(f"{mode}_rows").alias("warehouse_rows"),
                      (F.col("source_rows") == F.col(f"{mode}_rows")).alias("equal"))
             for mode in ("intent", "literal")]
    return counted.select(F.inline(F.array(*modes)))

# --- reference SQL (DuckDB) -----------------------------------------------------------------

def warehouse_sql(more: str = "NULL AS more", literal: bool = False) -> str:
    from martwright.plans.dimensions import cleaned_sql, literal_sql

    dims = {name: (literal_sql(d) if literal else cleaned_sql(d)) for name, d in DIMENSIONS.items()}
    if literal:
        dims["race_share"] = (f"SELECT *, CASE WHEN share_black < 50 THEN 'Black_minority' "
                              f"WHEN share_black >= 50 THEN 'Black_majority' END AS black_pop_ratio "
                              f"FROM ({dims['race_share']})")

    def on(alias: str) -> str:
        return (f"lower(strip_accents(i.state)) = lower(strip_accents({alias}.state)) AND "
                f"lower(strip_accents(i.city)) = lower(strip_accents({alias}.city_cleaned))")

    return ("SELECT i.id, i.city, i.state, i.race, r.share_black, r.black_pop_ratio, "
            "s.percent_completed_hs, m.median_income, p.avg_poverty_rate, "
            "m.city IS NOT NULL AS hit_income, p.city IS NOT NULL AS hit_poverty, "
            f"r.city IS NOT NULL AS hit_race_share, s.city IS NOT NULL AS hit_schooling, {more} FROM incidents i "
            f"LEFT JOIN ({dims['race_share']}) r ON {on('r')} "
            f"LEFT JOIN ({dims['schooling']}) s ON {on('s')} "
            f"LEFT JOIN ({dims['income']}) m ON {on('m')} "
            f"LEFT JOIN ({dims['poverty']}) p ON {on('p')}")


def _share_sql(n: str, total: str) -> str:
    return f"CAST((2 * {n} * 10000 + {total}) // (2 * {total}) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4))"


def _stats_sql(measure: str, label: str) -> str:
    return ", ".join(f"round_even({fn}({measure}), 0) AS {fn_name}_{label}" for fn, fn_name in
                     (("avg", "avg"), ("min", "min"), ("max", "max"), ("stddev_pop", "std")))


def _own_race_sql() -> str:
    from martwright.plans.dimensions import cleaned_sql

    own = " ".join(f"WHEN '{code}' THEN r.{col}" for code, col in RACE_SHARE_COLUMNS.items())
    codes = ", ".join(f"'{c}'" for c in RACE_SHARE_COLUMNS)
    return (f"SELECT race, own_race_ratio, n, CAST({_share_sql('n', 'total')} AS DECIMAL(24,4)) AS proportion "
            f"FROM (SELECT race, own_race_ratio, count(*) AS n, sum(count(*)) OVER (PARTITION BY race) AS total "
            f"FROM (SELECT upper(i.race) AS race, CASE WHEN s < 50 THEN 'minority' WHEN s >= 50 THEN 'majority' END "
            f"AS own_race_ratio FROM (SELECT i.race, CASE upper(i.race) {own} END AS s FROM incidents i "
            f"LEFT JOIN ({cleaned_sql(DIMENSIONS['race_share'])}) r ON lower(strip_accents(i.state)) = "
            f"lower(strip_accents(r.state)) AND lower(strip_accents(i.city)) = lower(strip_accents(r.city_cleaned)) "
            f"WHERE upper(i.race) IN ({codes})) i) GROUP BY 1, 2)")


def _figures_sql(marts: dict[str, str]) -> str:
    """DuckDB: the figures of the marts, one row each."""
    columns = {"mart_incident_count": ["n"], "mart_distribution": ["n", "proportion"],
               "mart_majority_minority": ["n", "proportion"]}
    stats = {"mart_poverty_stats": ["poverty_rate"], "mart_income_stats": ["median_income"],
             "mart_income_and_poverty": ["median_income", "poverty_rate"]}
    columns |= {mart: ["n", *[f"{s}_{label}" for label in labels for s in ("avg", "min", "max", "std")]]
                for mart, labels in stats.items()}
    group = {"mart_incident_count": "NULL", "mart_majority_minority": "black_pop_ratio"}
    return " UNION ALL ".join(
        f"SELECT '{mart}' AS mart, CAST({group.get(mart, 'race')} AS VARCHAR) AS grp, '{c}' AS figure, "
        f"CAST({c} AS DOUBLE) AS value FROM ({marts[mart]})" for mart, names in columns.items() for c in names)


def _warehouse_reference_sql() -> dict[str, str]:
    wh = f"({warehouse_sql()})"
    cols = ", ".join(WAREHOUSE_COLUMNS)
    sql = {
        "build_warehouse": f"SELECT {cols} FROM {wh}",
        "mart_incident_count": f"SELECT count(*) AS n FROM {wh}",
        "mart_distribution": (
            f"SELECT race, n, CAST({_share_sql('n', 'total')} AS DECIMAL(24,4)) AS proportion FROM "
            f"(SELECT upper(race) AS race, count(race) AS n, sum(count(*)) OVER () AS total FROM {wh} GROUP BY 1)"),
        "mart_majority_minority": (
            f"SELECT black_pop_ratio, n, CAST({_share_sql('n', 'total')} AS DECIMAL(24,4)) AS proportion FROM "
            f"(SELECT black_pop_ratio, count(*) AS n, sum(count(*)) OVER () AS total FROM {wh} "
            f"WHERE upper(race) = 'B' GROUP BY 1)"),
        "mart_poverty_stats": (f"SELECT upper(race) AS race, count(*) AS n, "
                               f"{_stats_sql('avg_poverty_rate', 'poverty_rate')} FROM {wh} GROUP BY 1"),
        "mart_income_stats": (f"SELECT upper(race) AS race, count(*) AS n, "
                              f"{_stats_sql('median_income', 'median_income')} FROM {wh} GROUP BY 1"),
        "mart_income_and_poverty": (
            f"SELECT upper(race) AS race, count(*) AS n, {_stats_sql('median_income', 'median_income')}, "
            f"{_stats_sql('avg_poverty_rate', 'poverty_rate')} FROM {wh} GROUP BY 1"),
        "mart_schooling_stats": (f"SELECT upper(race) AS race, count(*) AS n, "
                                 f"{_stats_sql('percent_completed_hs', 'completed_hs')} FROM {wh} GROUP BY 1"),
        "income_band_distribution": (
            f"SELECT band, n, n / sum(n) OVER () AS share FROM (SELECT CASE WHEN median_income IS NULL "
            f"THEN 'unknown' WHEN median_income < 30000 THEN 'under_30000' WHEN median_income < 50000 "
            f"THEN '30000_to_49999' WHEN median_income < 75000 THEN '50000_to_74999' ELSE '75000_plus' END "
            f"AS band, count(*) AS n FROM {wh} GROUP BY 1)"),
        "enrichment_coverage": " UNION ALL ".join(
            f"SELECT '{d}' AS dimension, count(*) FILTER (WHERE hit_{d}) AS matched, "
            f"count(*) FILTER (WHERE NOT hit_{d}) AS unmatched, "
            f"count(*) FILTER (WHERE hit_{d}) / count(*) AS match_rate FROM {wh}" for d in DIMENSIONS),
        "unmatched_places": (f"SELECT state, city, count(*) AS n FROM {wh} WHERE NOT (hit_income OR hit_poverty "
                             f"OR hit_race_share OR hit_schooling) GROUP BY state, city"),
        "own_race_majority_minority": _own_race_sql(),
        "reconcile_counts": (
            f"SELECT mode, source_rows, warehouse_rows, source_rows = warehouse_rows AS equal FROM ("
            f"SELECT 'intent' AS mode, (SELECT count(*) FROM incidents) AS source_rows, "
            f"(SELECT count(*) FROM {wh}) AS warehouse_rows "
            f"UNION ALL SELECT 'literal', (SELECT count(*) FROM incidents), "
            f"(SELECT count(*) FROM ({warehouse_sql(literal=True)})))"),
    }
    sql["published_mart_figures"] = _figures_sql(sql)
    return sql


REFERENCE_SQL = _warehouse_reference_sql()
