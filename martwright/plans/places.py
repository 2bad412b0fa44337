"""Jobs over the census place dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.labels import label_threshold
from martwright.functions.text import fold
from martwright.operators.asof import last_before
from martwright.operators.cleaning import duplicate_places, normalize_places
from martwright.operators.joins import checked_broadcast, row_bound
from martwright.operators.quality import Constraints, count_violations
from martwright.plans.dimensions import (
    DIMENSIONS, MAJORITY_THRESHOLD, accepted_rows, clean_literal, cleaned_dimension, cleaned_dimensions, match_keys,
    profile_by_key)
from martwright.sources.store import store_table
from martwright.sources.tables import read_table

_OUTPUT_COLUMNS = {
    "income": ["state", "city", "city_cleaned", "median_income", "id"],
    "poverty": ["state", "city", "city_cleaned", "avg_poverty_rate", "id"],
    "race_share": ["state", "city", "city_cleaned", "share_white", "share_black", "share_native_american",
                   "share_asian", "share_hispanic", "id", "black_pop_ratio"],
    "schooling": ["state", "city", "city_cleaned", "percent_completed_hs", "id"],
}


def normalize_place_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted income row with ``city_cleaned`` and ``id`` added; repeats kept."""
    return normalize_places(accepted_rows(spark, data_dir, DIMENSIONS["income"]))


def _clean_and_store(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    cleaned = cleaned_dimension(spark, data_dir, name).select(*_OUTPUT_COLUMNS[name])
    return store_table(cleaned, f"clean_{DIMENSIONS[name].table}")


def clean_place_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "income")


def clean_place_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "poverty")


def clean_place_race_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "race_share")


def clean_place_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "schooling")


def clean_place_income_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income dimension de-duplicated exactly as the original procedure did."""
    dim = DIMENSIONS["income"]
    return clean_literal(accepted_rows(spark, data_dir, dim), dim).select(*_OUTPUT_COLUMNS["income"])


def clean_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store all four dimensions; list every kept place per dimension."""
    parts = []
    for name in DIMENSIONS:
        stored = _clean_and_store(spark, data_dir, name)
        parts.append(stored.select(F.lit(name).alias("dimension"), "id", "state", "city", "city_cleaned"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def place_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income places held by more than one row, with the count and the preferred row."""
    dim = DIMENSIONS["income"]
    normalized = normalize_places(accepted_rows(spark, data_dir, dim))
    return duplicate_places(normalized, list(dim.measures)).select("id", "state", "city_cleaned", "city", "n")


def place_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place across the four cleaned dimensions, measures side by side.

    The four cleaned dimensions are stacked and aggregated once per place key (one
    shuffle).  A key is normally held by one cleaned row per dimension; should two
    rows of a dimension differ only around the hyphen, the smallest
    (state, city_cleaned) wins.
    """
    measure_of = {"income": "median_income", "poverty": "avg_poverty_rate",
                  "schooling": "percent_completed_hs", "race_share": "share_black"}
    key = fold(F.concat(F.col("state"), F.lit("-"), F.col("city_cleaned"))).alias("place_key")
    stacked = None
    for name, measure in measure_of.items():
        part = (cleaned_dimension(spark, data_dir, name)
                .select(key, F.lit(name).alias("_dim"),
                        F.struct("state", "city_cleaned", F.col(measure).alias("v")).alias("_row"))
                .filter(F.col("place_key").isNotNull()))
        stacked = part if stacked is None else stacked.unionByName(part)
    picked = stacked.groupBy("place_key").agg(
        *[F.min(F.when(F.col("_dim") == name, F.col("_row"))).alias(f"_{name}") for name in measure_of])
    n_dims = sum(F.col(f"_{name}").isNotNull().cast("int") for name in measure_of)
    return picked.select(
        "place_key", *[F.col(f"_{name}.v").alias(measure) for name, measure in measure_of.items()],
        label_threshold(F.col("_race_share.v"), MAJORITY_THRESHOLD, "Black_minority", "Black_majority")
        .alias("black_pop_ratio"),
        n_dims.cast("int").alias("n_dimensions")).select(
        "place_key", "median_income", "avg_poverty_rate", "percent_completed_hs", "share_black",
        "black_pop_ratio", "n_dimensions")


def constraint_check_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width and key violations of the four raw census tables, before cleaning."""
    parts = []
    for dim in DIMENSIONS.values():
        rules = Constraints(unique_keys=(("state", "city"),),
                            max_length={"state": 8, "city": dim.city_width},
                            key_rule_name="duplicate_key", key_skips_nulls=False)
        checked = count_violations(read_table(spark, data_dir, dim.table), rules)
        parts.append(checked.select(F.lit(dim.table).alias("table_name"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- fuzzy place-name matching ---------------------------------------------------------------

# Suffixes dropped before names are compared, whatever their case.
MATCH_SUFFIXES = ("city", "town", "cdp", "village", "borough")
MAX_EDIT_DISTANCE = 2


def _comparable_name(col: F.Column) -> F.Column:
    """Folded name without surrounding white space or a trailing place-type suffix."""
    suffixes = "|".join(MATCH_SUFFIXES)
    return F.regexp_replace(F.trim(fold(col)), rf"(?:\s+(?:{suffixes}))+\z", "")


def _pieces(places: DataFrame) -> DataFrame:
    """Three pieces of every place name, with the name's length and the piece's number.

    Two edits touch at most two of the pieces, so a name within distance 2 holds at least one
    of them unchanged, at most two characters from its place.
    """
    return places.withColumn("_length", F.length("_place_name")).withColumn(
        "_piece", F.explode(F.array(*map(F.lit, range(3))))).withColumn(
        "_text", F.expr("substr(_place_name, _length * _piece div 3 + 1, "
                        "_length * (_piece + 1) div 3 - _length * _piece div 3)"))


def _windows(names: DataFrame) -> DataFrame:
    """Every text that a piece of a place name within distance 2 could have in ``_name``."""
    lengths = names.withColumn("_length", F.expr(
        "explode(sequence(greatest(length(_name) - 2, 0), length(_name) + 2))"))
    starts = lengths.withColumn("_piece", F.explode(F.array(*map(F.lit, range(3))))).withColumn(
        "_start", F.expr("explode(sequence(_length * _piece div 3 - 2, _length * _piece div 3 + 2))"))
    size = F.expr("_length * (_piece + 1) div 3 - _length * _piece div 3")
    return starts.withColumn("_size", size).filter("_start >= 0 AND _start + _size <= length(_name)").withColumn(
        "_text", F.expr("substr(_name, _start + 1, _size)")).drop("_start", "_size").distinct()


def place_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incident places that no cleaned dimension knows to the most likely census place.

    First by the trimmed name as written, then without place-type suffixes, then
    by edit distance up to 2 within the same (non-blank) state.  One row per
    unmatched (state, city) pair with its incident count; ``method`` is
    ``normalized``, ``fuzzy`` or NULL when no place is close enough, and
    ``n_candidates`` counts the places sharing the best score (ties are broken
    by the smallest state and cleaned name).
    """
    from martwright.plans.warehouse import enrich, unmatched_of

    stored = {name: store_table(df, f"clean_{DIMENSIONS[name].table}")
              for name, df in cleaned_dimensions(spark, data_dir).items()}
    enriched = enrich(read_table(spark, data_dir, "incidents"), stored, row_bound(*stored.values()))
    return match_places(unmatched_of(enriched), stored)


def match_places(pairs: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The most likely place of the ``stored`` dimensions for each pair (``state``, ``city``, ``n``) that none of them knows.

    The pairs and the candidate names are each computed once and stored; every later step
    reads the stored tables.
    """
    unmatched = store_table(pairs.select(
        "state", "city", "n", fold(F.trim(F.col("state"))).alias("_k_state"),
        fold(F.trim(F.col("city"))).alias("_written"), _comparable_name(F.col("city")).alias("_name")), "place_match_unmatched")

    places = None
    for df in stored.values():
        part = df.select("state", "city_cleaned")
        places = part if places is None else places.unionByName(part)
    places = store_table(
        places.filter(F.col("state").isNotNull() & F.col("city_cleaned").isNotNull())
        .select(fold(F.trim(F.col("state"))).alias("_k_state"),
                fold(F.trim(F.col("city_cleaned"))).alias("_place_written"),
                _comparable_name(F.col("city_cleaned")).alias("_place_name"),
                F.struct("state", "city_cleaned").alias("_place"))
        .groupBy("_k_state", "_place_written", "_place_name").agg(F.min("_place").alias("_place")), "place_match_places")

    def equal_names(name: str, place_name: str, method: int) -> DataFrame:
        same = (unmatched["_k_state"] == places["_k_state"]) & (unmatched[name] == places[place_name])
        return unmatched.join(places, same).select(
            unmatched["state"], unmatched["city"], F.lit(method).alias("_method"), F.lit(0).alias("distance"), "_place")

    # The name as written comes first: 'Mill City ' is Mill City before it is Mill.
    exact = equal_names("_written", "_place_written", 0).unionByName(equal_names("_name", "_place_name", 1))

    # A blank state names no state, so only exact normalized names are trusted there.
    fuzzy_side = unmatched.filter(F.col("_k_state") != "").select("state", "city", "_k_state", "_name")
    candidates = (_windows(fuzzy_side).join(_pieces(places), ["_k_state", "_length", "_piece", "_text"])
                  .select("state", "city", "_name", "_place_name", "_place").distinct()
                  .withColumn("distance", F.levenshtein("_name", "_place_name"))
                  .filter(F.col("distance") <= MAX_EDIT_DISTANCE)
                  .select("state", "city", F.lit(2).alias("_method"), "distance", "_place"))

    scored = exact.unionByName(candidates)
    # Per name and score: how many places reach it; then the best score per name.
    per_score = (scored.groupBy("state", "city", "_method", "distance")
                 .agg(F.count(F.lit(1)).alias("_ties"), F.min("_place").alias("_place")))
    best = (per_score.groupBy("state", "city")
            .agg(F.min(F.struct("_method", "distance", "_ties", "_place")).alias("_b")))
    return (unmatched.join(best, ["state", "city"], "left")
            .select("state", "city", "n",
                    F.when(F.col("_b._method") <= 1, F.lit("normalized"))
                    .when(F.col("_b._method") == 2, F.lit("fuzzy")).alias("method"),
                    F.col("_b.distance").cast("int").alias("distance"),
                    F.col("_b._place.state").alias("matched_state"),
                    F.col("_b._place.city_cleaned").alias("matched_city"),
                    F.coalesce(F.col("_b._ties"), F.lit(0)).alias("n_candidates")))


# --- reports typed by hand -------------------------------------------------------------------

def field_reports_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-typed reports in warehouse form, with the measures of the place that was most likely meant.

    ``method`` is ``exact`` where a dimension knows the place as typed, ``normalized`` or ``fuzzy`` where
    one place is closest, ``ambiguous`` where several are, and ``none``.  The last two get no measures
    and also go to the table ``field_reports_review``.
    """
    from martwright.plans.warehouse import MATCH_FLAGS, WAREHOUSE_COLUMNS, enrich_with_profile, unmatched_of

    stored = {name: store_table(df, f"clean_{DIMENSIONS[name].table}")
              for name, df in cleaned_dimensions(spark, data_dir).items()}
    bound = row_bound(*stored.values())
    profile = store_table(profile_by_key(stored), "field_report_places")
    reports = read_table(spark, data_dir, "field_reports").withColumnRenamed("report_id", "id")
    enriched = enrich_with_profile(reports, profile, bound)

    measures = WAREHOUSE_COLUMNS[4:]
    sure = F.col("n_candidates") == 1
    matches = match_places(unmatched_of(enriched), stored).select(
        "state", "city", F.when(sure, F.col("method")).when(F.col("n_candidates") > 1, "ambiguous").otherwise("none").alias("_method"),
        *match_keys(F.when(sure, F.col("matched_state")), F.when(sure, F.col("matched_city"))))
    repairs = store_table(matches.join(checked_broadcast(profile, bound), ["_k_state", "_k_city"], "left").select(
        "state", "city", "_method", *[F.col(m).alias(f"_{m}") for m in measures]), "field_report_repairs")

    known = F.coalesce(*MATCH_FLAGS).isNotNull()
    repaired = enriched.join(checked_broadcast(repairs, repairs.count()), ["state", "city"], "left").select(
        *WAREHOUSE_COLUMNS[:4], *[F.when(known, F.col(m)).otherwise(F.col(f"_{m}")).alias(m) for m in measures],
        F.when(known, "exact").otherwise(F.coalesce("_method", F.lit("none"))).alias("method"))
    result = store_table(repaired, "field_reports_enriched")
    store_table(result.filter(F.col("method").isin("ambiguous", "none")), "field_reports_review")
    return result


def report_with_last_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hand-typed report with the latest incident received earlier in the same place, names matched but for case, accents and outer spaces."""
    place = {"_k_state": fold(F.trim("state")), "_k_city": fold(F.trim("city"))}
    reports = read_table(spark, data_dir, "field_reports").withColumns(place)
    incidents = read_table(spark, data_dir, "incidents").withColumns(place).select(*place, "received_at", "id")
    return last_before(reports, incidents, list(place), "received_at", "id").select(
        "report_id", "received_at", F.col("last.id").alias("incident_id"), F.col("last.received_at").alias("incident_received_at"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

def _place_reference_sql() -> dict[str, str]:
    from martwright.plans.dimensions import cleaned_sql, literal_sql, normalized_sql, preference_sql

    d = DIMENSIONS
    sql = {
        "normalize_places": normalized_sql(d["income"]),
        "clean_place_income": cleaned_sql(d["income"]),
        "clean_place_poverty": cleaned_sql(d["poverty"]),
        "clean_place_schooling": cleaned_sql(d["schooling"]),
        "clean_place_race_share": cleaned_sql(d["race_share"]),
        "clean_place_income_literal": literal_sql(d["income"]),
    }
    sql["clean_dimensions"] = " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, id, state, city, city_cleaned FROM ({cleaned_sql(dim)})"
        for name, dim in d.items())
    inc = d["income"]
    sql["place_duplicate_keys"] = (
        f"SELECT id, state, city_cleaned, city, n FROM (SELECT *, count(*) OVER w AS n, "
        f"row_number() OVER (w ORDER BY {preference_sql(inc)}) AS rn FROM ({normalized_sql(inc)}) "
        f"WINDOW w AS (PARTITION BY lower(strip_accents(state)), lower(strip_accents(city_cleaned)))) "
        f"WHERE n >= 2 AND rn = 1")
    parts = " UNION ALL ".join(
        f"SELECT lower(strip_accents(state || '-' || city_cleaned)) AS place_key, '{name}' AS dim, "
        f"{'median_income' if name == 'income' else 'NULL'} AS median_income, "
        f"{'avg_poverty_rate' if name == 'poverty' else 'NULL'} AS avg_poverty_rate, "
        f"{'percent_completed_hs' if name == 'schooling' else 'NULL'} AS percent_completed_hs, "
        f"{'share_black' if name == 'race_share' else 'NULL'} AS share_black, "
        f"{'black_pop_ratio' if name == 'race_share' else 'NULL'} AS black_pop_ratio "
        f"FROM ({cleaned_sql(dim)})" for name, dim in d.items())
    sql["place_profile"] = (
        f"SELECT place_key, max(median_income) AS median_income, max(avg_poverty_rate) AS avg_poverty_rate, "
        f"max(percent_completed_hs) AS percent_completed_hs, max(share_black) AS share_black, "
        f"max(black_pop_ratio) AS black_pop_ratio, CAST(count(DISTINCT dim) AS INTEGER) AS n_dimensions "
        f"FROM ({parts}) GROUP BY place_key")
    checks = []
    for dim in d.values():
        t = dim.table
        checks.append(
            f"SELECT '{t}' AS table_name, 'max_length' AS rule, 'state' AS \"column\", 8 AS \"limit\", "
            f"count(*) FILTER (WHERE length(state) > 8) AS violations FROM {t} "
            f"UNION ALL SELECT '{t}', 'max_length', 'city', {dim.city_width}, "
            f"count(*) FILTER (WHERE length(city) > {dim.city_width}) FROM {t} "
            f"UNION ALL SELECT '{t}', 'duplicate_key', 'state,city', NULL, coalesce(sum(n), 0) FROM "
            f"(SELECT count(*) AS n FROM {t} GROUP BY state, city HAVING count(*) > 1)")
    sql["constraint_check_places"] = " UNION ALL ".join(checks)
    return sql


REFERENCE_SQL = _place_reference_sql()
