"""The four census place dimensions: acceptance, cleaning and the place profile.

Each dimension table starts with ``state, city`` followed by text measures.  A
row is accepted when every measure is a missing-value marker ('', '-', '(X)')
or a number; other rows go to a quarantine with the reason.  Accepted rows are
cleaned (``normalize_places`` then ``dedupe_places``) into one row per place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.labels import label_threshold
from martwright.functions.numeric import measure_is_valid, parse_measure
from martwright.functions.text import fold
from martwright.operators.cleaning import dedupe_places, dedupe_places_literal, normalize_places
from martwright.sources.tables import read_table


@dataclass(frozen=True)
class Dimension:
    name: str                      # short name used in reports
    table: str                     # input table
    raw_measures: tuple[str, ...]  # measure columns as the file names them
    measures: tuple[str, ...]      # measure columns after loading
    city_width: int = 255          # declared width of the city column


DIMENSIONS: dict[str, Dimension] = {
    "income": Dimension("income", "place_income", ("median_income",), ("median_income",)),
    "poverty": Dimension("poverty", "place_poverty", ("poverty_rate",), ("avg_poverty_rate",), 250),
    "race_share": Dimension(
        "race_share", "place_race_share",
        ("share_white", "share_black", "share_native_american", "share_asian", "share_hispanic"),
        ("share_white", "share_black", "share_native_american", "share_asian", "share_hispanic")),
    "schooling": Dimension("schooling", "place_schooling", ("percent_completed_hs",), ("percent_completed_hs",)),
}

# Share of Black residents at or above which a place is labelled a Black majority.
MAJORITY_THRESHOLD = 50


def _all_valid(dim: Dimension) -> F.Column:
    valid = F.lit(True)
    for m in dim.raw_measures:
        valid = valid & measure_is_valid(m)
    return valid


def accept(raw: DataFrame, dim: Dimension) -> DataFrame:
    """Rows whose every measure is a marker or a number, measures parsed to DOUBLE."""
    return raw.filter(_all_valid(dim)).select(
        "state", "city", *[parse_measure(r).alias(m) for r, m in zip(dim.raw_measures, dim.measures)])


def quarantine(raw: DataFrame, dim: Dimension) -> DataFrame:
    """Rows with a malformed measure, raw text kept, with the reason."""
    reason = F.concat_ws(", ", F.array_compact(F.array(
        *[F.when(~measure_is_valid(m), F.lit(f"malformed {m}")) for m in dim.raw_measures])))
    return raw.filter(~_all_valid(dim)).select("state", "city", *dim.raw_measures, reason.alias("reason"))


def split_accepted(raw: DataFrame, dim: Dimension) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with DOUBLE measures, quarantined rows with raw text and a reason)."""
    return accept(raw, dim), quarantine(raw, dim)


def accepted_rows(spark: SparkSession, data_dir: str, dim: Dimension) -> DataFrame:
    """The rows of a dimension table that its loader accepts, measures as numbers."""
    return accept(read_table(spark, data_dir, dim.table), dim)


def add_majority_label(df: DataFrame) -> DataFrame:
    return df.withColumn("black_pop_ratio",
                         label_threshold("share_black", MAJORITY_THRESHOLD, "Black_minority", "Black_majority"))


def clean(accepted: DataFrame, dim: Dimension) -> DataFrame:
    """Intended cleaning: suffix-free names, ``id``, one preferred row per place."""
    cleaned = dedupe_places(normalize_places(accepted), list(dim.measures))
    if dim.name == "race_share":
        cleaned = add_majority_label(cleaned)
    return cleaned


def clean_literal(accepted: DataFrame, dim: Dimension) -> DataFrame:
    """The original procedure's de-duplication, defects included."""
    cleaned = dedupe_places_literal(normalize_places(accepted), list(dim.measures))
    if dim.name == "race_share":
        cleaned = add_majority_label(cleaned)
    return cleaned


def cleaned_dimension(spark: SparkSession, data_dir: str, name: str, literal: bool = False) -> DataFrame:
    dim = DIMENSIONS[name]
    accepted = accepted_rows(spark, data_dir, dim)
    return clean_literal(accepted, dim) if literal else clean(accepted, dim)


def cleaned_dimensions(spark: SparkSession, data_dir: str, literal: bool = False) -> dict[str, DataFrame]:
    return {name: cleaned_dimension(spark, data_dir, name, literal) for name in DIMENSIONS}


def dimension_row_bound(spark: SparkSession, data_dir: str) -> int:
    """Rows of the four raw dimension tables: an upper bound on any cleaned dimension.

    Counted in one job over the stacked scans; Parquet answers it from file footers.
    """
    scans = [read_table(spark, data_dir, d.table).select(F.lit(1).alias("one")) for d in DIMENSIONS.values()]
    stacked = scans[0]
    for s in scans[1:]:
        stacked = stacked.unionByName(s)
    return stacked.count()


# Numeric columns each dimension contributes to the warehouse (black_pop_ratio follows from share_black).
WAREHOUSE_MEASURES = {
    "race_share": ("share_black",),
    "schooling": ("percent_completed_hs",),
    "income": ("median_income",),
    "poverty": ("avg_poverty_rate",),
}


def match_keys(state: F.Column | str = "state", city: F.Column | str = "city_cleaned", exact_text: bool = False) -> list:
    """Place match key: state and cleaned city, folded for case and accents unless ``exact_text``."""
    key = (lambda c: F.col(c)) if exact_text else fold
    return [key(state).alias("_k_state"), key(city).alias("_k_city")]


def profile_by_key(cleaned: dict[str, DataFrame], multiplicity: bool = False,
                   exact_text: bool = False) -> DataFrame:
    """One row per place key across the four dimensions.

    Carries each dimension's warehouse measures and a ``_m_<dim>`` column: the
    number of that dimension's rows holding the key (1 for cleaned dimensions,
    possibly more after the literal cleaning), NULL when it lacks the place.
    The four dimensions are stacked and aggregated once per key: a single
    shuffle and a hash aggregate, instead of a chain of full outer joins.
    """
    all_measures = [m for name in cleaned for m in WAREHOUSE_MEASURES[name]]
    parts = []
    for name, df in cleaned.items():
        own = WAREHOUSE_MEASURES[name]
        cols = [F.col(m) if m in own else F.lit(None).cast("double").alias(m) for m in all_measures]
        flags = [F.lit(1 if other == name else None).cast("long").alias(f"_m_{other}") for other in cleaned]
        parts.append(df.select(*match_keys(exact_text=exact_text), *cols, *flags)
                     .filter(F.col("_k_state").isNotNull() & F.col("_k_city").isNotNull()))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    profile = stacked.groupBy("_k_state", "_k_city").agg(
        *[F.max(m).alias(m) for m in all_measures], *[F.sum(f"_m_{name}").alias(f"_m_{name}") for name in cleaned])
    if "race_share" in cleaned:
        profile = profile.withColumn(
            "black_pop_ratio",
            label_threshold("share_black", MAJORITY_THRESHOLD, "Black_minority", "Black_majority"))
    return profile


# --- reference SQL (DuckDB) -----------------------------------------------------------------
# Independent statements of the cleaning rules, used by the tests to check the jobs above.

_NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?"


def _strip_sql(col: str) -> str:
    out = col
    for token in (" city", " town", " CDP"):
        out = f"regexp_replace({out}, '^(?:{token})+|(?:{token})+$', '', 'g')"
    return out


def accepted_sql(dim: Dimension) -> str:
    """DuckDB: rows of the raw table with every measure a marker or a number, measures as DOUBLE."""
    valid = " AND ".join(f"({m} IS NULL OR {m} IN ('', '-', '(X)') OR regexp_full_match({m}, '{_NUMBER_RE}'))"
                         for m in dim.raw_measures)
    measures = ", ".join(
        f"CASE WHEN regexp_full_match({r}, '{_NUMBER_RE}') THEN TRY_CAST({r} AS DOUBLE) END AS {m}"
        for r, m in zip(dim.raw_measures, dim.measures))
    return f"SELECT state, city, {measures} FROM {dim.table} WHERE {valid}"


def normalized_sql(dim: Dimension) -> str:
    measures = ", ".join(dim.measures)
    strip = _strip_sql("city")
    return (f"SELECT state, city, {strip} AS city_cleaned, {measures}, state || '-' || {strip} AS id "
            f"FROM ({accepted_sql(dim)})")


def preference_sql(dim: Dimension) -> str:
    measures = ", ".join(f"{m} ASC NULLS LAST" for m in dim.measures)
    return ("CASE WHEN city LIKE '%CDP%' THEN 3 WHEN city LIKE '% city' THEN 0 "
            f"WHEN city LIKE '% town' THEN 1 ELSE 2 END, city, {measures}, state")


def cleaned_sql(dim: Dimension) -> str:
    """DuckDB: one preferred row per place, in the job's output column order."""
    cols = "state, city, city_cleaned, " + ", ".join(dim.measures) + ", id"
    label = ""
    if dim.name == "race_share":
        label = (", CASE WHEN share_black < 50 THEN 'Black_minority' "
                 "WHEN share_black >= 50 THEN 'Black_majority' END AS black_pop_ratio")
    return (f"SELECT {cols}{label} FROM ({normalized_sql(dim)}) "
            f"QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(state)), "
            f"lower(strip_accents(city_cleaned)) ORDER BY {preference_sql(dim)}) = 1")


def literal_sql(dim: Dimension) -> str:
    """DuckDB: the original procedure's de-duplication."""
    norm = normalized_sql(dim)
    return (f"WITH n AS ({norm}), "
            f"picked AS (SELECT city FROM n QUALIFY count(*) OVER (PARTITION BY lower(strip_accents(id))) >= 2 "
            f"AND row_number() OVER (PARTITION BY lower(strip_accents(id)) ORDER BY {preference_sql(dim)}) = 1), "
            f"doomed AS (SELECT DISTINCT lower(strip_accents(CASE WHEN lower(city) LIKE '%cdp%' THEN city "
            f"ELSE regexp_replace(city, '^(?: city)+|(?: city)+$', '', 'g') || ' CDP' END)) AS k FROM picked) "
            f"SELECT * FROM n WHERE lower(strip_accents(city)) NOT IN (SELECT k FROM doomed) OR city IS NULL")
