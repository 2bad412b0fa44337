"""Place-name cleaning and de-duplication for census dimensions.

A dimension row is keyed by ``(state, city)``.  ``normalize_places`` adds the
suffix-free ``city_cleaned`` and ``id = state || '-' || city_cleaned``.  Two rows
are the same place when state and city_cleaned are equal ignoring case and
accents.  The preferred row of a place is chosen by one fixed order:

1. raw city ending in ``' city'``, then ``' town'``, then any other, with any city
   containing ``'CDP'`` last;
2. the smallest raw city (binary order);
3. the measures ascending in column order, NULLs last;
4. the state, then the remaining columns.

The choice is one ``min`` over an ordering struct per key: a single aggregate
with partial aggregation before the shuffle, so a large dimension or a hot key
never has to be sorted or gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import CITY_SUFFIX_TOKENS, fold, strip_suffixes, trim_token


def normalize_places(df: DataFrame, city_col: str = "city", state_col: str = "state",
                     tokens: tuple[str, ...] = CITY_SUFFIX_TOKENS) -> DataFrame:
    """Add ``city_cleaned`` right after the city column and ``id`` at the end."""
    cleaned = strip_suffixes(F.col(city_col), tokens)
    cols: list[Column] = []
    for name in df.columns:
        cols.append(F.col(name))
        if name == city_col:
            cols.append(cleaned.alias("city_cleaned"))
    cols.append(F.concat(F.col(state_col), F.lit("-"), cleaned).alias("id"))
    return df.select(*cols)


def suffix_preference(city: Column) -> Column:
    """0 for ``' city'``, 1 for ``' town'``, 2 for other names, 3 for any name containing CDP."""
    return (F.when(city.contains("CDP"), F.lit(3))
            .when(city.endswith(" city"), F.lit(0))
            .when(city.endswith(" town"), F.lit(1))
            .otherwise(F.lit(2)))


def preference_order(df: DataFrame, measures: list[str], city_col: str = "city",
                     state_col: str = "state") -> list[Column]:
    """The ordering columns of the preferred row, smallest first."""
    order = [suffix_preference(F.col(city_col)), F.col(city_col)]
    for m in measures:
        order += [F.col(m).isNull(), F.col(m)]
    order.append(F.col(state_col))
    rest = [c for c in df.columns if c not in {city_col, state_col, *measures}]
    order += [F.col(c) for c in rest]
    return order


def _best_row(df: DataFrame, measures: list[str], city_col: str, state_col: str) -> Column:
    order = preference_order(df, measures, city_col, state_col)
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)]
    return F.min(F.struct(*fields, F.struct(*[F.col(c) for c in df.columns]).alias("row")))


def place_key_columns(state_col: str = "state", city_cleaned_col: str = "city_cleaned") -> list[Column]:
    """The case- and accent-insensitive place key: folded state and folded cleaned city."""
    return [fold(state_col).alias("_k_state"), fold(city_cleaned_col).alias("_k_city")]


def dedupe_places(df: DataFrame, measures: list[str], city_col: str = "city",
                  state_col: str = "state") -> DataFrame:
    """Keep the preferred row of every place (input must carry ``city_cleaned``).

    Rows whose state or cleaned city is NULL have no place key and pass through.
    """
    keyed = df.select("*", *place_key_columns(state_col))
    has_key = F.col("_k_state").isNotNull() & F.col("_k_city").isNotNull()
    best = (keyed.filter(has_key)
            .groupBy("_k_state", "_k_city")
            .agg(_best_row(df, measures, city_col, state_col).alias("_best"))
            .select("_best.row.*"))
    passthrough = keyed.filter(~has_key).select(*df.columns)
    return best.unionByName(passthrough)


def duplicate_places(df: DataFrame, measures: list[str], city_col: str = "city",
                     state_col: str = "state") -> DataFrame:
    """One row per place held by two or more rows: the preferred row and the row count ``n``."""
    keyed = df.select("*", *place_key_columns(state_col))
    return (keyed.filter(F.col("_k_state").isNotNull() & F.col("_k_city").isNotNull())
            .groupBy("_k_state", "_k_city")
            .agg(F.count(F.lit(1)).alias("n"), _best_row(df, measures, city_col, state_col).alias("_best"))
            .filter(F.col("n") >= 2)
            .select("_best.row.*", "n"))


def literal_delete_names(df: DataFrame, measures: list[str], city_col: str = "city",
                         state_col: str = "state", id_col: str = "id") -> DataFrame:
    """The raw names the original procedure deletes, as folded keys ``_k_name``.

    For every id shared by two or more rows (ignoring case and accents) the
    preferred raw name r becomes r itself when it contains CDP (any case),
    otherwise r without whole ' city' tokens at its ends followed by ' CDP'.
    """
    groups = (df.filter(F.col(id_col).isNotNull())
              .groupBy(fold(id_col).alias("_k_id"))
              .agg(F.count(F.lit(1)).alias("_n"), _best_row(df, measures, city_col, state_col).alias("_best"))
              .filter(F.col("_n") >= 2))
    r = F.col(f"_best.row.{city_col}")
    name = F.when(F.lower(r).contains("cdp"), r).otherwise(F.concat(trim_token(r, " city"), F.lit(" CDP")))
    return groups.select(fold(name).alias("_k_name")).distinct()


def dedupe_places_literal(df: DataFrame, measures: list[str], city_col: str = "city",
                          state_col: str = "state", id_col: str = "id") -> DataFrame:
    """De-duplicate as the original stored procedure did, defects included.

    Every row, in any state, whose raw city equals a deleted name (ignoring case
    and accents) is removed; all other rows stay, exact repeats included.
    """
    doomed = literal_delete_names(df, measures, city_col, state_col, id_col)
    keyed = df.withColumn("_k_name", fold(city_col))
    return keyed.join(doomed, "_k_name", "left_anti").drop("_k_name")
