"""Hand-derived results on a tiny invented dimension and fact (place names are made up)."""

import pytest
from pyspark.sql import functions as F

from martwright.operators.cleaning import dedupe_places, dedupe_places_literal, normalize_places
from martwright.plans.dimensions import add_majority_label
from martwright.plans.warehouse import mart_distribution_of, mart_majority_minority_of, mart_income_stats_of

# state, city, metric, city_cleaned, keep, keep_literal
DIMENSION = [
    ("AA", "Quincy city", 10.0, "Quincy", 1, 1),
    ("AA", "Alder city", 20.0, "Alder", 1, 1),
    ("AA", "Alder CDP", 21.0, "Alder", 0, 0),
    ("BB", "Alder CDP", 30.0, "Alder", 1, 0),
    ("AA", "Birch town", 15.0, "Birch", 1, 1),
    ("AA", "Birch CDP", 16.0, "Birch", 0, 1),
    ("AA", "Cedar city", 50.0, "Cedar", 1, 1),
    ("AA", "Cedar town", 51.0, "Cedar", 0, 1),
    ("AA", "Dover CDP", 60.0, "Dover", 1, 0),
    ("AA", "Dover CDP", 61.0, "Dover", 0, 0),
    ("AA", "Mill City city", 49.9, "Mill City", 1, 1),
    ("AA", "Elm village", None, "Elm village", 1, 1),
    ("AA", "Fir city CDP", 80.0, "Fir city", 1, 1),
]

FACT = [(1, "Quincy", "AA", "W"), (2, "Alder", "AA", "B"), (3, "Alder", "BB", "B"), (4, "Birch", "AA", "W"),
        (5, "Cedar", "AA", "B"), (6, "Dover", "AA", "H"), (7, "míll city", "AA", "B"), (8, "Elm", "AA", "B"),
        (9, "Quincy", "AA", "")]


@pytest.fixture()
def dimension(spark):
    return spark.createDataFrame([r[:3] for r in DIMENSION], "state string, city string, metric double")


def test_normalize_strips_whole_tokens_in_order(dimension):
    got = sorted((r.city, r.city_cleaned, r.id) for r in normalize_places(dimension).collect())
    want = sorted((r[1], r[3], f"{r[0]}-{r[3]}") for r in DIMENSION)
    assert got == want


def test_normalize_column_order(dimension):
    assert normalize_places(dimension).columns == ["state", "city", "city_cleaned", "metric", "id"]


def _kept(df):
    return sorted((r.state, r.city, r.metric) for r in df.collect())


def test_intended_dedupe_keeps_preferred_rows(dimension):
    got = _kept(dedupe_places(normalize_places(dimension), ["metric"]))
    assert got == sorted((r[0], r[1], r[2]) for r in DIMENSION if r[4])


def test_literal_dedupe_keeps_the_procedure_defects(dimension):
    got = _kept(dedupe_places_literal(normalize_places(dimension), ["metric"]))
    assert got == sorted((r[0], r[1], r[2]) for r in DIMENSION if r[5])


def test_dedupe_is_idempotent_and_partition_independent(dimension):
    once = dedupe_places(normalize_places(dimension), ["metric"])
    twice = dedupe_places(normalize_places(once.drop("city_cleaned", "id")), ["metric"])
    assert _kept(once) == _kept(twice)
    shuffled = dedupe_places(normalize_places(dimension.repartition(5)), ["metric"])
    assert _kept(shuffled) == _kept(once)


def _warehouse(spark, dimension, literal=False):
    from martwright.functions.text import fold

    clean = dedupe_places_literal if literal else dedupe_places
    dim = clean(normalize_places(dimension), ["metric"])
    fact = spark.createDataFrame(FACT, "id bigint, city string, state string, race string")
    keyed = dim.select(fold("state").alias("ks"), fold("city_cleaned").alias("kc"),
                       F.col("metric").alias("median_income"), F.col("metric").alias("share_black"))
    keyed = add_majority_label(keyed)
    return (fact.join(keyed, (fold(fact["state"]) == keyed["ks"]) & (fold(fact["city"]) == keyed["kc"]), "left")
            .select("id", "city", "state", "race", "median_income", "share_black", "black_pop_ratio"))


def test_enrichment_keeps_fact_count_only_with_intended_cleaning(spark, dimension):
    assert _warehouse(spark, dimension).count() == 9
    assert _warehouse(spark, dimension, literal=True).count() == 11


def test_marts_on_golden_warehouse(spark, dimension):
    wh = _warehouse(spark, dimension)
    dist = {r.race: (r.n, float(r.proportion)) for r in mart_distribution_of(wh).collect()}
    assert dist == {"": (1, 0.1111), "B": (5, 0.5556), "H": (1, 0.1111), "W": (2, 0.2222)}
    stats = {r.race: (r.n, r.avg_median_income, r.min_median_income, r.max_median_income, r.std_median_income)
             for r in mart_income_stats_of(wh).collect()}
    assert stats == {"": (1, 10, 10, 10, 0), "B": (5, 37, 20, 50, 13), "H": (1, 60, 60, 60, 0),
                     "W": (2, 12, 10, 15, 2)}
    ratio = {r.black_pop_ratio: (r.n, float(r.proportion)) for r in mart_majority_minority_of(wh).collect()}
    assert ratio == {"Black_minority": (3, 0.6), "Black_majority": (1, 0.2), None: (1, 0.2)}


def test_exact_text_matching_option(spark, sf0001):
    from martwright.plans.warehouse import enriched_incidents

    folded = enriched_incidents(spark, sf0001)
    exact = enriched_incidents(spark, sf0001, exact_text=True)
    assert folded.count() == exact.count()
    exact_hits = exact.filter(F.col("_m_income").isNotNull()).count()
    folded_hits = folded.filter(F.col("_m_income").isNotNull()).count()
    assert exact_hits < folded_hits


def test_a_part_is_appended_once(spark, scratch):
    from martwright.sources.store import append_part, parts

    rows = spark.createDataFrame([("new id: 1",), ("new id: 2",)], "message string")
    assert append_part(rows, f"{scratch}/audit", "day", "1") and append_part(rows, f"{scratch}/audit", "day", "2")
    assert not append_part(rows, f"{scratch}/audit", "day", "1")
    assert spark.read.parquet(f"{scratch}/audit").count() == 4 and parts(spark, f"{scratch}/audit", "day") == ["1", "2"]
