"""Queries without an exact SQL answer: approximate aggregates against brute force, and
place-name matching against held-out perturbed names."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from martwright.plans import strikes, warehouse
from martwright.plans.places import place_name_matching
from martwright.sources.tables import read_table


def _rank_ok(values, answer, q, tolerance=0.01):
    """True when some rank of ``answer`` in sorted ``values`` is within tolerance*n of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_cost_quantiles_within_rank_tolerance(spark, sf001):
    rows = read_table(spark, sf001, "bird_strikes").select("phase_of_flight", "cost").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.phase_of_flight]
        if r.cost is not None:
            groups[r.phase_of_flight].append(r.cost)
    result = {r.phase_of_flight: r for r in strikes.strike_cost_quantiles_approx(spark, sf001).collect()}
    assert set(result) == set(groups)
    for phase, costs in groups.items():
        got = result[phase]
        assert got.n == len(costs)
        if costs:
            assert _rank_ok(costs, got.p50_cost, 0.5) and _rank_ok(costs, got.p90_cost, 0.9)
        else:
            assert got.p50_cost is None and got.p90_cost is None


def test_distinct_airlines_within_five_percent(spark, sf001):
    exact = read_table(spark, sf001, "bird_strikes").select("airline").distinct().dropna().count()
    approx = strikes.strike_distinct_airlines_approx(spark, sf001).first().approx_n
    assert abs(approx - exact) <= 0.05 * exact


def test_median_income_within_rank_tolerance(spark, sf001):
    wh = warehouse.warehouse_frame(spark, sf001).select(F.upper("race").alias("race"), "median_income").collect()
    groups = defaultdict(list)
    for r in wh:
        groups[r.race]
        if r.median_income is not None:
            groups[r.race].append(r.median_income)
    for r in warehouse.median_income_by_race_approx(spark, sf001).collect():
        values = groups[r.race]
        assert r.n == len(values)
        assert (r.approx_median is None) if not values else _rank_ok(values, r.approx_median, 0.5)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_place_matching_recovers_held_out_misspellings(spark, sf001, scratch):
    # Invented incident rows: real place names from the census tables with one typo or a suffix added.
    rng = random.Random(7)
    places = (read_table(spark, sf001, "place_income").select("state", "city")
              .filter((F.col("state") != "") & F.col("city").rlike(r"^[A-Za-z]{6,}( city| town| CDP)?$"))
              .distinct().collect())
    sample = rng.sample(places, 40)
    rows, truth = [], {}
    for i, p in enumerate(sample):
        base = p.city.rsplit(" ", 1)[0] if p.city.endswith((" city", " town", " CDP")) else p.city
        k = rng.randrange(1, len(base) - 1)
        kind = i % 4
        if kind == 0:
            typo = base[:k] + base[k + 1:]
        elif kind == 1:
            typo = base[:k] + base[k] + base[k:]
        elif kind == 2:
            typo = base[:k] + base[k + 1] + base[k] + base[k + 2:]
        else:
            typo = base.upper() + " city "
        rows.append((10_000_000 + i, typo, p.state))
        truth[(p.state, typo)] = base
    incidents = read_table(spark, sf001, "incidents")
    extra = spark.createDataFrame(rows, "id bigint, city string, state string")
    for c in incidents.columns:
        if c not in extra.columns:
            extra = extra.withColumn(c, F.lit(None).cast(incidents.schema[c].dataType))
    folder = f"{scratch}/data"
    for t in ["place_income", "place_poverty", "place_race_share", "place_schooling"]:
        read_table(spark, sf001, t).write.parquet(f"{folder}/{t}.parquet")
    incidents.unionByName(extra.select(*incidents.columns)).write.parquet(f"{folder}/incidents.parquet")

    matched = {(r.state, r.city): r for r in place_name_matching(spark, folder).collect()}
    hits = 0
    for key, base in truth.items():
        r = matched.get(key)
        assert r is not None, key
        if r.matched_city is not None and fold_py(r.matched_city) == fold_py(base):
            hits += 1
        if r.method == "fuzzy":
            assert r.distance == _levenshtein(r.city.lower().strip(), r.matched_city.lower())
    assert hits >= 0.9 * len(truth)


def fold_py(s: str) -> str:
    import unicodedata
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch)).lower()
