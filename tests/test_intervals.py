"""Limits of average incomes against plain resampling of invented places."""

import numpy as np
import pytest

from martwright.plans.intervals import mean_intervals


@pytest.mark.parametrize("n_places", [10, 40, 300])
def test_limits_match_plain_resampling(spark, n_places):
    rng = np.random.default_rng(n_places)
    sizes, incomes = rng.geometric(0.2, n_places), rng.integers(20_000, 120_000, n_places)
    rows = [("W", f"p{k}", float(m)) for k, (n, m) in enumerate(zip(sizes, incomes, strict=True)) for _ in range(n)]
    rows += [("B", "p1", 5.0), ("B", "p1", 5.0), ("B", "p2", None)]
    df = spark.createDataFrame(rows, "race string, place string, income double")
    found = {r.race: r for r in mean_intervals(df, "race", ["place"], "income").collect()}
    drawn = rng.integers(0, n_places, (40_000, n_places))
    low, high = np.quantile((sizes * incomes)[drawn].sum(axis=1) / sizes[drawn].sum(axis=1), [0.025, 0.975])
    assert abs(found["W"].low - low) < 0.1 * (high - low) and abs(found["W"].high - high) < 0.1 * (high - low)
    assert (found["W"].n, found["W"].n_places) == (sizes.sum(), n_places) and found["W"].mean == pytest.approx(np.average(incomes, weights=sizes))
    assert tuple(found["B"]) == ("B", 2, 1, 5.0, None, None)
    again = {r.race: r for r in mean_intervals(df.repartition(7), "race", ["place"], "income").collect()}
    assert again == found
