"""Odds ratios against a plain Newton fit, and the month-by-month distribution on a hand-made history."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from martwright.plans.disparities import odds_ratios
from martwright.plans.incidents import distribution_as_known
from martwright.sources.tables import TABLE_SCHEMAS


def newton(x, y, w, penalty):
    """Coefficients, intercept first, at the minimum of the penalised mean log-loss."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = 2 * penalty * np.diag([0.0, *np.ones(x.shape[1] - 1)])
    c = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ c))
        c -= np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x / w.sum() + ridge, x.T @ (w * (p - y)) / w.sum() + ridge @ c)
    return c


def test_odds_ratios_match_newton(spark):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(50, 9, 400), draw.normal(4e4, 1e4, 400), np.full(400, 0.1)])
    y = (draw.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 50) / 9))).astype(float)
    w = draw.integers(1, 9, 400).astype(float)
    rows = spark.createDataFrame(np.column_stack([x, y, w]).tolist(), "a double, b double, c double, label double, weight double")
    found = {r.term: r for r in odds_ratios(rows, ["a", "b", "c"]).collect()}
    mean = (w @ x) / w.sum()
    scaled = (x - mean)[:, :2] / np.sqrt(w @ (x - mean) ** 2 / w.sum())[:2]
    for term, c in zip(["intercept", "a", "b"], newton(scaled, y, w, 0.0005), strict=True):
        assert abs(found[term].odds_ratio / np.exp(c) - 1) < 1e-4, term
    assert found["c"].odds_ratio == 1 and found["c"].n == w.sum()
    assert odds_ratios(rows.withColumn("label", F.lit(1.0)), ["a"]).count() == 0
    assert odds_ratios(rows.limit(0), ["a"]).count() == 0


def test_distribution_follows_corrections(spark, scratch):
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    # Report 1 is re-sent, then corrected in April; report 2 arrives at the very start of February.
    history = [(1, "W", at(2020, 1, 5)), (1, "W", at(2020, 1, 5)), (1, "b", at(2020, 4, 2)), (2, "", at(2020, 2, 1))]
    declared = spark.createDataFrame([], TABLE_SCHEMAS["incidents"]).schema
    rows = spark.createDataFrame(history, "id long, race string, received_at timestamp")
    rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in declared]
                ).write.parquet(f"{scratch}/incidents.parquet")
    found = {(r.as_of.month, r.race): (r.n, float(r.proportion)) for r in distribution_as_known(spark, scratch).collect()}
    assert found == {(2, "W"): (1, 1.0), (3, "W"): (1, 0.5), (3, ""): (1, 0.5), (4, "W"): (1, 0.5), (4, ""): (1, 0.5),
                     (5, "B"): (1, 0.5), (5, ""): (1, 0.5)}
