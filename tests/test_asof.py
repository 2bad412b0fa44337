"""As-of joins against a plain search, on invented rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from martwright.operators.asof import last_before
from martwright.plans.places import report_with_last_incident
from martwright.sources.tables import read_table

START = datetime(2019, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("block_seconds", [5, 604_800])
def test_matches_a_plain_search(spark, block_seconds):
    rng = random.Random(block_seconds)

    def moment():
        return START + timedelta(seconds=rng.randrange(60)) if rng.random() < 0.95 else None

    rows = [(k, rng.choice(["a", "a", "b", "c", None]), moment()) for k in range(200)]
    events = [(k, rng.choice(["a", "a", "b", None]), moment(), f"n{k}") for k in range(60)] + [(3, "a", START, "again")]
    found = last_before(spark.createDataFrame(rows, "k int, place string, t timestamp").repartition(3),
                        spark.createDataFrame(events, "id int, place string, t timestamp, name string"), ["place"], "t", "id", block_seconds)
    expected = {}
    for k, place, t in rows:
        earlier = [(e[2], e[0]) for e in events if place is not None and t is not None and e[1] == place and e[2] is not None and e[2] < t]
        expected[k] = max(earlier)[1] if earlier else None
    assert {r.k: r["last"] and r["last"].id for r in found.collect()} == expected and found.columns == ["k", "place", "t", "last"]


def test_every_report_stays_once(spark, sf0001):
    found = report_with_last_incident(spark, sf0001).collect()
    assert len(found) == read_table(spark, sf0001, "field_reports").count()
    known = [r for r in found if r.incident_id is not None]
    assert len(known) > len(found) / 2 and all(r.incident_received_at < r.received_at for r in known)
