"""Physical-plan checks: JVM-side expressions only, broadcast enrichment, bounded top-k, pushdown."""

import contextlib
import io

import pytest

from martwright.plans import incidents, strikes, warehouse
from martwright.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_warehouse_join_is_broadcast(spark, sf0001):
    text = plan_text(warehouse.warehouse_frame(spark, sf0001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_top_k_is_bounded_sort(spark, sf0001):
    for job in (strikes.strike_top_airlines_by_cost, incidents.top_places_by_incidents,
                strikes.strike_lowest_speed_h):
        assert "TakeOrderedAndProject" in plan_text(job(spark, sf0001))


def test_prefix_filter_reaches_parquet_scan(spark, sf0001):
    text = plan_text(strikes.strike_lowest_speed_h(spark, sf0001))
    assert "StringStartsWith(aircraft,H)" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(incidents.threat_by_mental_illness(spark, sf0001))
    assert "ReadSchema: struct<signs_of_mental_illness:string,threat_level:string>" in text


def test_where_and_having_forms_agree(spark, sf001):
    a = sorted(strikes.strike_short_state_avg_speed(spark, sf001).collect())
    b = sorted(strikes.strike_short_state_having(spark, sf001).collect())
    assert a == b


def test_enrichment_falls_back_to_merge_join_above_the_bound(spark, sf0001):
    from martwright.plans.dimensions import cleaned_dimensions
    from martwright.plans.warehouse import enrich
    from martwright.sources.tables import read_table

    incidents = read_table(spark, sf0001, "incidents")
    small = plan_text(enrich(incidents, cleaned_dimensions(spark, sf0001), bound=10))
    large = plan_text(enrich(incidents, cleaned_dimensions(spark, sf0001), bound=10**12))
    assert "BroadcastHashJoin" in small and "LeftOuter" in small
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large.split("SortMergeJoin")[0]


def test_current_versions_are_dealt_by_id_before_they_are_sorted(spark, sf0001):
    current = incidents.latest_versions(read_table(spark, sf0001, "incidents"))
    above, below = current._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(id", 1)
    assert "Sort" in above and "Sort" not in below and "Exchange" not in below
