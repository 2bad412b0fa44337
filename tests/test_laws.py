"""Laws the jobs promise, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from compare import diff
from martwright.operators.cleaning import dedupe_places, normalize_places
from martwright.plans.dimensions import DIMENSIONS, accepted_rows
from martwright.plans.incidents import latest_versions
from martwright.plans.sales import order_details_distinct
from martwright.plans.warehouse import enrichment_coverage, warehouse_frame
from martwright.sources.tables import read_table


def test_current_state_is_idempotent_and_order_independent(spark, sf001):
    inc = read_table(spark, sf001, "incidents")
    once = latest_versions(inc)
    assert not diff(latest_versions(once).collect(), once.collect())
    shuffled = inc.orderBy(F.rand(7)).repartition(7)
    assert not diff(latest_versions(shuffled).collect(), once.collect())
    assert once.count() == inc.select("id").distinct().count()


def test_cleaning_its_own_output_changes_nothing(spark, sf001):
    for dim in DIMENSIONS.values():
        cleaned = dedupe_places(normalize_places(accepted_rows(spark, sf001, dim)), list(dim.measures))
        again = dedupe_places(normalize_places(cleaned.drop("city_cleaned", "id")), list(dim.measures))
        assert not diff(again.collect(), cleaned.collect()), dim.name


def test_distinct_lines_are_a_fixed_point(spark, sf001):
    once = order_details_distinct(spark, sf001)
    assert once.count() == once.distinct().count()


def test_enrichment_keeps_every_fact_row(spark, sf001):
    incidents = read_table(spark, sf001, "incidents").count()
    assert warehouse_frame(spark, sf001).count() == incidents
    for r in enrichment_coverage(spark, sf001).collect():
        assert r.matched + r.unmatched == incidents
