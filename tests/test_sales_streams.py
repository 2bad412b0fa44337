"""Order lines and orders that arrive apart, and the stored sales table."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from martwright.plans.sales import ENRICHED_COLUMNS, etl_sales_warehouse, order_lines_enriched
from martwright.sources.tables import read_table
from martwright.streaming.sales import run_order_lines


@pytest.mark.parametrize("ahead", ["order_details", "shop_orders"])
def test_lines_meet_their_orders_whichever_comes_first(spark, sf0001, scratch, ahead):
    tables = {t: read_table(spark, sf0001, t) for t in ("order_details", "shop_orders")}
    os.makedirs(f"{scratch}/drops")

    def arrive(table, part):
        folder = f"{scratch}/{table}{part}"
        tables[table].filter(F.pmod(F.xxhash64("ordernumber", F.lit(table)), F.lit(2)) == part).coalesce(1).write.parquet(folder)
        for file in os.listdir(folder):
            if file.endswith(".parquet"):
                os.link(f"{folder}/{file}", f"{scratch}/drops/{table}_{part}.parquet")

    behind = next(t for t in tables if t != ahead)
    for table, part in ((ahead, 0), (behind, 0), (ahead, 1), (behind, 1)):
        arrive(table, part)
        found = run_order_lines(spark, f"{scratch}/drops", f"{scratch}/joined", f"{scratch}/checkpoint")
        if "order_details_0.parquet" in os.listdir(f"{scratch}/drops"):
            arrived = spark.read.parquet(*[f"{scratch}/drops/{f}" for f in os.listdir(f"{scratch}/drops") if f.startswith("order_details")])
            assert found.count() == arrived.count()
    found = run_order_lines(spark, f"{scratch}/drops", f"{scratch}/joined", f"{scratch}/checkpoint").collect()
    assert not diff(found, tables["order_details"].join(tables["shop_orders"], "ordernumber", "left").select(*found[0].__fields__).collect())
    assert spark.table("order_lines_waiting").count() == sum(r.orderdate is None for r in found) > 0


def test_tables_may_be_folders_of_files(spark, sf0001, scratch):
    tables = {t: read_table(spark, sf0001, t) for t in ("order_details", "shop_orders")}
    for name, rows in tables.items():
        rows.repartition(3).write.parquet(f"{scratch}/drops/{name}.parquet")
    found = run_order_lines(spark, f"{scratch}/drops", f"{scratch}/joined", f"{scratch}/checkpoint").collect()
    assert not diff(found, tables["order_details"].join(tables["shop_orders"], "ordernumber", "left").select(*found[0].__fields__).collect())


def test_sales_are_stored_once_and_reruns_agree(spark, sf0001):
    first = etl_sales_warehouse(spark, sf0001).collect()
    stored, left_out = spark.table("sales").collect(), spark.table("sales_quarantine").collect()
    by_outcome = {r.outcome: r.n_lines for r in first}
    assert by_outcome["loaded"] == len(stored) and sum(by_outcome.values()) == read_table(spark, sf0001, "order_details").count()
    assert {tuple(r) for r in stored} == {tuple(r) for r in order_lines_enriched(spark, sf0001).select(*ENRICHED_COLUMNS).collect()}
    assert not diff(etl_sales_warehouse(spark, sf0001).collect(), first)
    assert not diff(spark.table("sales").collect(), stored) and not diff(spark.table("sales_quarantine").collect(), left_out)
