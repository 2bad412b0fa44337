"""Bird-strike and sales queries on tiny invented tables with odd rows (NULLs, blanks, accents, ties)."""

import datetime as dt
from decimal import Decimal

import pytest

from martwright.plans import sales, strikes

D = dt.date
STRIKES = [
    # strike_id, aircraft, airline, state, flight_date, phase, bird_size, cost, speed
    (1, "Airplane", "Air A", "Calder", D(2000, 1, 1), "Approach", "Small", 10, 120),
    (2, "Helicopter", "Air B", "Lûn", D(2001, 12, 24), "approach", "", 0, None),
    (3, "helicopter", "Air B", "Évra", D(2002, 5, 5), None, "Large", 5, 90),
    (4, "", "Air C", "Evra", None, "", "Medium", None, 100),
    (5, "Airplane", "Air A", "", D(2000, 12, 25), "Climb", "Small", 3, 99),
    (6, "Helicopter", None, None, D(2003, 12, 22), "Climb", None, 10, 80),
    (7, "Airplane", "Air C", "calder", D(2004, 12, 20), "Landing", "Small", 2, 200),
]
SCHEMA = ("strike_id bigint, aircraft string, airline string, state string, flight_date date, "
          "phase_of_flight string, bird_size string, cost int, speed int")


@pytest.fixture(scope="module")
def strike_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("strikes"))
    spark.createDataFrame(STRIKES, SCHEMA).coalesce(1).write.parquet(f"{folder}/bird_strikes.parquet")
    return folder


def test_phase_counts_fold_case_and_null_group_reports_zero(spark, strike_dir):
    rows = [tuple(r) for r in strikes.strike_phase_counts(spark, strike_dir).collect()]
    assert rows == [(None, 0), ("", 1), ("Landing", 1), ("Approach", 2), ("Climb", 2)]


def test_phase_avg_cost_rounds_half_away(spark, strike_dir):
    got = {r.phase_of_flight: r.avg_cost for r in strikes.strike_phase_avg_cost(spark, strike_dir).collect()}
    assert got == {"Approach": 5, "Climb": 7, None: 5, "": None, "Landing": 2}


def test_short_states_by_bytes_and_both_forms_agree(spark, strike_dir):
    where = [tuple(r) for r in strikes.strike_short_state_avg_speed(spark, strike_dir).collect()]
    assert where == [("Evra", Decimal("100.0000")), ("", Decimal("99.0000")), ("Lûn", None)]
    having = strikes.strike_short_state_having(spark, strike_dir).collect()
    # Grouping first folds 'Évra' into 'Evra' (mean of 90 and 100); the row filter drops the 5-byte spelling.
    assert {r.state: r.avg_speed for r in having}["Evra"] == Decimal("95.0000")


def test_ordered_picks(spark, strike_dir):
    assert [tuple(r) for r in strikes.strike_lowest_speed_h(spark, strike_dir).collect()] == [(2, "Helicopter", None)]
    assert [tuple(r) for r in strikes.strike_min_speed_h(spark, strike_dir).collect()] == [("Helicopter", 80)]
    assert strikes.strike_nth_costliest(spark, strike_dir, n=2).first().strike_id == 6
    assert [tuple(r) for r in strikes.strike_second_with_state_and_size(spark, strike_dir).collect()] == \
        [(3, "Évra", "Large")]
    assert strikes.strike_state_at_row(spark, strike_dir, position=6).first().state is None
    assert strikes.strike_state_at_row(spark, strike_dir, position=8).count() == 0
    assert strikes.strike_latest_date(spark, strike_dir).first().flight_date == D(2004, 12, 20)


def test_week52_state_folding_and_days(spark, strike_dir):
    got = sorted(tuple(r) for r in strikes.strike_week52_days(spark, strike_dir).collect())
    assert got == [(1, D(2000, 1, 1), 8766), (7, D(2004, 12, 20), 6951)]


def test_counts_and_labels(spark, strike_dir):
    assert strikes.strike_distinct_aircraft(spark, strike_dir).first().n == 3
    labels = {(r.aircraft, r.speed_category): r.n for r in strikes.strike_label_counts(spark, strike_dir).collect()}
    assert labels[("Helicopter", "LOW SPEED")] == 2 and labels[("", "HIGH SPEED")] == 1
    top = [tuple(r) for r in strikes.strike_top_airlines_by_cost(spark, strike_dir).collect()]
    assert top == [(1, "Air A", 13, 2), (2, "Air B", 5, 2), (3, "Air C", 2, 2)]


ORDERS = [(10, D(2020, 1, 5), 1, "Shipped"), (11, D(2020, 2, 5), 2, "Shipped"), (12, D(2021, 1, 1), None, "Hold"),
          (13, D(2021, 3, 1), 99, "Shipped")]
DETAILS = [(10, "s10_1", 2, Decimal("1.50"), 1), (10, "S10_1", 2, Decimal("1.50"), 1), (10, "S99_0000", 1,
           Decimal("9.99"), 2), (11, "S10_2", None, Decimal("2.00"), 1), (12, "S10_1", 1, Decimal("1.00"), 1),
           (77, "S10_2", 1, Decimal("5.00"), 1), (13, "S10_1", 4, None, 1)]
PRODUCTS = [("S10_1", "Car", "Classic"), ("S10_2", "Ship", "Ships"), ("S10_3", "Plane", "Planes")]
CUSTOMERS = [(1, "Acme", "Town", "Land"), (2, "Bolt", None, "")]


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    spark.createDataFrame(ORDERS, "ordernumber bigint, orderdate date, customernumber bigint, status string") \
        .write.parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame(DETAILS, "ordernumber bigint, productcode string, quantityordered int, "
                                   "priceeach decimal(10,2), orderlinenumber int").write.parquet(
        f"{folder}/order_details.parquet")
    spark.createDataFrame(PRODUCTS, "productcode string, productname string, productline string") \
        .write.parquet(f"{folder}/products.parquet")
    spark.createDataFrame(CUSTOMERS, "customernumber bigint, customername string, city string, country string") \
        .write.parquet(f"{folder}/shop_customers.parquet")
    return folder


def test_sales_joins_and_revenue(spark, shop_dir):
    lines = sales.order_lines_enriched(spark, shop_dir).collect()
    assert sorted((r.ordernumber, r.productname) for r in lines) == [(10, "Car"), (10, "Car"), (11, "Ship")]
    by_line = {r.productline: (r.n_lines, r.quantity, r.revenue)
               for r in sales.revenue_by_productline(spark, shop_dir).collect()}
    assert by_line == {"Classic": (2, 4, Decimal("6.00")), "Ships": (1, 0, Decimal("0.00"))}
    top = [tuple(r) for r in sales.top_customers_by_revenue(spark, shop_dir).collect()]
    assert top == [(1, 1, "Acme", Decimal("6.00")), (2, 2, "Bolt", Decimal("0.00"))]


def test_orphans_distinct_and_unordered_products(spark, shop_dir):
    orphan_rows = sales.orphan_lines(spark, shop_dir).collect()
    orphans = sorted((r.ordernumber, r.productcode, tuple(r.reasons)) for r in orphan_rows)
    assert orphans == [(10, "S99_0000", ("no_product",)), (77, "S10_2", ("no_order",))]
    assert sales.order_details_distinct(spark, shop_dir).count() == len(DETAILS)
    assert [r.productcode for r in sales.products_never_ordered(spark, shop_dir).collect()] == ["S10_3"]


def test_constraint_counts_on_odd_rows(spark):
    from martwright.operators.quality import Constraints, count_violations

    rows = [(1, "ééé", "Alder"), (1, "ééé", "Alder"), (2, "abcd", ""), (None, None, "x" * 9), (None, "", None)]
    df = spark.createDataFrame(rows, "id bigint, age string, city string")
    rules = Constraints(not_null=("id",), unique_keys=(("id",),), max_length={"age": 3, "city": 8})
    got = {(r.rule, r.column): (r.limit, r.violations) for r in count_violations(df, rules).collect()}
    # Widths count characters: three accented letters fit a width of 3; '' and NULL never violate.
    assert got == {("not_null", "id"): (None, 2), ("primary_key", "id"): (None, 2),
                   ("max_length", "age"): (3, 1), ("max_length", "city"): (8, 1)}
    empty = count_violations(df.limit(0), rules).collect()
    assert sorted((r.rule, r.column, r.violations) for r in empty) == [
        ("max_length", "age", 0), ("max_length", "city", 0), ("not_null", "id", 0), ("primary_key", "id", 0)]
