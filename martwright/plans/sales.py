"""Sales: order lines enriched with their order, product and customer, and revenue marts.

Join order is chosen for size: order lines first meet the (fixed-size, broadcast)
product catalog, which drops unknown products before the one shuffle join with
order headers; customers, also fixed-size, are broadcast last, so the customer
that places a large share of orders never skews a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.operators.joins import checked_broadcast
from martwright.operators.ordering import top_k_ranked
from martwright.operators.quality import reasons_array
from martwright.sources.store import store_table
from martwright.sources.tables import read_table

ENRICHED_COLUMNS = ["ordernumber", "priceeach", "quantityordered", "productname", "productline",
                    "city", "country", "orderdate"]


def _product_key(col: str = "productcode") -> F.Column:
    """Product codes match ignoring letter case."""
    return F.lower(F.col(col))


def sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line that finds its order, product and customer, with customer details."""
    details = read_table(spark, data_dir, "order_details")
    orders = read_table(spark, data_dir, "shop_orders").select("ordernumber", "orderdate", "customernumber")
    products_raw = read_table(spark, data_dir, "products")
    customers_raw = read_table(spark, data_dir, "shop_customers")
    products = products_raw.select(_product_key().alias("_k_product"), "productname", "productline")
    customers = customers_raw.select("customernumber", "customername", "city", "country")
    lines = (details.withColumn("_k_product", _product_key())
             .join(checked_broadcast(products, products_raw.count()), "_k_product", "inner")
             .join(orders, "ordernumber", "inner")
             .join(checked_broadcast(customers, customers_raw.count()), "customernumber", "inner"))
    return lines


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return sold_lines(spark, data_dir).select(*ENRICHED_COLUMNS)


def _revenue() -> F.Column:
    """Exact sum of price times quantity over lines where both are known; 0.00 when none."""
    line = F.col("priceeach") * F.col("quantityordered")
    return F.coalesce(F.sum(line), F.lit(0)).cast("decimal(38,2)").alias("revenue")


def revenue_by_productline(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sold_lines(spark, data_dir).groupBy("productline")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("quantityordered"), F.lit(0)).cast("bigint").alias("quantity"), _revenue()))


def revenue_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sold_lines(spark, data_dir).groupBy("country", F.year("orderdate").alias("year"))
            .agg(F.count_distinct("ordernumber").alias("n_orders"), _revenue()))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sold_lines(spark, data_dir).groupBy(month_start("orderdate").alias("month"))
            .agg(F.count_distinct("ordernumber").alias("n_orders"), _revenue()))


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    per_customer = (sold_lines(spark, data_dir).groupBy("customernumber")
                    .agg(F.min("customername").alias("customername"), _revenue()))
    ranked = top_k_ranked(per_customer, [F.col("revenue").desc(), F.col("customernumber").asc()], k)
    return ranked.select("rank", "customernumber", "customername", "revenue")


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order or product does not exist, with the sorted reasons."""
    details = read_table(spark, data_dir, "order_details")
    order_keys = (read_table(spark, data_dir, "shop_orders").select("ordernumber").distinct()
                  .withColumn("_has_order", F.lit(True)))
    products_raw = read_table(spark, data_dir, "products")
    product_keys = (products_raw.select(_product_key().alias("_k_product")).distinct()
                    .withColumn("_has_product", F.lit(True)))
    flagged = (details.withColumn("_k_product", _product_key())
               .join(checked_broadcast(product_keys, products_raw.count()), "_k_product", "left")
               .join(order_keys, "ordernumber", "left"))
    reasons = reasons_array([("no_order", F.col("_has_order").isNull()),
                             ("no_product", F.col("_has_product").isNull())])
    return (flagged.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
            .select(*details.columns, "reasons"))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan order lines into a stored table."""
    return store_table(orphan_lines(spark, data_dir), "order_lines_quarantine")


def order_details_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exact repeats removed (NULLs compare equal)."""
    return read_table(spark, data_dir, "order_details").distinct()


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    # Distinct codes are aggregated per partition before the shuffle.
    ordered = read_table(spark, data_dir, "order_details").select(_product_key().alias("_k_product")).distinct()
    return (products.withColumn("_k_product", _product_key())
            .join(ordered, "_k_product", "left_anti")
            .select(*products.columns))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift: how much more often than by chance.

    An order's products are gathered once as a set, which the catalog bounds; pairs are
    made from that set in place and counted before they are shuffled.
    """
    catalog = read_table(spark, data_dir, "products").select(F.upper("productcode").alias("product"))
    n_products = catalog.count()
    lines = read_table(spark, data_dir, "order_details").select("ordernumber", F.upper("productcode").alias("product"))
    baskets = store_table(
        lines.join(checked_broadcast(catalog, n_products), "product", "left_semi")
        .join(read_table(spark, data_dir, "shop_orders").select("ordernumber"), "ordernumber", "left_semi")
        .groupBy("ordernumber").agg(F.array_sort(F.collect_set("product")).alias("products")), "order_baskets")
    later = F.slice("products", F.col("pos") + 2, F.size("products"))
    pairs = (baskets.select("products", F.posexplode("products").alias("pos", "product_a"))
             .select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        own = sold.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(checked_broadcast(own, n_products), f"product_{side}")
    by_chance = F.col("n_a").cast("double") * F.col("n_b") / F.lit(baskets.count())
    return pairs.select("product_a", "product_b", "n_orders", "n_a", "n_b", (F.col("n_orders") / by_chance).alias("lift"))


# --- the stored sales table ---------------------------------------------------------------------

OUTCOMES = ("loaded", "repeated", "no_order", "no_product", "no_customer")


def line_outcomes(details: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order line with its ``outcome``: loaded, or the first reason that keeps it out, and the details of what it sells."""
    n_products, n_customers = products.count(), customers.count()
    # Codes that differ only in case are one product.
    products = products.groupBy(_product_key().alias("_k_product")).agg(F.min(F.struct("productname", "productline")).alias("product"))
    customers = customers.select("customernumber", F.struct("city", "country").alias("customer"))
    orders = orders.select("ordernumber", F.struct("orderdate", "customernumber").alias("order"))
    lines = (details.groupBy(*details.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("_k_product", _product_key())
             .join(checked_broadcast(products, n_products), "_k_product", "left").join(orders, "ordernumber", "left")
             .withColumn("customernumber", F.col("order.customernumber"))
             .join(checked_broadcast(customers, n_customers), "customernumber", "left"))
    first = (F.when(F.col("order").isNull(), "no_order").when(F.col("product").isNull(), "no_product")
             .when(F.col("customer").isNull(), "no_customer").otherwise("loaded"))
    each = F.explode(F.concat(F.array(first), F.array_repeat(F.lit("repeated"), (F.col("copies") - 1).cast("int"))))
    return lines.select(*details.columns, "product.*", "customer.*", "order.orderdate", each.alias("outcome"))


def etl_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all sold lines as ``sales`` and all others as ``sales_quarantine``; return lines and revenue by outcome.

    Both are views over one table, written in one pass and partitioned by outcome.
    """
    details, orders, products, customers = (read_table(spark, data_dir, t) for t in ("order_details", "shop_orders", "products", "shop_customers"))
    stored = store_table(line_outcomes(details, orders, products, customers), "sales_lines", ["outcome"])
    stored.filter("outcome = 'loaded'").select(*ENRICHED_COLUMNS).createOrReplaceTempView("sales")
    stored.filter("outcome <> 'loaded'").select(*details.columns, "outcome").createOrReplaceTempView("sales_quarantine")
    if stored.count() != details.count():
        raise RuntimeError(f"{stored.count()} order lines have an outcome, but there are {details.count()}")
    found = stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_lines"), _revenue())
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(found, "outcome", "left").select("outcome", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                                                       F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_SOLD_SQL = ("SELECT d.ordernumber, d.priceeach, d.quantityordered, p.productname, p.productline, c.city, c.country, "
             "o.orderdate, c.customernumber, c.customername FROM order_details d "
             "JOIN shop_orders o ON d.ordernumber = o.ordernumber "
             "JOIN products p ON lower(d.productcode) = lower(p.productcode) "
             "JOIN shop_customers c ON o.customernumber = c.customernumber")
_REVENUE_SQL = "CAST(coalesce(sum(priceeach * quantityordered), 0) AS DECIMAL(38,2)) AS revenue"

REFERENCE_SQL = {
    "order_lines_enriched": ("SELECT ordernumber, priceeach, quantityordered, productname, productline, city, "
                             f"country, orderdate FROM ({_SOLD_SQL})"),
    "revenue_by_productline": (f"SELECT productline, count(*) AS n_lines, CAST(coalesce(sum(quantityordered), 0) "
                               f"AS BIGINT) AS quantity, {_REVENUE_SQL} FROM ({_SOLD_SQL}) GROUP BY 1"),
    "revenue_by_country_year": (f"SELECT country, CAST(year(orderdate) AS INTEGER) AS year, "
                                f"count(DISTINCT ordernumber) "
                                f"AS n_orders, {_REVENUE_SQL} FROM ({_SOLD_SQL}) GROUP BY 1, 2"),
    "monthly_revenue": (f"SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, count(DISTINCT ordernumber) "
                        f"AS n_orders, {_REVENUE_SQL} FROM ({_SOLD_SQL}) GROUP BY 1"),
    "top_customers_by_revenue": (
        f"SELECT CAST(rank AS INTEGER) AS rank, customernumber, customername, revenue FROM (SELECT *, row_number() "
        f"OVER (ORDER BY revenue DESC, customernumber) AS rank FROM (SELECT customernumber, min(customername) AS "
        f"customername, {_REVENUE_SQL} FROM ({_SOLD_SQL}) GROUP BY 1)) WHERE rank <= 20"),
    "orphan_order_lines": (
        "SELECT * FROM (SELECT d.*, list_sort(list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o "
        "WHERE o.ordernumber = d.ordernumber) THEN 'no_order' END, CASE WHEN NOT EXISTS (SELECT 1 FROM products p "
        "WHERE lower(p.productcode) = lower(d.productcode)) THEN 'no_product' END], "
        "lambda x: x IS NOT NULL)) AS reasons "
        "FROM order_details d) WHERE len(reasons) > 0"),
    "order_details_distinct": "SELECT DISTINCT * FROM order_details",
    "products_never_ordered": ("SELECT * FROM products p WHERE lower(p.productcode) NOT IN "
                               "(SELECT lower(productcode) FROM order_details WHERE productcode IS NOT NULL)"),
    "etl_sales_warehouse": (
        "WITH d AS (SELECT *, row_number() OVER (PARTITION BY ordernumber, productcode, quantityordered, priceeach, orderlinenumber) AS copy "
        "FROM order_details), x AS (SELECT priceeach * quantityordered AS amount, CASE WHEN copy > 1 THEN 'repeated' "
        "WHEN ordernumber NOT IN (SELECT ordernumber FROM shop_orders) THEN 'no_order' "
        "WHEN lower(productcode) NOT IN (SELECT lower(productcode) FROM products) THEN 'no_product' "
        "WHEN NOT EXISTS (SELECT 1 FROM shop_orders o JOIN shop_customers USING (customernumber) WHERE o.ordernumber = d.ordernumber) "
        "THEN 'no_customer' ELSE 'loaded' END AS outcome FROM d) "
        "SELECT outcome, count(x.outcome) AS n_lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue "
        "FROM (SELECT unnest(['loaded', 'repeated', 'no_order', 'no_product', 'no_customer']) AS outcome) LEFT JOIN x USING (outcome) GROUP BY 1"),
    "products_bought_together": (
        "WITH b AS (SELECT DISTINCT ordernumber, upper(productcode) AS p FROM order_details WHERE ordernumber IN "
        "(SELECT ordernumber FROM shop_orders) AND upper(productcode) IN (SELECT upper(productcode) FROM products)), "
        "s AS (SELECT p, count(*) AS n FROM b GROUP BY p) "
        "SELECT product_a, product_b, n_orders, x.n AS n_a, y.n AS n_b, n_orders * (SELECT count(DISTINCT ordernumber) "
        "FROM b) / (x.n * y.n) AS lift FROM (SELECT l.p AS product_a, r.p AS product_b, count(*) AS n_orders FROM b l "
        "JOIN b r ON l.ordernumber = r.ordernumber AND l.p < r.p GROUP BY 1, 2) JOIN s x ON x.p = product_a "
        "JOIN s y ON y.p = product_b"),
}
