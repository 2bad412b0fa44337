"""Incident reports as they are delivered: monthly deliveries kept in a lasting table, and how much of recent months is still to come."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, utc_date
from martwright.session import run_folder
from martwright.sources.store import parts, replace_parts
from martwright.sources.tables import TABLE_SCHEMAS, read_table

AS_OF = date(2020, 1, 1)


# --- deliveries appended to a lasting table ------------------------------------------------------

def deliver(rows: DataFrame, table: str) -> list[str]:
    """Append monthly deliveries to the lasting table in folder ``table``, which is created if missing, and name those that were added.

    A delivery is what arrived in one calendar month (UTC); ``rows`` may hold one or many, which are written in one job.  Deliveries
    that are already there add nothing.  One that fails leaves none of its rows.
    """
    held = parts(rows.sparkSession, table, "delivery")
    rows = rows.withColumn("delivery", month_start(utc_date("received_at"))).filter(F.col("delivery").isNotNull())
    if held:
        rows = rows.filter(~F.col("delivery").cast("string").isin(*held))
    replace_parts(rows.hint("rebalance", "delivery"), table, "delivery")
    return sorted(set(parts(rows.sparkSession, table, "delivery")) - set(held))


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """All rows delivered so far, with the ``delivery`` each came in."""
    schema = f"{TABLE_SCHEMAS['incidents']}, delivery date"
    return spark.read.schema(schema).parquet(table) if parts(spark, table, "delivery") else spark.createDataFrame([], schema)


def incident_deliveries_append(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Hand in all monthly deliveries of incidents, hand them in again, and count what the lasting table then holds."""
    table = table or f"{run_folder(spark, 'incident_deliveries')}/incidents"
    for _ in range(2):
        deliver(read_table(spark, data_dir, "incidents"), table)
    counts = read_deliveries(spark, table).groupBy("delivery").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per month.
    return counts.withColumn("n_total", F.sum("n_rows").over(Window.orderBy("delivery")))


def midnight(day: date) -> Column:
    """Midnight UTC at the start of ``day``."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


# --- incidents still to be reported ---------------------------------------------------------------

def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def nowcast(incidents: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Per month of incidents: how many were ``reported`` by ``as_of``, how many are ``expected`` in the end, and how many ``arrived_later``.

    Months that ended long ago show how many reports come in with each further month of delay.  Younger months are scaled
    up by these growth factors.  An id counts once, by the report of it that came first.
    """
    first = (incidents.filter(F.col("id").isNotNull() & F.col("received_at").isNotNull()).groupBy("id")
             .agg(F.min(F.struct("received_at", "date")).alias("r")).select("r.*").filter(F.col("date") < F.lit(as_of)))
    delay = F.greatest(F.lit(0), month_number(utc_date("received_at")) - month_number(F.col("date")))
    age = F.lit(as_of.year * 12 + as_of.month - 1) - month_number(F.col("date"))
    cells = first.groupBy(month_start("date").alias("month"), age.alias("age"), delay.alias("delay"), (F.col("received_at") < midnight(as_of)).alias("known")).agg(
        F.count(F.lit(1)).alias("n"))

    # From here on there is one row per month and delay.
    known = cells.filter("known")
    steps = known.select("n", "delay", F.explode(F.when(F.col("age") > 0, F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1))).alias("step"))
    shorter = F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n")))
    growth = steps.filter("step >= delay - 1").groupBy("step").agg(F.coalesce(F.sum("n") / shorter, F.lit(1.0)).alias("factor"))
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("step", "factor"))).alias("factors"))
    months = cells.groupBy("month", "age").agg(F.sum(F.when(F.col("known"), F.col("n"))).alias("reported"),
                                               F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).alias("arrived_later"))
    ahead = F.filter("factors", lambda f: f["step"] >= F.col("age"))
    expected = F.aggregate(ahead, F.col("reported").cast("double"), lambda total, f: total * f["factor"])
    return months.filter("reported > 0").withColumn("factors", factors.scalar()).select("month", "reported", expected.alias("expected"), "arrived_later")


def reporting_delay_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each month at the start of 2020, what was to be expected, and what came."""
    return nowcast(read_table(spark, data_dir, "incidents"))


# --- the same results stated in DuckDB SQL --------------------------------------------------------

REFERENCE_SQL = {
    "incident_deliveries_append": (
        "SELECT delivery, n_rows, CAST(sum(n_rows) OVER (ORDER BY delivery) AS BIGINT) AS n_total FROM (SELECT "
        "CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS delivery, count(*) AS n_rows FROM incidents GROUP BY 1)"),
    "reporting_delay_nowcast": """
        WITH f AS (SELECT id, min(received_at) AS r, arg_min({'d': date}, received_at).d AS d FROM incidents GROUP BY id),
        g AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, 2019 * 12 + 12 - year(d) * 12 - month(d) AS age,
              greatest(0, year(r AT TIME ZONE 'UTC') * 12 + month(r AT TIME ZONE 'UTC') - year(d) * 12 - month(d)) AS delay,
              r < TIMESTAMPTZ '2020-01-01 00:00:00+00' AS known FROM f WHERE d < DATE '2020-01-01'),
        s AS (SELECT d, count(*) FILTER (WHERE delay <= d + 1) AS more, count(*) FILTER (WHERE delay <= d) AS fewer
              FROM range(0, 1200) t(d) JOIN g ON known AND age >= d + 1 GROUP BY d),
        m AS (SELECT month, age, count(*) FILTER (WHERE known) AS reported, count(*) FILTER (WHERE NOT known) AS arrived_later FROM g GROUP BY 1, 2)
        SELECT month, reported, reported * coalesce((SELECT product(CASE WHEN fewer = 0 THEN 1 ELSE more / fewer END) FROM s WHERE s.d >= m.age), 1)
        AS expected, arrived_later FROM m WHERE reported > 0""",
}
