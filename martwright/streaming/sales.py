"""Order lines joined to their orders while both arrive as streams.

Either side may be ahead by any time, so the join keeps all rows in its state.  Lines that find their order are appended to a file sink.  Once
both streams have ended, the lines still waiting in the state are those whose order never came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.session import run_folder
from martwright.sources.store import read_sink, store_table
from martwright.sources.tables import TABLE_SCHEMAS, scan_as_stream
from martwright.streaming.incidents import append_to_files

ORDER_SCHEMA = "orderdate date, customernumber bigint, status string"


def join_state(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """The rows that one side of the join in ``checkpoint`` has received."""
    return spark.read.format("statestore").option("joinSide", side).load(checkpoint).select("value.*")


def run_order_lines(spark: SparkSession, drop_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all lines and orders that have arrived; return every line, with its order if that has come.

    Lines without an order are stored as ``order_lines_waiting``.  They stay in the state, so they are joined in a later run if
    their order arrives after all.
    """
    lines = scan_as_stream(spark, drop_dir, "order_details", max_files_per_trigger)
    orders = scan_as_stream(spark, drop_dir, "shop_orders", max_files_per_trigger).select("ordernumber", "orderdate", "customernumber", "status")
    append_to_files(lines.join(orders, "ordernumber"), sink, checkpoint)
    known = join_state(spark, checkpoint, "right").select("ordernumber").distinct()
    waiting = store_table(join_state(spark, checkpoint, "left").select(*lines.columns).join(known, "ordernumber", "left_anti"), "order_lines_waiting")
    joined = read_sink(spark, sink, f"{TABLE_SCHEMAS['order_details']}, {ORDER_SCHEMA}")
    return joined.unionByName(waiting, allowMissingColumns=True)


def order_lines_two_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the order it belongs to, from two streams."""
    folder = run_folder(spark, "order_lines_two_streams")
    return run_order_lines(spark, data_dir, f"{folder}/joined", f"{folder}/checkpoint")


REFERENCE_SQL = {
    "order_lines_two_streams": "SELECT d.*, o.orderdate, o.customernumber, o.status FROM order_details d LEFT JOIN shop_orders o USING (ordernumber)",
}
