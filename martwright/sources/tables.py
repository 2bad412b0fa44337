"""Input tables: one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Declared layouts of the input tables, so scans never infer a schema from file footers.
TABLE_SCHEMAS = {
    "incidents": ("id bigint, name string, date date, manner_of_death string, armed string, age string, "
                  "gender string, race string, city string, state string, signs_of_mental_illness string, "
                  "threat_level string, flee string, body_camera string, received_at timestamp"),
    "place_income": "state string, city string, median_income string",
    "place_poverty": "state string, city string, poverty_rate string",
    "place_race_share": ("state string, city string, share_white string, share_black string, "
                         "share_native_american string, share_asian string, share_hispanic string"),
    "place_schooling": "state string, city string, percent_completed_hs string",
    "bird_strikes": ("strike_id bigint, aircraft string, airline string, state string, flight_date date, "
                     "phase_of_flight string, bird_size string, cost int, speed int"),
    "shop_customers": "customernumber bigint, customername string, city string, country string",
    "products": "productcode string, productname string, productline string",
    "shop_orders": "ordernumber bigint, orderdate date, customernumber bigint, status string",
    "order_details": ("ordernumber bigint, productcode string, quantityordered int, priceeach decimal(10,2), "
                      "orderlinenumber int"),
    "field_reports": "report_id bigint, state string, city string, race string, received_at timestamp",
    "catalog_files": "file_id bigint, file_name string, body string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table with its declared schema; later projections and filters reach the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def scan_as_stream(spark: SparkSession, drop_dir: str, name: str, max_files_per_trigger: int | None = None,
                   schema=None):
    """Read the Parquet files of table ``name`` that land in ``drop_dir`` as a stream.

    Only files named ``<name>*.parquet``, and those in folders of such a name, are picked
    up, so one drop folder can hold several tables.  Without an explicit ``schema`` it is
    taken from the files already present.
    """
    arriving = f"{drop_dir.rstrip('/')}/{name}*.parquet"
    if schema is None:
        schema = TABLE_SCHEMAS.get(name) or spark.read.parquet(arriving).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(arriving)
