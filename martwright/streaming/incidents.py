"""Structured Streaming jobs over arriving incident rows.

Rows arrive as Parquet files dropped into a folder.  Every job keeps its
progress in a checkpoint, so a stop and restart at any point neither loses nor
repeats rows:

* append-only outputs use the file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* tables that are rewritten (current state, running aggregates), and append
  logs filled in the same pass (late rows), are written as one version or
  slice per epoch by ``foreachBatch``; a replayed epoch finds its output
  already committed and skips it.

Jobs run with ``trigger(availableNow=True)``: all files present are processed
(in as many micro-batches as the source options allow) and the query stops.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import utc_midnight_after
from martwright.functions.numeric import share_half_away
from martwright.functions.text import race_group
from martwright.plans.dimensions import cleaned_dimensions, profile_by_key
from martwright.plans.incidents import LATE_AFTER_DAYS, latest_versions
from martwright.plans.warehouse import (
    LOAD, WAREHOUSE_COLUMNS, build_warehouse_of, enrich_with_profile, mart_income_stats_of, open_warehouse)
from martwright.session import run_folder, run_id
from martwright.sources.store import (
    append_part, committed_epoch, parts, published_version, read_epoch_log, read_epoch_version, read_latest_version, read_sink,
    replace_parts, store_table, stream_name, write_epoch_version)
from martwright.sources.tables import read_table, scan_as_stream


def run_available(writer, checkpoint: str) -> None:
    """Start ``writer`` with ``checkpoint``, process every file present, and stop; re-raise a failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def append_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every micro-batch to a Parquet file sink, exactly once."""
    run_available(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


# --- audit log ---------------------------------------------------------------------------------

def audit_messages(incidents: DataFrame) -> DataFrame:
    """One message per arriving row: 'new id: <id>' (the text NULL for a missing id, so never NULL)."""
    id_text = F.coalesce(F.col("id").cast("string"), F.lit("NULL"))
    return incidents.select(F.concat(F.lit("new id: "), id_text).alias("message"))


def run_insert_audit(spark: SparkSession, drop_dir: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    stream = scan_as_stream(spark, drop_dir, "incidents", max_files_per_trigger)
    messages = audit_messages(stream)
    append_to_files(messages, sink, checkpoint)
    return read_sink(spark, sink, messages.schema)


def insert_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "insert_audit_stream")
    return run_insert_audit(spark, data_dir, f"{folder}/audit", f"{folder}/checkpoint")


# --- propagation into the warehouse -----------------------------------------------------------

def run_insert_propagate(spark: SparkSession, drop_dir: str, dimension_dir: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich each arriving row with the cleaned place measures and append it to the warehouse.

    The dimensions are cleaned and conformed once, before the stream starts, and
    the profile is stored; each micro-batch joins the stored profile (broadcast
    when its row count allows).
    """
    profile = store_table(profile_by_key(cleaned_dimensions(spark, dimension_dir)), "stream_place_profile")
    bound = profile.count()
    stream = scan_as_stream(spark, drop_dir, "incidents", max_files_per_trigger)
    rows = enrich_with_profile(stream, profile, bound).select(*WAREHOUSE_COLUMNS)
    append_to_files(rows, sink, checkpoint)
    return read_sink(spark, sink, rows.schema)


def insert_propagate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "insert_propagate_stream")
    return run_insert_propagate(spark, data_dir, data_dir, f"{folder}/warehouse", f"{folder}/checkpoint")


# --- current-state upsert ---------------------------------------------------------------------

BUCKETS = 64


def run_incident_upsert(spark: SparkSession, drop_dir: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge each micro-batch into a table keyed by id; the newest ``received_at`` wins.

    The table is partitioned into buckets by id.  A batch is merged with the buckets that its ids fall into, the result is
    stored, and then takes the place of these buckets; the files of all others stay.  A batch that is repeated after a stop
    finds its stored result and only puts it in place again.  While the table is empty, a stop can lose no earlier row, so a
    batch is put in place at once.  ``buckets`` counts for a new table; an existing one keeps its number.
    """
    stream = scan_as_stream(spark, drop_dir, "incidents", max_files_per_trigger)
    schema, results = stream.schema, f"{table}.merged"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        held = parts(session, table, "bucket")  # such as 3_of_64
        n = int(held[0].rsplit("_", 1)[1]) if held else buckets
        bucket = F.format_string(f"%d_of_{n}", F.pmod(F.xxhash64("id"), F.lit(n)))

        def put_in_place(rows: DataFrame) -> None:
            replace_parts(rows.withColumn("bucket", bucket).hint("rebalance", "bucket"), table, "bucket")

        stored = committed_epoch(session, results, epoch_id)
        if not held and not stored:
            put_in_place(latest_versions(batch))
            # Nothing is left to put in place if this batch is repeated; the empty result also ties the table to this checkpoint.
            write_epoch_version(batch.limit(0), results, epoch_id)
            return
        if not stored:
            # Kept on disk as it arrived: its rows are sorted once, together with those already held.
            arrived = batch.filter(F.col("id").isNotNull()).persist(StorageLevel.DISK_ONLY)
            try:
                touched = [r.bucket for r in arrived.select(bucket.alias("bucket")).distinct().collect()]
                before = session.read.schema(schema).parquet(table).filter(F.col("bucket").isin(*touched))
                write_epoch_version(latest_versions(before.select(*schema.names).unionByName(arrived)), results, epoch_id)
            finally:
                arrived.unpersist()
        put_in_place(read_epoch_version(session, results, epoch_id, schema))

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return read_sink(spark, table, schema).select(*schema.names)


def incident_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every incident, kept up to date from the stream."""
    folder = run_folder(spark, "incident_upsert_stream")
    return run_incident_upsert(spark, data_dir, f"{folder}/incident_current", f"{folder}/checkpoint")


# --- rows added to the stored warehouse ---------------------------------------------------------

def run_warehouse_extend(spark: SparkSession, arriving: DataFrame, dimension_dir: str, name: str, checkpoint: str) -> DataFrame:
    """Add the rows of the stream ``arriving`` to the published warehouse ``name`` and return all its rows.

    Each epoch becomes a partition of its own, which a repeated epoch finds there, also in a version that was
    revised in between.
    """
    profile = store_table(profile_by_key(cleaned_dimensions(spark, dimension_dir)), "stream_place_profile")
    rows = enrich_with_profile(arriving, profile, profile.count()).select(*WAREHOUSE_COLUMNS)

    def add(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        append_part(batch, published_version(session, name), LOAD, f"{stream_name(session)}-{epoch_id:012d}")

    run_available(rows.writeStream.foreachBatch(add), checkpoint)
    return open_warehouse(spark, name).drop(LOAD)


def warehouse_extend_stream(spark: SparkSession, data_dir: str, start: str = "2018-01-01T00:00:00Z") -> DataFrame:
    """Income statistics per race before and after the reports received from ``start`` on join the stored warehouse."""
    early = F.coalesce(F.col("received_at") < F.lit(start).cast("timestamp"), F.lit(False))
    name = f"warehouse_extended_{run_id()}".replace("-", "_")
    stored = build_warehouse_of(read_table(spark, data_dir, "incidents").filter(early), data_dir, name)
    before = mart_income_stats_of(stored).select("race", F.col("n").alias("n_before"), F.col("avg_median_income").alias("avg_income_before"))
    before = store_table(before, "income_before")
    extended = run_warehouse_extend(spark, scan_as_stream(spark, data_dir, "incidents").filter(~early), data_dir, name,
                                    f"{run_folder(spark, 'warehouse_extend_stream')}/checkpoint")
    after = mart_income_stats_of(extended).select("race", F.col("n").alias("n_after"), F.col("avg_median_income").alias("avg_income_after"))
    return before.unionByName(after, allowMissingColumns=True).groupBy("race").agg(
        F.coalesce(F.max("n_before"), F.lit(0)).alias("n_before"), F.max("n_after").alias("n_after"),
        F.max("avg_income_before").alias("avg_income_before"), F.max("avg_income_after").alias("avg_income_after"))


# --- running race distribution ----------------------------------------------------------------

DISTRIBUTION_SCHEMA = "race string, n bigint, proportion decimal(24,4)"


def run_distribution(spark: SparkSession, drop_dir: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the race distribution current: counts live in the streaming state store."""
    stream = scan_as_stream(spark, drop_dir, "incidents", max_files_per_trigger)
    counts = stream.groupBy(race_group("race").alias("race")).agg(
        F.count("race").alias("n"), F.count(F.lit(1)).alias("_rows"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # The batch is the complete aggregate: one row per race group, a handful of rows.
        total = F.sum("_rows").over(Window.partitionBy())
        result = batch.select("race", "n", share_half_away(F.col("n"), total).alias("proportion"))
        write_epoch_version(result, table, epoch_id)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return read_latest_version(spark, table, DISTRIBUTION_SCHEMA)


def distribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "distribution_stream")
    return run_distribution(spark, data_dir, f"{folder}/distribution", f"{folder}/checkpoint")


# --- daily counts with late arrivals ----------------------------------------------------------

DAILY_SCHEMA = "date date, n_on_time bigint, n_late bigint"


def _is_late() -> F.Column:
    return F.col("received_at") >= utc_midnight_after("date", LATE_AFTER_DAYS)


def run_daily_incidents(spark: SparkSession, drop_dir: str, table: str, late_sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per incident date, on-time and late report counts; late rows also go to their own table.

    Lateness is a property of each row (received_at against its own date), so
    the counts never depend on batch timing.  One pass per micro-batch: late rows
    are written as that epoch's slice of the late-arrivals log, and the batch's
    per-date counts are added to the previous epoch's counts (a table bounded by
    the number of dates, not by the number of rows).
    """
    stream = scan_as_stream(spark, drop_dir, "incidents", max_files_per_trigger).filter(F.col("date").isNotNull())
    schema = stream.schema

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = _is_late()
            write_epoch_version(batch.filter(late), late_sink, epoch_id)
            counts = batch.groupBy("date").agg(F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late"))
            previous = read_epoch_version(batch.sparkSession, table, epoch_id - 1, DAILY_SCHEMA)
            merged = (previous.unionByName(counts).groupBy("date")
                      .agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late")))
            write_epoch_version(merged, table, epoch_id)
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    return read_latest_version(spark, table, DAILY_SCHEMA)


def read_late_arrivals(spark: SparkSession, late_sink: str, schema) -> DataFrame:
    """The late-arrivals table written by :func:`run_daily_incidents`."""
    return read_epoch_log(spark, late_sink, schema)


def daily_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "daily_incidents_stream")
    return run_daily_incidents(spark, data_dir, f"{folder}/daily", f"{folder}/late_arrivals", f"{folder}/checkpoint")


# --- reference SQL (DuckDB): each stream's final result equals a batch statement --------------

def _reference_sql() -> dict[str, str]:
    from martwright.plans.incidents import REFERENCE_SQL as INCIDENT_SQL
    from martwright.plans.warehouse import REFERENCE_SQL as WAREHOUSE_SQL
    from martwright.plans.warehouse import warehouse_sql

    return {
        "insert_audit_stream": "SELECT 'new id: ' || CAST(id AS VARCHAR) AS message FROM incidents",
        "insert_propagate_stream": WAREHOUSE_SQL["build_warehouse"],
        "incident_upsert_stream": INCIDENT_SQL["incident_current"],
        "warehouse_extend_stream": (
            f"SELECT upper(w.race) AS race, count(*) FILTER (WHERE early) AS n_before, count(*) AS n_after, "
            f"round_even(avg(median_income) FILTER (WHERE early), 0) AS avg_income_before, "
            f"round_even(avg(median_income), 0) AS avg_income_after FROM "
            f"({warehouse_sql('i.received_at < TIMESTAMP \'2018-01-01\' AS early')}) w GROUP BY 1"),
        "distribution_stream": WAREHOUSE_SQL["mart_distribution"],
        "daily_incidents_stream": (
            "SELECT date, count(*) FILTER (WHERE NOT late) AS n_on_time, count(*) FILTER (WHERE late) AS n_late "
            "FROM (SELECT date, epoch_us(received_at) >= (date - DATE '1970-01-01' + 31) * 86400000000 AS late "
            "FROM incidents WHERE date IS NOT NULL) GROUP BY date"),
    }


REFERENCE_SQL = _reference_sql()
