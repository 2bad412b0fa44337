"""Streaming ingestion of dropped catalog files.

Each arriving file is parsed exactly as the batch job does, once: one
``foreachBatch`` keeps the parsed batch (memory, spilling to disk) and writes the
epoch's books and the epoch's unreadable files as slices of two append-only
logs.  A replayed epoch finds its slices committed and skips them, so restarts
neither lose nor repeat a file's books.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from martwright.plans.catalog import BOOK_COLUMNS, bad_files, book_rows
from martwright.session import run_folder
from martwright.sources.catalog import parse_documents
from martwright.sources.store import read_epoch_log, write_epoch_version
from martwright.sources.tables import scan_as_stream
from martwright.streaming.incidents import run_available

BOOK_SCHEMA = ("file_id bigint, book_pos int, category string, year int, price decimal(10,2), "
               "available boolean, n_titles int, n_authors int")
QUARANTINE_SCHEMA = "file_id bigint, file_name string, reason string"


def run_catalog_ingest(spark: SparkSession, drop_dir: str, books_sink: str, quarantine_sink: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = scan_as_stream(spark, drop_dir, "catalog_files", max_files_per_trigger)

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch_version(book_rows(parsed).select(*BOOK_COLUMNS), books_sink, epoch_id)
            write_epoch_version(bad_files(parsed), quarantine_sink, epoch_id)
        finally:
            parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(ingest), checkpoint)
    return read_books(spark, books_sink)


def read_books(spark: SparkSession, books_sink: str) -> DataFrame:
    return read_epoch_log(spark, books_sink, BOOK_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_sink: str) -> DataFrame:
    return read_epoch_log(spark, quarantine_sink, QUARANTINE_SCHEMA)


def catalog_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "catalog_ingest_stream")
    return run_catalog_ingest(spark, data_dir, f"{folder}/books", f"{folder}/quarantine", f"{folder}/checkpoint")


def _reference_sql() -> dict[str, str]:
    from martwright.plans.catalog import REFERENCE_SQL as CATALOG_SQL
    return {"catalog_ingest_stream": CATALOG_SQL["catalog_books"]}


REFERENCE_SQL = _reference_sql()
