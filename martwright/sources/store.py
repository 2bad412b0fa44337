"""Stored tables and published views.

Every write goes to a new version folder ``<root>/martwright/tables/<name>/<run>``.
Only after the write has committed is the session view ``<name>`` pointed at it,
so a failed run leaves the previous version readable and a rerun never deletes
data it did not create.  :func:`publish_version` gives a version a name that later sessions know too.  Old versions stay on disk for a retention job to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import run_id, work_root


def table_folder(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/martwright/tables/{name}"


def write_version(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder; no name points at it yet."""
    path = f"{table_folder(df.sparkSession, name)}/{run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows."""
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(write_version(df, name, partition_by))
    stored.createOrReplaceTempView(name)
    return stored


def parts(spark: SparkSession, path: str, part: str) -> list[str]:
    """Values of the partition column ``part`` that the table in folder ``path`` holds."""
    fs, pattern = _filesystem(spark, f"{path}/{part}=*")
    return sorted(status.getPath().getName().split("=", 1)[1] for status in fs.globStatus(pattern) or [])


def append_part(rows: DataFrame, path: str, part: str, value: str) -> bool:
    """Append ``rows`` to the table in folder ``path`` as its partition ``part=value``; if that is there already, write nothing and return False.

    Spark writes the files of a partition elsewhere and puts them in place in one step, so a failed attempt
    leaves none of its rows, and other partitions are not touched.  No rows make no partition.
    """
    if value in parts(rows.sparkSession, path, part):
        return False
    replace_parts(rows.withColumn(part, F.lit(value)), path, part)
    return True


def replace_parts(rows: DataFrame, path: str, part: str) -> None:
    """Write ``rows`` in place of those partitions of the table in ``path`` that they belong to; the other partitions stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a named view evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


# --- epoch-versioned tables maintained by streaming jobs ----------------------------------------

def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the version folders under ``folder`` whose write committed (has _SUCCESS)."""
    fs, pattern = _filesystem(spark, f"{folder}/*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])


def _epoch_prefix(epoch_id: int) -> str:
    return f"epoch={epoch_id:012d}."


def stream_name(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being written; it lives as long as the query's checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def committed_epoch(spark: SparkSession, folder: str, epoch_id: int) -> str | None:
    """The committed version of one epoch, found by its name.

    Inside a stream, a version that another checkpoint wrote is an error: its epoch numbers
    count other batches, and skipping or merging by them would lose rows.
    """
    fs, pattern = _filesystem(spark, f"{folder}/{_epoch_prefix(epoch_id)}*/_SUCCESS")
    done = sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])
    stream = stream_name(spark)
    if done and stream != "batch" and f".{stream}." not in done[0]:
        raise RuntimeError(f"{folder} belongs to another checkpoint; use a new table folder or the checkpoint that wrote it")
    return done[0] if done else None


def write_epoch_version(df: DataFrame, folder: str, epoch_id: int) -> str:
    """Write ``df`` as the version of ``epoch_id``.

    Each attempt writes its own folder, so a failed attempt is never overwritten;
    a replayed epoch whose earlier attempt committed is skipped.
    """
    spark = df.sparkSession
    done = committed_epoch(spark, folder, epoch_id)
    if done:
        return f"{folder}/{done}"
    path = f"{folder}/{_epoch_prefix(epoch_id)}{stream_name(spark)}.{run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_epoch_version(spark: SparkSession, folder: str, epoch_id: int, schema) -> DataFrame:
    """The committed version of ``epoch_id``; an empty table before the first epoch, an error if a version is missing."""
    if epoch_id < 0:
        return spark.createDataFrame([], schema)
    done = committed_epoch(spark, folder, epoch_id)
    if not done:
        raise RuntimeError(f"{folder} has no version of epoch {epoch_id}, which its checkpoint counts as written")
    return spark.read.schema(schema).parquet(f"{folder}/{done}")


def read_sink(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows a file sink has committed; an empty table before its first batch."""
    fs, path = _filesystem(spark, folder)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def read_latest_version(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The committed version of the highest epoch under ``folder`` (empty when none)."""
    versions = [n for n in committed_versions(spark, folder) if n.startswith("epoch=")]
    if not versions:
        return spark.createDataFrame([], schema)
    newest_epoch = versions[-1].split(".", 1)[0] + "."
    first_attempt = next(n for n in versions if n.startswith(newest_epoch))
    return spark.read.schema(schema).parquet(f"{folder}/{first_attempt}")


def read_epoch_log(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All epochs written to ``folder`` as one table: the first committed attempt of each."""
    chosen: dict[str, str] = {}
    for name in committed_versions(spark, folder):
        if name.startswith("epoch="):
            chosen.setdefault(name.split(".", 1)[0], f"{folder}/{name}")
    return spark.read.schema(schema).parquet(*chosen.values()) if chosen else spark.createDataFrame([], schema)


# --- tables with a lasting name -----------------------------------------------------------------

def publish_version(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` stand for the version in ``path``, in this and every later session.

    The choice is a small file of its own, written in one step, so readers find either the
    previous version or this one.
    """
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.text(
        f"{work_root(spark)}/martwright/published/{name}/{run_id()}")


def _choices(spark: SparkSession, name: str) -> list[str]:
    folder = f"{work_root(spark)}/martwright/published/{name}"
    return [f"{folder}/{choice}" for choice in committed_versions(spark, folder)]


def is_published(spark: SparkSession, name: str) -> bool:
    return bool(_choices(spark, name))


def published_version(spark: SparkSession, name: str) -> str:
    """Folder of the version that ``name`` stands for."""
    choices = _choices(spark, name)
    if not choices:
        raise LookupError(f"no version of {name} has been published under {work_root(spark)}")
    return spark.read.text(choices[-1]).first()[0]


def open_published(spark: SparkSession, name: str, schema) -> DataFrame:
    """The rows of the published version of ``name``."""
    return spark.read.schema(schema).parquet(published_version(spark, name))
