"""Session helpers and the shared work folder.

Jobs that store tables, stream checkpoints or staged files put them under the
folder the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint
directory).  That folder must be shared storage (HDFS, S3, a cluster volume);
library code never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for date logic, ANSI errors on bad casts,
# adaptive execution for runtime re-planning (partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "martwright",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/martwright/runs/{job}/{run_id()}"
