"""Streaming jobs over file drops: restarts neither lose nor repeat rows, and the final
result equals the batch job on the same rows."""

import shutil

from pyspark.sql import functions as F

from compare import diff
from martwright.plans.incidents import latest_versions
from martwright.sources.tables import read_table
from martwright.functions.dates import utc_midnight_after
from martwright.streaming.incidents import read_late_arrivals, run_daily_incidents, run_distribution, \
    run_incident_upsert, run_insert_audit


def late_arrivals_of(inc):
    return inc.filter(F.col("date").isNotNull() & (F.col("received_at") >= utc_midnight_after("date", 31)))


def _drops(spark, sf_dir, folder, parts=3):
    """Split the incident table into ``parts`` Parquet drops (rows in arrival order)."""
    inc = read_table(spark, sf_dir, "incidents")
    bucket = F.pmod(F.xxhash64("id", "received_at"), F.lit(parts))
    for i in range(parts):
        inc.filter(bucket == i).coalesce(1).write.parquet(f"{folder}/stage_{i}")
    return inc


def _drop(spark, folder, i, drop_dir):
    files = [f for f in __import__("os").listdir(f"{folder}/stage_{i}") if f.endswith(".parquet")]
    for n, f in enumerate(files):
        shutil.copy(f"{folder}/stage_{i}/{f}", f"{drop_dir}/incidents_{i}_{n}.parquet")


def test_audit_and_upsert_survive_restarts(spark, sf0001, scratch):
    inc = _drops(spark, sf0001, scratch)
    drop_dir = f"{scratch}/drops"
    __import__("os").makedirs(drop_dir)
    audit_sink, table = f"{scratch}/audit", f"{scratch}/current"
    for i in range(3):
        _drop(spark, scratch, i, drop_dir)
        audit = run_insert_audit(spark, drop_dir, audit_sink, f"{scratch}/ck_audit", max_files_per_trigger=1)
        current = run_incident_upsert(spark, drop_dir, table, f"{scratch}/ck_upsert", max_files_per_trigger=1)
    # A run with nothing new adds nothing.
    audit = run_insert_audit(spark, drop_dir, audit_sink, f"{scratch}/ck_audit")
    assert audit.count() == inc.count()
    expected = inc.select(F.concat(F.lit("new id: "), F.col("id").cast("string")).alias("message"))
    assert not diff(audit.collect(), expected.collect())
    assert not diff(current.collect(), latest_versions(inc).collect())


def test_aggregating_streams_equal_batch(spark, sf0001, scratch):
    inc = _drops(spark, sf0001, scratch, parts=2)
    drop_dir = f"{scratch}/drops"
    __import__("os").makedirs(drop_dir)
    for i in range(2):
        _drop(spark, scratch, i, drop_dir)
        dist = run_distribution(spark, drop_dir, f"{scratch}/dist", f"{scratch}/ck_dist")
        daily = run_daily_incidents(spark, drop_dir, f"{scratch}/daily", f"{scratch}/late", f"{scratch}/ck_daily")
    assert dist.agg(F.sum("n")).first()[0] == inc.count()
    assert daily.agg(F.sum("n_on_time") + F.sum("n_late")).first()[0] == inc.filter(F.col("date").isNotNull()).count()
    late_rows = read_late_arrivals(spark, f"{scratch}/late", inc.schema)
    assert late_rows.count() == daily.agg(F.sum("n_late")).first()[0]
    assert not diff(late_rows.collect(), late_arrivals_of(inc).collect())


def test_upsert_keeps_the_newest_version_whichever_arrives_first(spark, sf0001, scratch):
    inc = read_table(spark, sf0001, "incidents")
    # Versions of one id land on either side at random, so a newer version may already be stored when an
    # older one arrives (it must not replace it) or arrive later (it must); every fifth id is on both sides.
    side = F.pmod(F.xxhash64("id", "received_at"), F.lit(2))
    both = F.pmod(F.col("id"), F.lit(5)) == 0
    assert inc.groupBy("id").agg(F.count_distinct("received_at").alias("v")).filter("v > 1").count() > 0
    drop_dir = f"{scratch}/drops"
    __import__("os").makedirs(drop_dir)
    for i in range(2):
        inc.filter((side == i) | both).coalesce(1).write.parquet(f"{scratch}/stage_{i}")
        _drop(spark, scratch, i, drop_dir)
        current = run_incident_upsert(spark, drop_dir, f"{scratch}/current", f"{scratch}/checkpoint")
    assert not diff(current.collect(), latest_versions(inc).collect())
