"""Tables that outlive a session: published versions, added rows, and buckets that a batch leaves alone."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff
from martwright.plans.incidents import latest_versions
from martwright.plans import warehouse
from martwright.plans.warehouse import (
    accept_warehouse, build_warehouse_of, open_marts, open_warehouse, revise_warehouse, warehouse_frame)
from martwright.sources.store import append_part, open_published, published_version
from martwright.sources.tables import read_table, scan_as_stream
from martwright.streaming import incidents as stream
from martwright.streaming.incidents import run_incident_upsert, run_warehouse_extend


def fresh_name():
    return f"warehouse_{uuid.uuid4().hex[:8]}"


def drop(rows, folder, name):
    """Put ``rows`` into the drop folder as one file."""
    rows.coalesce(1).write.parquet(f"{folder}/staged_{name}")
    (file,) = [f for f in os.listdir(f"{folder}/staged_{name}") if f.endswith(".parquet")]
    os.makedirs(f"{folder}/drops", exist_ok=True)
    os.link(f"{folder}/staged_{name}/{file}", f"{folder}/drops/incidents_{name}.parquet")


def test_rejected_version_leaves_the_previous_one_published(spark, sf0001):
    name = fresh_name()
    rows = warehouse_frame(spark, sf0001)
    n = rows.count()
    accept_warehouse(rows, n, name)
    with pytest.raises(RuntimeError, match="rows"):
        accept_warehouse(rows.limit(5), n, name)
    later = spark.newSession()
    assert open_marts(later, name)["mart_incident_count"].first().n == n
    assert later.table("mart_distribution").agg(F.sum("n")).first()[0] == n


def test_unknown_name_is_an_error(spark):
    with pytest.raises(LookupError):
        open_published(spark, fresh_name(), "id long")


def test_added_rows_survive_restarts(spark, sf0001, scratch):
    name, incidents = fresh_name(), read_table(spark, sf0001, "incidents")
    part = F.pmod(F.xxhash64("id", "received_at"), F.lit(3))
    n_built = build_warehouse_of(incidents.filter(part == 0), sf0001, name).count()
    os.makedirs(f"{scratch}/drops")

    def extend():
        return run_warehouse_extend(spark, scan_as_stream(spark, f"{scratch}/drops", "incidents"), sf0001, name, f"{scratch}/checkpoint")

    assert extend().count() == n_built  # nothing has arrived yet
    for i in (1, 2):
        drop(incidents.filter(part == i), scratch, i)
        rows = extend()
    assert extend().count() == incidents.count()
    assert not diff(rows.collect(), warehouse_frame(spark, sf0001).collect())
    assert open_marts(spark.newSession(), name)["mart_incident_count"].first().n == incidents.count()


def test_revision_keeps_streamed_rows_once(spark, sf0001, scratch):
    name, incidents = fresh_name(), read_table(spark, sf0001, "incidents")
    part = F.pmod(F.xxhash64("id", "received_at"), F.lit(4))
    build_warehouse_of(incidents.filter(part == 0), sf0001, name)

    def extend():
        return run_warehouse_extend(spark, scan_as_stream(spark, f"{scratch}/drops", "incidents"), sf0001, name, f"{scratch}/checkpoint")

    for i in (1, 2):
        drop(incidents.filter(part == i), scratch, i)
        extend()
    with pytest.raises(RuntimeError, match="stream added"):
        build_warehouse_of(incidents.filter(part == 0), sf0001, name)
    assert revise_warehouse(spark, sf0001, name).count() == incidents.filter(part < 3).count()
    # The stream forgets that its last batch was done, as after a stop just before that was noted down.
    for file in ("1", ".1.crc"):
        os.rename(f"{scratch}/checkpoint/commits/{file}", f"{scratch}/{file}")
    drop(incidents.filter(part == 3), scratch, 3)
    assert not diff(extend().collect(), warehouse_frame(spark, sf0001).collect())


def test_rows_added_during_a_revision_are_not_lost(spark, sf0001, monkeypatch):
    name, rows = fresh_name(), warehouse_frame(spark, sf0001)
    accept_warehouse(rows, rows.count(), name)
    real = warehouse.write_loads

    def meanwhile(df, name):
        path = real(df, name)
        append_part(rows.limit(3), published_version(spark, name), "load", "stream-0")
        return path

    monkeypatch.setattr(warehouse, "write_loads", meanwhile)
    with pytest.raises(RuntimeError, match="rows"):
        revise_warehouse(spark, sf0001, name)
    assert open_warehouse(spark, name).count() == rows.count() + 3


def test_batch_rewrites_only_its_buckets(spark, sf0001, scratch):
    incidents = read_table(spark, sf0001, "incidents")
    table, last = f"{scratch}/current", incidents.agg(F.max("id")).first()[0]

    def upsert(buckets=8):
        return run_incident_upsert(spark, f"{scratch}/drops", table, f"{scratch}/checkpoint", buckets=buckets)

    def files():
        return {b: sorted(os.listdir(f"{table}/{b}")) for b in os.listdir(table) if b.startswith("bucket=")}

    drop(incidents.filter(F.col("id") != last), scratch, "first")
    upsert()
    before = files()
    drop(incidents.filter(F.col("id") == last), scratch, "second")
    rows, after = upsert(buckets=5), files()
    assert len(before) == 8 and before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    assert not diff(rows.collect(), latest_versions(incidents).collect())
    # An older version that arrives late changes nothing, and neither does a batch that is repeated after a stop.
    drop(incidents.filter(F.col("id") == last).withColumn("received_at", F.col("received_at") - F.expr("interval 9 days")), scratch, "third")
    assert not diff(upsert().collect(), latest_versions(incidents).collect())
    for file in ("2", ".2.crc"):
        os.rename(f"{scratch}/checkpoint/commits/{file}", f"{scratch}/{file}")
    assert not diff(upsert().collect(), latest_versions(incidents).collect())


def test_first_batch_is_written_once_and_survives_a_stop(spark, sf0001, scratch, monkeypatch):
    incidents = read_table(spark, sf0001, "incidents")
    expected = latest_versions(incidents).collect()
    # A row without an id is left out; such a row is made up here, as the table has none.
    drop(incidents.unionByName(incidents.limit(1).withColumn("id", F.lit(None).cast("bigint"))), scratch, "first")
    real = stream.replace_parts

    def stopped(rows, path, part):
        real(rows.filter(F.col(part).startswith("3_")), path, part)
        raise RuntimeError("stopped halfway")

    def upsert(name):
        return run_incident_upsert(spark, f"{scratch}/drops", f"{scratch}/{name}", f"{scratch}/{name}_checkpoint", buckets=8)

    assert not diff(upsert("whole").collect(), expected)
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/whole", f"{scratch}/whole.merged").count() == len(expected)
    monkeypatch.setattr(stream, "replace_parts", stopped)
    with pytest.raises(Exception, match="stopped halfway"):
        upsert("halfway")
    monkeypatch.setattr(stream, "replace_parts", real)
    assert os.listdir(f"{scratch}/halfway") and not diff(upsert("halfway").collect(), expected)


def test_later_batch_is_sorted_once_with_the_rows_held(spark, sf0001, scratch, monkeypatch):
    incidents = read_table(spark, sf0001, "incidents")
    real, plans = stream.write_epoch_version, []

    def noted(rows, folder, epoch_id):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return real(rows, folder, epoch_id)

    def upsert():
        return run_incident_upsert(spark, f"{scratch}/drops", f"{scratch}/current", f"{scratch}/checkpoint", buckets=8)

    def repeat(batch):
        for file in (f"{batch}", f".{batch}.crc"):
            os.rename(f"{scratch}/checkpoint/commits/{file}", f"{scratch}/{file}")
        return upsert()

    def files():
        return sorted(os.path.join(at, name) for at, _, names in os.walk(f"{scratch}/current") for name in names if name.endswith(".parquet"))

    monkeypatch.setattr(stream, "write_epoch_version", noted)
    drop(incidents.filter("id % 3 > 0"), scratch, "first")
    upsert()
    assert not diff(repeat(0).collect(), latest_versions(incidents.filter("id % 3 > 0")).collect())
    drop(incidents.filter("id % 3 < 2"), scratch, "second")
    assert not diff(upsert().collect(), latest_versions(incidents).collect())
    assert plans[-1].count("Aggregate") == 1
    written = len(plans)
    assert not diff(repeat(1).collect(), latest_versions(incidents).collect()) and len(plans) == written
    # Rows without an id, made up here, belong to no bucket and rewrite none.
    before = files()
    drop(incidents.limit(5).withColumn("id", F.lit(None).cast("bigint")), scratch, "third")
    assert not diff(upsert().collect(), latest_versions(incidents).collect()) and files() == before
