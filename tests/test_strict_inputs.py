"""Inputs that look nearly right are refused, and streams never lose rows in silence."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.text import fold
from martwright.plans.incidents import incident_revisions
from martwright.sources.store import read_epoch_version
from martwright.sources.tables import TABLE_SCHEMAS
from martwright.streaming.incidents import run_incident_upsert, run_insert_audit


def test_revisions_need_no_expansion(spark, sf0001):
    assert "Expand" not in incident_revisions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def test_fold_removes_accents_but_no_vowel_signs(spark):
    pairs = [("Άλφα", "Αλφα", True), ("कि", "का", False), ("Évra", "evra", True)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert rows.filter((fold("a") == fold("b")) != F.col("same")).count() == 0


def test_audit_before_any_file_has_arrived(spark, scratch):
    assert run_insert_audit(spark, scratch, f"{scratch}/audit", f"{scratch}/checkpoint").count() == 0


def test_missing_epoch_is_an_error(spark, scratch):
    with pytest.raises(RuntimeError, match="no version of epoch"):
        read_epoch_version(spark, f"{scratch}/none", 3, TABLE_SCHEMAS["incidents"])


def test_table_of_another_checkpoint_is_refused(spark, sf0001, scratch):
    run_incident_upsert(spark, sf0001, f"{scratch}/table", f"{scratch}/first")
    with pytest.raises(Exception, match="another checkpoint"):
        run_incident_upsert(spark, sf0001, f"{scratch}/table", f"{scratch}/second")
