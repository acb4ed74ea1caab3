"""Audit jobs and crawler file loads against SQL over the same tables."""

from __future__ import annotations

import pytest

from roadwatch import workspace
from roadwatch.operators.asof import last_before
from roadwatch.plans import audits as jobs
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("name", ["alert_lifetime_per_uuid", "cache_outcome_audit", "jams_around_accidents", "crawler_file_loads"])
def test_matches_sql(spark, folder, duck, name):
    assert_same_as_sql(getattr(jobs, name)(spark, folder), duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_stage_audit_agrees_with_the_tables(spark, folder, duck):
    rows = jobs.alert_stage_audit(spark, folder).toPandas()
    assert rows["uuid"].is_unique and (rows[["in_feed", "in_log", "in_store", "in_export"]].any(axis=1)).all()
    for column, table in (("in_log", "alert_log"), ("in_store", "stored_alerts")):
        want = {r[0] for r in duck.execute(f"SELECT DISTINCT uuid FROM {table} WHERE uuid <> ''").fetchall()}
        assert set(rows.loc[rows[column], "uuid"]) == want
    assert "uuid" not in set(rows["uuid"]) and rows["in_feed"].any() and rows["in_export"].any()


def test_event_at_the_same_time_is_not_before(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(1, "k", 10), (2, "k", 11), (3, "k", 9_000_000), (4, "m", 5), (5, "k", None)], "id int, k string, t long")
    events = spark.createDataFrame([("k", 10, 7), ("k", 3, 6), ("m", 5, 8)], "k string, t long, seq int")
    found = last_before(rows, events, "k", "t", F.struct("t", "seq"), "event")
    assert {r.id: r.event and r.event.seq for r in found.collect()} == {1: 6, 2: 7, 3: 7, 4: None, 5: None}


def test_crawler_store_is_published_with_unique_uuids(spark, folder):
    jobs.crawler_file_loads(spark, folder)
    store = spark.read.parquet(f"{workspace.current_run(spark, 'crawler_file_loads')}/store")
    assert store.count() == store.select("uuid").distinct().count() > 0
