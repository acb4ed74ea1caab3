"""The live service, and streams whose input tables are appended to or replaced by Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.plans import audits, files, streams
from roadwatch.plans import store as store_jobs
from roadwatch.plans.incidents import incidents_by_district
from roadwatch.streaming import service
from tests.conftest import assert_same_as_sql, rows_of


def land(spark, folder, target, name: str, rule: str, mode: str = "append") -> None:
    spark.read.parquet(f"{folder}/{name}.parquet").where(rule).coalesce(1).write.mode(mode).parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("steps", [[1200], [30, 31, 70, 1200]])
def test_live_reports_do_not_depend_on_batches_and_restarts(spark, folder, duck, tmp_path, steps):
    land(spark, folder, tmp_path, "stored_alerts", "true")
    low = spark.read.parquet(f"{folder}/feed_responses.parquet").agg(F.min("response_id")).first()[0]
    done = 0
    for step in steps:
        land(spark, folder, tmp_path, "feed_responses", f"response_id - {low} >= {done} AND response_id - {low} < {step}")
        found = streams.live_incident_reports(spark, str(tmp_path), max_files=1)
        done = step
    assert_same_as_sql(found, duck, streams.LIVE_INCIDENT_REPORTS_SQL)
    run = workspace.current_run(spark, "live_incident_reports")
    assert rows_of(files.read_report_folders(spark, run).collect()) == rows_of(found.collect())
    export = service.current_export(spark)
    assert export.count() == export.select("uuid").distinct().count() == duck.execute(
        f"WITH c AS ({streams.CONFORMED_FEED_ALERTS_SQL}) SELECT count(DISTINCT uuid) FROM "
        "(SELECT uuid FROM c UNION ALL SELECT uuid FROM stored_alerts) WHERE uuid <> ''").fetchone()[0]


def state_folders(spark) -> int:
    base = f"{workspace.shared_root(spark)}/roadwatch/streams/v{workspace.STATE_VERSION}"
    return sum(len(workspace.list_children(spark, f"{base}/{job}")) for job in workspace.list_children(spark, base))


def test_append_resumes_and_overwrite_starts_afresh(spark, folder, tmp_path):
    land(spark, folder, tmp_path, "alert_log", "seq % 4 = 0")
    streams.streaming_incidents_by_district(spark, str(tmp_path))
    before = state_folders(spark)
    land(spark, folder, tmp_path, "alert_log", "seq % 4 = 1")
    streams.streaming_incidents_by_district(spark, str(tmp_path))
    assert state_folders(spark) == before
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        land(spark, folder, tmp_path, "alert_log", "seq % 50 = 2", "overwrite")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    found = streams.streaming_incidents_by_district(spark, str(tmp_path))
    assert state_folders(spark) == before + 1
    assert rows_of(found.collect()) == rows_of(incidents_by_district(spark, str(tmp_path)).collect())


def test_replaced_store_starts_the_ingest_afresh(spark, folder, tmp_path):
    land(spark, folder, tmp_path, "alert_log", "seq % 20 = 0")
    for rule in ("stored_at IS NULL", "true"):
        land(spark, folder, tmp_path, "stored_alerts", rule, "overwrite")
        found = streams.continuous_alert_ingest(spark, str(tmp_path))
        want = store_jobs.alert_store_load(spark, str(tmp_path))
        assert rows_of(found.select("uuid", "inserted").collect()) == rows_of(want.select("uuid", "inserted").collect())


def test_only_text_is_a_uuid(spark, folder, tmp_path):
    uuids = ['"text"', '"NaN"', '"true"', '"5"', "true", "5", "[1]", '{"a":1}', "null", '""']
    body = '{"alerts":[' + ",".join(f'{{"uuid":{u},"type":"JAM"}}' for u in uuids) + "]}"  # made up
    feed = spark.read.parquet(f"{folder}/feed_responses.parquet")
    feed.limit(1).withColumns({"status": F.lit(200), "body": F.lit(body)}).write.parquet(f"{tmp_path}/feed_responses.parquet")
    for name in ("alert_log", "stored_alerts", "tsv_lines"):
        land(spark, folder, tmp_path, name, "false")
    assert {r.uuid for r in audits.alert_stage_audit(spark, str(tmp_path)).where("in_feed").collect()} == {"text", "NaN", "true", "5"}


def test_jams_at_one_place_and_impossible_positions(spark, tmp_path):
    rows = [(k, f"j{k}", "JAM", (-70.6, -33.4), 10 ** 7 + k % 2) for k in range(500)]
    rows += [(1000 + k, f"a{k}", "accident", (-70.6, -33.4), 10 ** 7 + 1) for k in range(300)]
    rows += [(2000, "far", "ACCIDENT", (1e300, 1e300), 5), (2001, "jam", "JAM", (-1e300, -1e300), -5), (2002, "high", "ACCIDENT", (0.5, 1e300), 2 ** 62)]
    df = spark.createDataFrame(rows, "seq long, uuid string, type string, location struct<x: double, y: double>, pubMillis long")
    df.write.parquet(f"{tmp_path}/alert_log.parquet")
    found = {r.uuid: (r.jams_before, r.jams_after) for r in audits.jams_around_accidents(spark, str(tmp_path)).collect()}
    assert found == {**{f"a{k}": (250, 250) for k in range(300)}, "far": (0, 0), "high": (0, 0)}
