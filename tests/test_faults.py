"""Rows that once went wrong: odd TSV fields, JSON that only looks valid, replaced files, failed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.functions import feed as ff
from roadwatch.functions import tsv
from roadwatch.operators import feed, keyed, reports
from roadwatch.plans import store as store_jobs
from roadwatch.plans import streams


def fields(spark, line: str) -> list:
    return spark.createDataFrame([(line,)], "line string").select(tsv.clean_fields("line")).first()[0]


def test_tsv_fields_keep_their_places(spark):
    assert fields(spark, "\tHAZARD\t\tstreet") == [None, "HAZARD", None, "street"]
    assert fields(spark, '"a ""b""\tc"\t"open\tx\r') == ['a "b"\tc', '"open', "x"]
    long = "x\t" * 60_000
    assert fields(spark, f'u\t"{long}"\tend') == ["u", long, "end"]


# Made-up bodies, several deliberately broken.
@pytest.mark.parametrize("body, valid", [
    ('{"a":1,"a":2}', True), (' {"a":1} ', True), ("[1,2]", True), ('"text"', True), ("123", True), ("{}", True),
    ('{"a":1}{"b":2}', False), ('{"a":1} }', False), ("123 abc", False), ('1,"z":2', False), ("1],[2", False), ("{'a':1}", False),
    ('{"a":1', False), ("", False), (None, False)])
def test_json_bodies(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(ff.is_valid_json("body")).first()[0] is valid


def test_text_that_holds_json_is_no_object(spark):
    good = '{"uuid":"u","uuid":"v","type":"JAM","location":{"x":1,"y":2},"pubMillis":5}'
    text = '"{\\"uuid\\":\\"t\\",\\"type\\":\\"JAM\\",\\"location\\":{\\"x\\":1,\\"y\\":2},\\"pubMillis\\":5}"'
    placed = '{"uuid":"w","type":"JAM","location":"{\\"x\\":1,\\"y\\":2}","pubMillis":5}'
    rows = [(1, 200, f'{{"alerts":[{good},{text},{placed}]}}')]
    df = spark.createDataFrame(rows, "response_id long, status int, body string")
    assert [r.position for r in feed.conformed_alerts(df).collect()] == [0]
    assert [(r.position, r.reason) for r in feed.rejected_alerts(df).orderBy("position").collect()] == [
        (1, "missing uuid"), (2, "missing location")]


def test_only_arrays_are_counted_as_results(spark):
    rows = [(1, 10, None, "k", '{"resultados":"[1,2]"}', 60), (2, 11, None, "m", '{"resultados":[{"a":1},2]}', 60)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long, id string, _id string, payload string, ttl_s int")
    assert [(r.clave, r.results) for r in keyed.cached_result_counts(df).collect()] == [("m", 2)]


def test_consistency_has_six_rows_without_incidents(spark):
    none = spark.createDataFrame([], "uuid string, subtype string, street string, nearBy string, x_norm double, y_norm double, timestamp long")
    rows = reports.consistency_checks(reports.all_reports(none, with_total=True)).collect()
    assert len(rows) == 6 and all(r.passed for r in rows)


def test_searches_read_the_given_folder(spark, folder):
    want = store_jobs.search_match_all(spark, folder).collect()
    spark.range(3).createOrReplaceTempView("stored_alerts")
    try:
        assert store_jobs.search_match_all(spark, folder).collect() == want
    finally:
        spark.catalog.dropTempView("stored_alerts")


def test_replaced_file_starts_a_stream_afresh(spark, folder, tmp_path):
    log = spark.read.parquet(f"{folder}/search_requests.parquet")
    log.where("seq % 2 = 0").write.parquet(str(tmp_path / "search_requests.parquet"))
    first = streams.streaming_cache_statistics(spark, str(tmp_path)).agg(F.sum("hits")).first()[0]
    log.write.mode("overwrite").parquet(str(tmp_path / "search_requests.parquet"))
    again = streams.streaming_cache_statistics(spark, str(tmp_path)).agg(F.sum("hits")).first()[0]
    assert again > first and again == streams.streaming_cache_statistics(spark, folder).agg(F.sum("hits")).first()[0]


def test_second_load_goes_on_from_the_first(spark, folder):
    first = store_jobs.alert_store_load(spark, folder)
    run = workspace.current_run(spark, "alert_store_load")
    again = store_jobs.alert_store_load(spark, folder, resume=True)
    assert first.where("inserted").count() > 0 and again.where("inserted").isEmpty() and again.count() == first.count()
    assert workspace.current_run(spark, "alert_store_load") != run


def test_unpublished_runs_are_not_current(spark):
    done = workspace.new_run_dir(spark, "made_up_job")
    workspace.publish(spark, done)
    workspace.new_run_dir(spark, "made_up_job")
    assert workspace.current_run(spark, "made_up_job") == done
    assert workspace.current_run(spark, "job_that_never_ran") is None
