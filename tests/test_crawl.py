"""Loads of the crawler's saved file into the store."""

from __future__ import annotations

from roadwatch.plans import crawl as jobs
from tests.conftest import assert_same_as_sql


def test_matches_sql_and_a_second_load_inserts_nothing(spark, folder, duck):
    assert_same_as_sql(jobs.saved_crawl_load(spark, folder), duck, jobs.SAVED_CRAWL_LOAD_SQL)
    exported = jobs.current_export(spark).count()
    assert jobs.saved_crawl_load(spark, folder, resume=True).where("outcome = 'inserted'").count() == 0
    uuids = duck.execute("SELECT count(*) FROM (SELECT uuid FROM stored_alerts UNION SELECT uuid FROM alert_log WHERE uuid <> '')").fetchone()[0]
    assert jobs.current_export(spark).count() == exported == uuids


def test_a_missing_file_loads_nothing(spark, folder, tmp_path):
    from roadwatch.sources import tables
    stored = tables.stored_alerts(spark, folder)
    assert jobs.load_saved_crawl(spark, str(tmp_path / "none"), stored, str(tmp_path / "out")).count() == 0
    assert [r.problem for r in spark.read.json(str(tmp_path / "out/unreadable")).collect()] == ["missing"]
