"""Stays of alerts that have left the map: against SQL, over batches and restarts, and the forecast of who stays."""

from __future__ import annotations

from roadwatch.operators import clearance
from roadwatch.plans import alerts, streams
from roadwatch.streaming import clearances
from tests.conftest import assert_same_as_sql, data_dir, rows_of
from tests.test_streaming import _land_two_phases


def test_matches_sql(spark, folder, duck):
    assert_same_as_sql(streams.streaming_alert_clearances(spark, folder), duck, streams.STREAMING_ALERT_CLEARANCES_SQL)


def test_batches_and_a_restart_change_nothing(spark, folder, duck, tmp_path):
    live, land_rest = _land_two_phases(spark, folder, "alert_log", "seq", parts=4)
    clearances.run_alert_clearances(spark, live, str(tmp_path), max_files=1)
    land_rest()
    clearances.run_alert_clearances(spark, live, str(tmp_path), max_files=1)
    assert_same_as_sql(clearances.run_alert_clearances(spark, live, str(tmp_path), max_files=1), duck, streams.STREAMING_ALERT_CLEARANCES_SQL)


def test_rows_without_uuid_end_stays(spark, tmp_path):
    # Made-up sightings; the last row names no alert.
    rows = [(1, 0, "a"), (2, 0, "a"), (3, 2, "a"), (4, 5, "a"), (5, 6, "b"), (6, 8, None)]
    log = spark.createDataFrame(rows, "seq long, crawl_round long, uuid string").selectExpr(
        "seq", "crawl_round", "timestamp_seconds(seq) AS landed_at", "uuid", "'JAM' AS type", "'' AS subtype", "'' AS street", "'' AS nearBy",
        "named_struct('x', 1D, 'y', 1D) AS location", "5L AS pubMillis")
    log.write.parquet(str(tmp_path / "alert_log.parquet"))
    found = clearances.run_alert_clearances(spark, str(tmp_path), str(tmp_path / "state"))
    assert rows_of(found.collect()) == rows_of([("a", 0, 2, 2), ("a", 5, 5, 1)])


def test_forecast_beats_one_chance_for_all(spark):
    for scale in ("sf0.01", "sf0.1"):
        error = alerts.clearance_forecast_error(spark, data_dir(scale)).first()
        assert error.forecasts > 100 and error.error <= 0.8 * error.plain_error


def test_forecast_covers_alerts_of_the_last_round(spark, folder, duck):
    found = alerts.alert_clearance_forecast(spark, folder).collect()
    now = duck.execute("SELECT DISTINCT uuid FROM alert_log WHERE uuid <> '' AND crawl_round = (SELECT max(crawl_round) FROM alert_log)").fetchall()
    assert sorted(r.uuid for r in found) == sorted(u for u, in now)
    assert all(0 <= r.stays <= 1 for r in found)


def test_forecast_without_a_past(spark):
    # Made-up first round.
    seen = spark.createDataFrame([("a", 0, None, "x")], "uuid string, crawl_round long, type string, subtype string")
    assert [tuple(r) for r in clearance.forecast(seen, 0).collect()] == [("a", 0.5)]
    assert clearance.forecast(seen.limit(0), 0).count() == 0
