"""The history of alerts: against SQL, in several loads, and with one alert in many stretches."""

from __future__ import annotations

from roadwatch.operators import history as versions
from roadwatch.plans import history as jobs
from roadwatch.sources import tables
from tests.conftest import assert_same_as_sql, rows_of


def test_matches_sql(spark, folder, duck):
    assert_same_as_sql(jobs.alert_change_history(spark, folder), duck, jobs.ALERT_CHANGE_HISTORY_SQL)


def test_loads_in_pieces_and_again(spark, folder, duck, monkeypatch):
    monkeypatch.setattr(versions, "STRETCH", 700)
    log = tables.alert_log(spark, folder)
    for upto in (0, 5000, 5000, 9000, 1 << 40, 1 << 40):
        found = jobs.extend_history(spark, log.where(f"seq <= {upto}"), "history-in-pieces")
    assert_same_as_sql(found, duck, jobs.ALERT_CHANGE_HISTORY_SQL)


def test_nulls_and_returning_content(spark):
    # Made-up sightings of one alert.
    rows = [(1, "a", None, 1.0), (2, "a", None, float("nan")), (3, "a", None, float("nan")), (4, "a", "", float("nan")), (5, "a", None, 1.0), (6, "", "x", 1.0)]
    log = spark.createDataFrame(rows, "seq long, uuid string, type string, x double").selectExpr(
        "seq", "uuid", "type", "'s' AS subtype", "'s' AS street", "'n' AS nearBy", "struct(x, x AS y) AS location", "5L AS pubMillis", "timestamp_seconds(seq) AS landed_at")
    found = jobs.extend_history(spark, log, "history-small", resume=False)
    assert rows_of(found.select("version", "sightings").collect()) == [("1", "1"), ("2", "2"), ("3", "1"), ("4", "1")]
