"""Merged events, forecast, round summaries and crawl plan, against brute force and stated bounds."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import events, forecast
from roadwatch.plans import alerts as jobs
from tests.conftest import assert_same_as_sql

LOG = "seq long, crawl_round long, landed_at timestamp, uuid string, type string, nearBy string, location struct<x: double, y: double>, pubMillis long"


def plain_events(rows, distance_m: float, minutes: float) -> list[tuple]:
    """Events from comparing all pairs of alerts."""
    kept, seen = [], set()
    for seq, _, _, uuid, kind, _, place, t in sorted(rows, key=lambda r: r[0]):
        if not uuid or uuid in seen:
            continue
        seen.add(uuid)
        if kind and t is not None and place and all(v is not None and math.isfinite(v) for v in place) and place != (0.0, 0.0):
            kept.append((seq, kind.upper(), *place, t))
    root = {a[0]: a[0] for a in kept}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, (s, kind, x, y, t) in enumerate(kept):
        for s2, kind2, x2, y2, t2 in kept[:i]:
            if kind == kind2 and abs(t - t2) <= minutes * 60_000:
                a, b = math.radians(y), math.radians(y2)
                h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(x - x2) / 2) ** 2
                if 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))) <= distance_m:
                    p, q = sorted((find(s), find(s2)))
                    root[q] = p
    groups: dict[int, list] = {}
    for a in kept:
        groups.setdefault(find(a[0]), []).append(a)
    return sorted((k, g[0][1], len(g), min(a[4] for a in g), max(a[4] for a in g)) for k, g in groups.items())


@pytest.mark.parametrize("centre", [(-70.6, -33.45), (179.9999, 10.0), (20.0, 89.9995), (0.0, 0.0001)])
def test_events_equal_a_comparison_of_all_pairs(spark, centre):
    """Crowded made-up alerts, a third at one place; also at the date line and near a pole."""
    rng = random.Random(3)
    rows = [(0, 1, None, "a", None, None, (1.0, 1.0), 5), (1, 1, None, "", "JAM", None, (1.0, 1.0), 5), (2, 1, None, "b", "JAM", None, None, 5),
            (3, 1, None, "c", "JAM", None, (float("nan"), 1.0), 5), (4, 1, None, "d", "jam", None, (0.0, 0.0), 5), (5, 1, None, "e", "JAM", None, (1.0, 1.0), None)]
    for seq in range(10, 700):
        x = centre[0] + rng.uniform(-0.006, 0.006) / max(math.cos(math.radians(centre[1])), 0.01)
        place = centre if seq % 3 == 0 else (x - 360 if x > 180 else x, min(centre[1] + rng.uniform(-0.006, 0.006), 90.0))
        rows.append((seq, 1, None, f"u{seq % 600}", rng.choice(["JAM", "jam", "HAZARD"]), None, place, rng.randrange(-10 ** 7, 2 * 10 ** 7)))
    found = events.merge_nearby(spark.createDataFrame(rows, LOG)).collect()
    assert sorted(map(tuple, found)) == plain_events(rows, 100, 10)


def test_events_hold_every_alert(spark, folder, duck):
    found = jobs.merge_nearby_reports(spark, folder).agg(F.sum("reports"), F.count("*"), F.count_distinct("event_seq")).first()
    want = duck.execute("""SELECT count(*) FROM (SELECT * FROM alert_log WHERE uuid <> '' QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1)
        WHERE type IS NOT NULL AND pubMillis IS NOT NULL AND isfinite(location.x) AND isfinite(location.y) AND NOT (location.x = 0 AND location.y = 0)""").fetchone()
    assert found[0] == want[0] and found[1] == found[2]


def test_forecast_covers_every_district_and_hour(spark, folder):
    rows = jobs.district_hour_forecast(spark, folder).toPandas()
    assert not rows.duplicated(["district", "hour_start"]).any() and (rows.groupby("district").size() == 168).all()
    last = spark.read.parquet(f"{folder}/alert_log.parquet").agg(F.date_trunc("day", F.max("landed_at")) + F.expr("INTERVAL 1 DAY")).first()[0]
    assert rows["hour_start"].min() == last and rows["expected"].between(0, 1e9).all()


def test_forecast_beats_repeating_the_last_week(spark, folder):
    log = spark.read.parquet(f"{folder}/alert_log.parquet")
    for days in (0, 4):
        until = log.where(F.col("landed_at") < F.expr(f"TIMESTAMP '2025-04-29' - INTERVAL {days} DAYS"))
        error = forecast.forecast_error(until).first()
        assert error.squared_error <= 0.65 * error.squared_error_of_repeating


def test_round_estimates_stay_within_their_bounds(spark, folder, duck):
    found = {r.crawl_round: r for r in jobs.distinct_alerts_over_rounds(spark, folder).collect()}
    rows = duck.execute("SELECT DISTINCT crawl_round, uuid FROM alert_log WHERE uuid <> ''").fetchall()
    assert set(found) == {r[0] for r in duck.execute("SELECT DISTINCT crawl_round FROM alert_log").fetchall()}
    for column, length in (("day_alerts", 9), ("week_alerts", 63), ("all_alerts", 10 ** 9)):
        off = []
        for k, r in found.items():
            true = len({uuid for at, uuid in rows if k - length < at <= k})
            off.append(abs(r[column] - true) / true if true else float(r[column] != 0))
        assert max(off) <= 0.15 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_crawl_plan_matches_sql(spark, folder, duck):
    assert_same_as_sql(jobs.crawl_cell_plan(spark, folder), duck, jobs.CRAWL_CELL_PLAN_SQL)


def test_empty_log(spark):
    none = spark.createDataFrame([], LOG + ", subtype string, street string")
    assert events.merge_nearby(none).collect() == [] and forecast.district_hour_forecast(none).collect() == []
    assert forecast.forecast_error(none).first().squared_error is None
