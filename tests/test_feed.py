"""Feed responses: conforming alerts, reasons for rejects, and per-round health."""

from __future__ import annotations

import json

import pytest

from roadwatch.operators import feed
from roadwatch.plans import feed as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.rejected_feed_alerts, jobs.REJECTED_FEED_ALERTS_SQL),
    (jobs.feed_response_health, jobs.FEED_RESPONSE_HEALTH_SQL),
    (jobs.conformed_feed_alerts, jobs.CONFORMED_FEED_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    df = job(spark, folder)
    if "alert" in df.columns:
        df = df.drop("alert")
    assert_same_as_sql(df, duck, sql)


def _responses(spark, bodies):
    rows = [(i, 1, 0, 0, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, crawl_round long, cell_row int, cell_col int, "
                                       "status int, body string")


# A made-up feed alert; the tests vary its keys.
BASE = {"uuid": "u", "type": "JAM", "location": {"x": -70.6, "y": -33.4}, "pubMillis": 1700000000000,
        "country": "CI", "reportDescription": "made-up text"}


def _with(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return d


def test_no_rows_from_errors_or_empty_bodies(spark):
    # Made-up responses: an error, empty bodies, no body, HTML and a body cut short.
    df = _responses(spark, [(500, json.dumps({"alerts": [BASE]})), (200, "{}"), (200, '{"alerts": []}'),
                            (200, None), (200, "<html>"), (200, '{"alerts": [{"uuid": "x"')])
    assert feed.conformed_alerts(df).count() == 0
    assert {r.response_id for r in feed.unreadable_responses(df).collect()} == {3, 4, 5}


def test_conforming_rules(spark):
    elems = [_with(type=...), _with(type=None), _with(location=None), _with(street=...),
             _with(subtype=None), _with(location={"x": None, "y": -33.4}), _with(location={"y": 1.0}),
             _with(pubMillis=1.5e12), _with(uuid=""), _with(nearBy="Ñuñoa"), None, 7]
    df = _responses(spark, [(200, json.dumps({"alerts": elems}, ensure_ascii=False))])
    kept = {r.position: r for r in feed.conformed_alerts(df).collect()}
    assert set(kept) == {1, 3, 4, 5, 7, 8, 9}
    assert kept[1].type is None
    assert kept[3].street == "" and kept[4].subtype is None and kept[1].street == ""
    assert kept[5].location.x is None and kept[5].location.y == -33.4
    assert kept[7].pubMillis is None and kept[9].nearBy == "Ñuñoa"
    reasons = {r.position: r.reason for r in feed.rejected_alerts(df).collect()}
    assert reasons == {0: "missing type", 2: "missing location", 6: "missing x", 8: "empty uuid",
                       10: "missing uuid", 11: "missing uuid"}


def test_health_counts(spark):
    df = _responses(spark, [(200, json.dumps({"alerts": [BASE, BASE]})), (403, "Forbidden"), (200, "{}"),
                            (200, "not json"), (200, '{"alerts": []}'), (200, "[1, 2]"), (200, '{"a": 1} trailing'),
                            (200, None)])
    r = feed.response_health(df).first()
    # A valid JSON array is neither unreadable nor an empty object; trailing text is invalid JSON.
    assert (r.responses, r.errors, r.unreadable, r.empty, r.alerts, r.cells) == (8, 1, 3, 2, 2, 1)
