"""Keyed records, request-log statistics and lifetime repeat flags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.keys import record_key, request_key, write_accepted
from roadwatch.operators import keyed, repeats
from roadwatch.plans import cache as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.record_keys, jobs.RECORD_KEYS_SQL),
    (jobs.live_records_as_of, jobs.LIVE_RECORDS_AS_OF_SQL),
    (jobs.record_remaining_ttl, jobs.RECORD_REMAINING_TTL_SQL),
    (jobs.record_lookup, jobs.RECORD_LOOKUP_SQL),
    (jobs.cached_result_counts, jobs.CACHED_RESULT_COUNTS_SQL),
    (jobs.search_cache_statistics, jobs.SEARCH_CACHE_STATISTICS_SQL),
    (jobs.failed_requests_per_key, jobs.FAILED_REQUESTS_PER_KEY_SQL),
    (jobs.top_requested_keys, jobs.TOP_REQUESTED_KEYS_SQL),
    (jobs.latency_by_source, jobs.LATENCY_BY_SOURCE_SQL),
    (jobs.repeat_flags_within_ttl, jobs.REPEAT_FLAGS_WITHIN_TTL_SQL),
    (jobs.ttl_hit_rate_per_key, jobs.TTL_HIT_RATE_PER_KEY_SQL),
    (jobs.cache_memory_use, jobs.CACHE_MEMORY_USE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    assert_same_as_sql(job(spark, folder), duck, sql)


def test_keys(spark):
    df = spark.createDataFrame(
        [("u1", None, "{\"a\": 1}"), ("0", "x", "{\"a\": 1}"), ("", "hex", "{}"), (None, "", "[1]"),
         (None, None, "{\"a\": 1}"), ("k", None, " { } "), ("k", None, ""), ("k", None, None)],
        "id string, _id string, payload string")
    got = [(r.clave, r.ok) for r in df.select(record_key("id", "_id").alias("clave"),
                                               write_accepted(record_key("id", "_id"), "payload").alias("ok")).collect()]
    assert got == [("u1", True), ("0", True), ("hex", False), (None, False), (None, False),
                   ("k", False), ("k", False), ("k", False)]
    req = spark.createDataFrame([(None, None), ("Hazards", " JAM "), ("x", None)], "indice string, tipo string")
    assert [r[0] for r in req.select(request_key()).collect()] == ["hazards:match_all", "Hazards: JAM ", "x:match_all"]


def _writes(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts_ms long, id string, _id string, payload string, ttl_s int")


def test_last_write_wins_and_restarts_lifetime(spark):
    w = _writes(spark, [(1, 0, "k", None, "{\"v\": 1}", 300), (2, 200_000, "k", None, "{\"v\": 2}", 300)])
    at = F.lit(450_000).cast("bigint")
    live = keyed.live_records(w, at).collect()
    assert [(r.clave, r.payload, r.expires_ms) for r in live] == [("k", "{\"v\": 2}", 500_000)]
    assert [(r.clave, r.ttl) for r in keyed.remaining_ttl(keyed.live_records(w, at), at).collect()] == [("k", 50)]
    assert keyed.live_records(w, F.lit(500_000).cast("bigint")).count() == 0


def test_expired_current_write_hides_older_live_one(spark):
    w = _writes(spark, [(1, 0, "k", None, "{\"v\": 1}", None), (2, 100_000, "k", None, "{\"v\": 2}", 60)])
    assert keyed.live_records(w, F.lit(200_000).cast("bigint")).count() == 0
    no_expiry = keyed.live_records(w, F.lit(50_000).cast("bigint"))
    assert [(r.payload, r.expires_ms) for r in no_expiry.collect()] == [("{\"v\": 1}", None)]
    assert [r.ttl for r in keyed.remaining_ttl(no_expiry, F.lit(50_000)).collect()] == [-1]


def test_lookup_reports_misses(spark):
    w = _writes(spark, [(1, 0, "a", None, "{\"v\": 1}", 300)])
    keys = spark.createDataFrame([("a",), ("b",)], "clave string")
    got = {r.clave: (r.found, r.payload) for r in keyed.lookup(keys, keyed.live_records(w, F.lit(1000))).collect()}
    assert got == {"a": (True, "{\"v\": 1}"), "b": (False, None)}


def test_repeat_flag_example(spark):
    times = [0, 200, 400, 699, 700]
    df = spark.createDataFrame([("k", t * 1000, i) for i, t in enumerate(times)], "clave string, ts_ms long, seq long")
    got = [r.repeat for r in repeats.flag_repeats(df).orderBy("seq").collect()]
    assert got == [False, True, False, True, False]


def _brute_force(rows, ttl_ms):
    by_key = {}
    for key, ts, seq in rows:
        by_key.setdefault(key, []).append((ts, seq))
    out = {}
    for key, items in by_key.items():
        open_ = None
        for ts, seq in sorted(items):
            if open_ is None or ts >= open_ + ttl_ms:
                open_, out[seq] = ts, False
            else:
                out[seq] = True
    return out


def test_repeat_flags_match_brute_force_on_odd_rows(spark):
    # Made-up request times: equal times, late rows, gaps just under and at one lifetime.
    rows = [("a", t, i) for i, t in enumerate([0, 0, 299_999, 300_000, 300_001, 150_000, 599_999, 900_000,
                                                900_000, 1_199_999, 1_500_000, 1_799_999, 1_800_000])]
    rows += [("b", 10_000 * i, 100 + i) for i in range(70)]
    rows += [("c", 5, 500)]
    df = spark.createDataFrame(rows, "clave string, ts_ms long, seq long")
    got = {r.seq: r.repeat for r in repeats.flag_repeats(df).collect()}
    assert got == _brute_force(rows, 300_000)


def test_quantiles_within_rank_error(spark, folder, duck):
    got = {(r.clave, r.fuente): r for r in jobs.approx_latency_quantiles_per_key(spark, folder).collect()}
    values = {}
    for clave, fuente, t in duck.execute("""
        SELECT coalesce(indice, 'hazards') || ':' || coalesce(tipo, 'match_all'), fuente, tiempo_ms
        FROM search_requests WHERE fuente IS NOT NULL AND tiempo_ms IS NOT NULL""").fetchall():
        values.setdefault((clave, fuente), []).append(t)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].timed == n
        for q, est in ((0.5, got[k].p50_ms), (0.95, got[k].p95_ms), (0.99, got[k].p99_ms)):
            lo, hi = sum(v < est for v in vs), sum(v <= est for v in vs)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_numeric_zero_id_counts_as_missing(spark):
    w = spark.createDataFrame([(1, 0, 0, "hex", "{\"a\": 1}", 300), (2, 0, 7, "hex", "{\"a\": 1}", 300),
                               (3, 0, None, None, "{\"a\": 1}", 300)],
                              "seq long, ts_ms long, id long, _id string, payload string, ttl_s int")
    got = {r.seq: r.clave for r in keyed.with_record_keys(w).collect()}
    assert got == {1: "hex", 2: "7", 3: None}
