"""Alert-store loads, totals, appended batches, resampling and searches."""

from __future__ import annotations

import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import sampling, search, store
from roadwatch.plans import store as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.new_alerts_to_insert, jobs.NEW_ALERTS_TO_INSERT_SQL),
    (jobs.ingest_totals, jobs.INGEST_TOTALS_SQL),
    (jobs.append_alert_batches, jobs.APPEND_ALERT_BATCHES_SQL),
    (jobs.search_match_all, jobs.SEARCH_MATCH_ALL_SQL),
    (jobs.search_match_type_keyword, jobs.SEARCH_MATCH_TYPE_KEYWORD_SQL),
    (jobs.search_match_type_text, jobs.SEARCH_MATCH_TYPE_TEXT_SQL),
    (jobs.search_text_coverage, jobs.SEARCH_TEXT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    assert_same_as_sql(job(spark, folder), duck, sql)


def test_load_then_reload_inserts_nothing(spark, folder):
    log = spark.read.parquet(f"{folder}/alert_log.parquet")
    stored = spark.read.parquet(f"{folder}/stored_alerts.parquet")
    first = jobs.load_alert_store(spark, log, stored, tempfile.mkdtemp(prefix="load-") + "/run")
    assert first.count() == first.select("uuid").distinct().count()
    new_store = first.drop("inserted")
    assert store.new_alerts_to_insert(log, new_store).count() == 0
    second = store.load_store(log, new_store)
    assert second.where("inserted").count() == 0
    assert second.count() == first.count()
    kept = first.where(~F.col("inserted")).select("uuid").distinct().count()
    assert kept == stored.select("uuid").distinct().count()


def test_append_positions_continue_after_saved(spark, folder):
    out = jobs.append_alert_batches(spark, folder)
    saved = out.where(F.col("origin") == "saved").agg(F.max("position")).first()[0]
    new_min = out.where(F.col("origin") == "new").agg(F.min("position")).first()[0]
    assert new_min == saved + 1
    assert out.select("position").distinct().count() == out.count()


def _store_of(spark, n):
    rows = [(f"{i:024x}", f"u{i}", f"2025-04-01 00:00:{i % 60:02d}") for i in range(n)]
    return spark.createDataFrame(rows, "_id string, uuid string, t string").select(
        "_id", "uuid", F.to_timestamp("t").alias("stored_at"))


@pytest.mark.parametrize("n,m,expected", [(3, 10, 10), (12, 10, 12), (0, 10, 0)])
def test_oversample_sizes(spark, n, m, expected):
    out = sampling.resample(spark, _store_of(spark, n), "uniform", m, 1, seed=3)
    rows = out.collect()
    assert len(rows) == expected
    if n:
        assert {r.position for r in rows if r.draw < n} == set(range(n))
        assert all(0 <= r.position < n for r in rows)


def test_samples_repeat_with_the_same_seed(spark):
    st = _store_of(spark, 50)
    a = sampling.resample(spark, st, "normal", 500, 2, seed=11).orderBy("replicate", "draw").collect()
    b = sampling.resample(spark, st.repartition(7), "normal", 500, 2, seed=11).orderBy("replicate", "draw").collect()
    assert a == b
    c = sampling.resample(spark, st, "normal", 500, 2, seed=12).orderBy("replicate", "draw").collect()
    assert a != c


def test_gaussian_and_uniform_statistics(spark):
    n = 600
    st = _store_of(spark, n)
    g = [r.position for r in sampling.resample(spark, st, "normal", 10_000, 1, seed=5).collect()]
    assert len(g) == 10_000 and min(g) >= 0 and max(g) <= n - 1
    assert abs(statistics.mean(g) - n / 2) <= 0.02 * n
    assert abs(statistics.pstdev(g) - n / 6) <= 0.02 * n
    assert sum(p in (0, n - 1) for p in g) / len(g) < 0.01
    u = [r.position for r in sampling.resample(spark, st, "uniform", 10_600, 1, seed=5).collect() if r.draw >= n]
    assert abs(statistics.mean(u) - (n - 1) / 2) <= 0.03 * n
    for tenth in range(10):
        share = sum(tenth * n // 10 <= p < (tenth + 1) * n // 10 for p in u) / len(u)
        assert 0.07 <= share <= 0.13


def test_text_match_tokens(spark):
    df = spark.createDataFrame([("1", "HAZARD"), ("2", "ROAD_HAZARD"), ("3", "road hazard"), ("4", None),
                                ("5", "Hazard!")], "_id string, type string")
    got = [r._id for r in search.match_text(df, "type", "hazard", 10).collect()]
    assert got == ["1", "3", "5"]
    assert [r.rank for r in search.match_text(df, "type", "hazard", 2).collect()] == [1, 2]


def test_keyword_match_is_exact(spark):
    df = spark.createDataFrame([("1", "HAZARD"), ("2", "hazard"), ("3", None)], "_id string, type string")
    assert [r._id for r in search.match_keyword(df, "type", "HAZARD", 10).collect()] == ["1"]


def test_relevance_orders_by_score(spark):
    df = spark.createDataFrame([("1", "ROAD CLOSED"), ("2", "HAZARD ON ROAD"), ("3", "HAZARD"),
                                ("4", "JAM"), ("5", "HAZARD HAZARD ROAD")], "_id string, type string")
    out = search.ranked_by_relevance(df, "type", "road hazard", 10).collect()
    assert {r._id for r in out} == {"1", "2", "3", "5"}
    scores = [r.score for r in out]
    assert scores == sorted(scores, reverse=True)
    assert out[0]._id in ("2", "5")


def test_unknown_dataset_is_an_error(spark, folder):
    with pytest.raises(Exception):
        jobs.search_match_all(spark, folder, dataset="no_such_dataset").collect()


def test_uniqueness_is_enforced(spark):
    ok = spark.createDataFrame([("a",), ("b",), (None,)], "uuid string")
    store.enforce_unique(ok)
    bad = spark.createDataFrame([("a",), ("b",), ("a",)], "uuid string")
    with pytest.raises(store.DuplicateKeyError):
        store.enforce_unique(bad)
