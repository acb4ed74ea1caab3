"""Duplicate reports, versions, sightings, location quality and the crawl grid."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.grid import cell_of, grid_cells, grid_shape
from roadwatch.operators import dedup, quality
from roadwatch.plans import alerts as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.duplicate_uuid_report, jobs.DUPLICATE_UUID_REPORT_SQL),
    (jobs.first_alert_per_uuid, jobs.FIRST_ALERT_PER_UUID_SQL),
    (jobs.store_duplicate_cleanup, jobs.STORE_DUPLICATE_CLEANUP_SQL),
    (jobs.exact_distinct_alerts, jobs.EXACT_DISTINCT_ALERTS_SQL),
    (jobs.conflicting_uuid_versions, jobs.CONFLICTING_UUID_VERSIONS_SQL),
    (jobs.alert_sightings_per_uuid, jobs.ALERT_SIGHTINGS_PER_UUID_SQL),
    (jobs.alerts_outside_box, jobs.ALERTS_OUTSIDE_BOX_SQL),
    (jobs.alerts_by_grid_cell, jobs.ALERTS_BY_GRID_CELL_SQL),
    (jobs.empty_grid_cells, jobs.EMPTY_GRID_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    assert_same_as_sql(job(spark, folder), duck, sql)


def test_duplicate_report_keeps_null_and_empty_apart(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, ""), (4, ""), (5, None), (6, None), (7, "A"), (8, "a")],
                               "seq long, uuid string")
    got = {r.uuid: (list(r.seqs), r["count"]) for r in dedup.duplicate_key_report(df).collect()}
    assert got == {"a": ([1, 2, 8], 3), "": ([3, 4], 2), None: ([5, 6], 2)}


def test_first_per_uuid_is_idempotent(spark, folder):
    once = jobs.first_alert_per_uuid(spark, folder)
    twice = dedup.first_alert_per_uuid(once)
    assert once.count() == twice.count() == once.select("uuid").distinct().count()


def test_store_cleanup_leaves_unique_uuids(spark, folder):
    out = jobs.store_duplicate_cleanup(spark, folder)
    assert out.count() == out.select("uuid").distinct().count()
    assert dedup.store_duplicate_cleanup(out).count() == out.count()


def test_grid_shape_and_edges(spark):
    assert grid_shape() == (70, 59)
    cells = grid_cells(spark)
    assert cells.count() == 70 * 59
    last = cells.where((F.col("row_idx") == 69) & (F.col("col_idx") == 58)).first()
    assert last.cell_top == -33.3 and last.cell_right == -70.5
    assert Decimal(str(last.cell_right)) - Decimal(str(last.cell_left)) == Decimal("0.002")


def test_cell_boundaries(spark):
    pts = spark.createDataFrame(
        [(1, -70.85, -33.65), (2, -70.5, -33.3), (3, -70.844, -33.645), (4, -70.5000001, -33.3000001),
         (5, -70.850001, -33.5), (6, None, -33.5), (7, -70.8440000001, -33.6450000001),
         (8, float("nan"), -33.5), (9, float("inf"), -33.5), (10, 1e30, -33.5)],
        "id int, x double, y double")
    row, col = cell_of("x", "y")
    got = {r.id: (r.r, r.c) for r in pts.select("id", row.alias("r"), col.alias("c")).collect()}
    assert got[1] == (0, 0)          # bottom-left corner belongs to the first cell
    assert got[2] == (None, None)    # top-right corner lies outside
    assert got[3] == (1, 1)          # exact inner edges open the next cell
    assert got[4] == (69, 58)
    assert got[5] == (None, None)
    assert got[6] == (None, None)
    assert got[7] == (0, 0)
    assert got[8] == got[9] == got[10] == (None, None)


def test_location_status(spark):
    df = spark.createDataFrame(
        [("u1", "d", (-70.6, -33.4)), ("u2", "d", None), ("u3", "d", (0.0, 0.0)), ("u4", "d", (-70.5, -33.4)),
         (None, None, None)],
        "uuid string, nearBy string, location struct<x: double, y: double>")
    df = df.select("uuid", F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("subtype"),
                   F.lit(None).cast("string").alias("street"), "nearBy", "location",
                   F.lit(None).cast("bigint").alias("pubMillis"))
    got = {(r.status, r.alerts) for r in quality.alerts_outside_box(df).collect()}
    assert got == {("inside", 1), ("missing", 1), ("zero", 1), ("outside", 1)}


def test_approx_distinct_within_error(spark, folder, duck):
    approx = {r.nearBy: (r.rows, r.approx_uuids) for r in jobs.approx_distinct_alerts_per_district(spark, folder).collect()}
    exact = dict((k, (n, d)) for k, n, d in duck.execute(
        "SELECT nearBy, count(*), count(DISTINCT uuid) FROM alert_log WHERE uuid <> '' GROUP BY nearBy").fetchall())
    assert set(approx) == set(exact)
    errors = [abs(approx[k][1] - exact[k][1]) / exact[k][1] for k in exact]
    assert all(approx[k][0] == exact[k][0] for k in exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, q, estimate, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(v < estimate for v in values)
    hi = sum(v <= estimate for v in values)
    return lo - tol * n <= q * n <= hi + tol * n


def test_lag_quantiles_within_rank_error(spark, folder, duck):
    got = {r.nearBy: r for r in jobs.alert_publication_lag_quantiles(spark, folder).collect()}
    lags = {}
    for near_by, lag in duck.execute("""
        SELECT nearBy, (epoch_ms(landed_at) - pubMillis) / 1000.0 FROM alert_log
        WHERE uuid <> '' QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1 AND pubMillis IS NOT NULL
    """).fetchall():
        lags.setdefault(near_by, []).append(lag)
    assert set(got) == set(lags)
    for k, values in lags.items():
        r = got[k]
        assert r.alerts == len(values) and abs(r.max_lag_s - max(values)) < 1e-9
        for q, est in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert _rank_ok(values, q, est)


def test_imputation_predicts_labels_and_beats_the_bar(spark, folder):
    acc = jobs.district_imputation_accuracy(spark, folder).first()
    assert acc.held_out_rows > 0 and acc.accuracy >= 0.70
    pred = jobs.district_imputation(spark, folder)
    labels = {r[0] for r in spark.read.parquet(f"{folder}/alert_log.parquet")
              .select(F.lower(F.trim("nearBy"))).distinct().collect()}
    assert pred.where(F.col("predicted").isNull()).count() == 0
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= labels | {None}


def test_alerts_in_box_is_half_open(spark):
    from roadwatch.operators.grid_ops import alerts_in_box
    df = spark.createDataFrame([(1, (-70.6, -33.4)), (2, (-70.5, -33.4)), (3, (-70.6, -33.3)), (4, (-70.85, -33.65))],
                               "seq int, location struct<x: double, y: double>")
    got = sorted(r.seq for r in alerts_in_box(df, -33.3, -33.65, -70.85, -70.5).collect())
    assert got == [1, 4]
