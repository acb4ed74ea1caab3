"""Incident reduction and count reports: against SQL, on hand-made rows, and by their properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import incidents as inc
from roadwatch.operators import reports
from roadwatch.plans import incidents as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    (jobs.incidents_from_alert_log, jobs.INCIDENTS_FROM_ALERT_LOG_SQL),
    (jobs.incidents_by_district, jobs.INCIDENTS_BY_DISTRICT_SQL),
    (jobs.incidents_by_subtype, jobs.INCIDENTS_BY_SUBTYPE_SQL),
    (jobs.incidents_by_district_subtype, jobs.INCIDENTS_BY_DISTRICT_SUBTYPE_SQL),
    (jobs.incidents_by_street, jobs.INCIDENTS_BY_STREET_SQL),
    (jobs.incident_report_table, jobs.INCIDENT_REPORTS_SQL),
    (jobs.report_consistency_check, jobs.REPORT_CONSISTENCY_SQL),
    (jobs.top_streets_by_incidents, jobs.TOP_STREETS_SQL),
    (jobs.incidents_per_day_by_district, jobs.INCIDENTS_PER_DAY_SQL),
    (jobs.incident_counts_per_cell, jobs.INCIDENT_COUNTS_PER_CELL_SQL),
    (jobs.valid_flat_alerts, jobs.VALID_FLAT_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, duck, job, sql):
    assert_same_as_sql(job(spark, folder), duck, sql)


# seq, uuid, type, subtype, street, nearBy, x, y, pubMillis: duplicates, empty and null
# text, a missing coordinate, a missing time and a negative time.
EDGE_ROWS = [
    (1, "a", "HAZARD", "POTHOLE", "Av. Grecia", "Ñuñoa", -70.6, -33.45, 1700000000100),
    (2, "a", "HAZARD", "POTHOLE", "Av. Grecia", "Ñuñoa", -70.6, -33.45, 1700000000100),
    (3, "b", "JAM", "HEAVY", "Av. Grecia", "Ñuñoa", -70.6, -33.45, 1700000000999),
    (4, "c", "JAM", "HEAVY", "Av. Grecia", "Ñuñoa", -70.6, -33.45, 1700000001000),
    (5, "a", "HAZARD", "POTHOLE", "Pajaritos", "Maipú", -70.75, -33.5, 1700000060000),
    (6, "d", "ACCIDENT", "", "", "", -70.7, -33.4, 1700000002000),
    (7, "e", "ACCIDENT", None, None, None, -70.71, -33.4, 1700000002000),
    (8, "", "JAM", "HEAVY", "Pajaritos", "Maipú", -70.76, -33.5, 1700000003000),
    (9, None, "JAM", "HEAVY", "Pajaritos", "Maipú", -70.77, -33.5, 1700000003000),
    (10, "f", "JAM", "HEAVY", "Pajaritos", "Maipú", None, -33.5, 1700000004000),
    (11, "f", "JAM", "HEAVY", "Pajaritos", "Maipú", -70.78, -33.5, 1700000004000),
    (12, "g", "JAM", "HEAVY", "Pajaritos", "Maipú", -70.79, -33.5, None),
    (13, "h", "HAZARD", "POTHOLE", "Av. Grecia", "ñuñoa", 0.0, 0.0, -1500),
]


@pytest.fixture
def edge_log(spark):
    df = spark.createDataFrame(
        EDGE_ROWS, "seq long, uuid string, type string, subtype string, street string, nearBy string, "
                   "x double, y double, pubMillis long")
    return df.select("seq", F.lit(0).cast("bigint").alias("crawl_round"),
                     F.current_timestamp().alias("landed_at"), "uuid", "type", "subtype", "street",
                     "nearBy", F.struct("x", "y").alias("location"), "pubMillis")


def test_edge_rows_survivors(edge_log):
    got = sorted(r.seq for r in inc.incidents_from_alert_log(edge_log).collect())
    # Row 5 loses its uuid to row 1; invalid row 10 claims "f", so valid row 11 is lost;
    # row 3 shares place and second with row 1; row 4 is in the next second.
    assert got == [1, 4, 6, 7, 13]


def test_edge_rows_reports(edge_log):
    found = inc.incidents_from_alert_log(edge_log)
    by_district = {r.comuna: r.total_incidentes for r in reports.incidents_by_district(found).collect()}
    assert by_district == {"Ñuñoa": 2, None: 2, "ñuñoa": 1}
    by_subtype = {r.tipo_incidente: r.total_incidentes for r in reports.incidents_by_subtype(found).collect()}
    assert by_subtype == {"POTHOLE": 2, "HEAVY": 1, None: 2}


def test_negative_time_truncates_toward_zero(edge_log):
    row = [r for r in inc.incidents_from_alert_log(edge_log).collect() if r.seq == 13][0]
    assert row.timestamp == -1


def test_place_dedup_without_uuid_step(edge_log):
    valid = inc.valid_flat_alerts(edge_log)
    got = sorted(r.seq for r in inc.place_second_incidents(valid).collect())
    assert got == [1, 4, 5, 6, 7, 11, 13]


def test_rerun_on_own_output_changes_nothing(spark, folder):
    first = jobs.incidents_from_alert_log(spark, folder)
    again_input = first.select("seq", F.lit(0).cast("bigint").alias("crawl_round"),
                               F.current_timestamp().alias("landed_at"), "uuid",
                               F.lit(None).cast("string").alias("type"), "subtype", "street", "nearBy",
                               F.struct(F.col("x_norm").alias("x"), F.col("y_norm").alias("y")).alias("location"),
                               (F.col("timestamp") * 1000).alias("pubMillis"))
    again = inc.incidents_from_alert_log(again_input)
    assert sorted(r.seq for r in again.collect()) == sorted(r.seq for r in first.collect())


def test_reports_sum_and_roll_up(spark, folder):
    checks = jobs.report_consistency_check(spark, folder).collect()
    assert {r.check for r in checks} == {"comuna_sum", "tipo_sum", "comuna_y_tipo_sum", "calle_sum",
                                         "rollup_comuna", "rollup_tipo"}
    assert all(r.passed for r in checks)


def test_repartitioned_input_gives_same_reports(spark, folder):
    log = spark.read.parquet(f"{folder}/alert_log.parquet")
    a = reports.all_reports(inc.incidents_from_alert_log(log)).collect()
    b = reports.all_reports(inc.incidents_from_alert_log(log.repartition(13))).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(a, key=key) == sorted(b, key=key)


def test_exact_distinct_first_changes_nothing(spark, folder):
    # On the path without uuid deduplication, removing exact duplicates before the
    # place-and-second step keeps the same incidents.
    log = spark.read.parquet(f"{folder}/alert_log.parquet")
    valid = inc.valid_flat_alerts(log)
    direct = inc.place_second_incidents(valid)
    distinct = (valid.groupBy("uuid", "type", "subtype", "street", "nearBy", "x", "y", "pubMillis")
                .agg(F.min("seq").alias("seq")))
    via_distinct = inc.place_second_incidents(distinct)
    assert sorted(r.seq for r in direct.collect()) == sorted(r.seq for r in via_distinct.collect())


def test_street_district_crosswalk_matches_sql(spark, folder, duck):
    assert_same_as_sql(jobs.street_district_crosswalk(spark, folder), duck, jobs.STREET_DISTRICT_CROSSWALK_SQL)


def test_hotspots_against_brute_force(spark):
    # Made-up incidents: one cell busy in round 5 only, another steady in every round.
    rows = []
    seq = 0
    for rnd in range(20):
        for _ in range(1 if rnd != 5 else 12):
            rows.append((seq, rnd, -70.84, -33.64)); seq += 1
        for _ in range(2):
            rows.append((seq, rnd, -70.60, -33.40)); seq += 1
    df = spark.createDataFrame(rows, "seq long, crawl_round long, x_norm double, y_norm double")
    got = [(r.crawl_round, r.row_idx, r.col_idx, r.total_incidentes) for r in reports.incident_hotspots(df, F.lit(20)).collect()]
    assert got == [(5, 2, 1, 12)]


def test_street_name_variants(spark):
    # Made-up street names: one street in three spellings (case, padding, decomposed accent).
    names = ["Av. Ñuble", "AV. ÑUBLE", " Av.  Ñuble ", "Av. Ñuble", "Calle Sola", None]
    df = spark.createDataFrame([(n,) for n in names], "street string")
    got = {(r.calle, r.total_incidentes, r.spellings) for r in reports.street_name_variants(df).collect()}
    assert got == {("Av. Ñuble", 1, 4), ("AV. ÑUBLE", 1, 4), (" Av.  Ñuble ", 1, 4), ("Av. Ñuble", 1, 4)}


def test_duplicate_keys_on_edge_rows(edge_log):
    from roadwatch.operators.dedup import duplicate_key_report
    got = {r.uuid: (list(r.seqs), r["count"]) for r in duplicate_key_report(edge_log).collect()}
    assert got == {"a": ([1, 2, 5], 3), "f": ([10, 11], 2)}
