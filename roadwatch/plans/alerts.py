"""Jobs over the landed alert log: duplicates, versions, sightings, positions and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.operators import clearance, dedup, events, forecast, grid_ops, imputation, quality, rounds, store
from roadwatch.sources import tables


def duplicate_uuid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every uuid value landed more than once, with its ascending seqs and its count."""
    return dedup.duplicate_key_report(tables.alert_log(spark, folder), "uuid", "seq")


def first_alert_per_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest landed row of every uuid, all columns unchanged."""
    return dedup.first_alert_per_uuid(tables.alert_log(spark, folder))


def store_duplicate_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """The alert store with one row per uuid: earliest stored_at, then lowest _id.

    The cleaned store is written as a new store version, checked to hold
    every uuid once, and returned as written.
    """
    out = workspace.new_run_dir(spark, "store_duplicate_cleanup")
    dedup.store_duplicate_cleanup(tables.stored_alerts(spark, folder)).write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    store.enforce_unique(written, "uuid")
    workspace.publish(spark, out)
    return written


def exact_distinct_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct combination of the eight flat alert fields, with its first seq and copies."""
    return dedup.exact_distinct_alerts(tables.alert_log(spark, folder))


def conflicting_uuid_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Uuids whose landed rows disagree in content, with their number of versions."""
    return dedup.conflicting_uuid_versions(tables.alert_log(spark, folder))


def alert_sightings_per_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """Per uuid: how often and over which crawl rounds the feed kept showing it."""
    return dedup.alert_sightings_per_uuid(tables.alert_log(spark, folder))


def approx_distinct_alerts_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: exact rows and an estimate of distinct uuids."""
    return quality.approx_distinct_uuids_per_district(tables.alert_log(spark, folder))


def alerts_outside_box(spark: SparkSession, folder: str) -> DataFrame:
    """Landed alerts per district and location status: missing, zero, outside or inside the box."""
    return quality.alerts_outside_box(tables.alert_log(spark, folder))


def alert_publication_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: lag from publication to first landing, with approximate median, 90th and 99th percentiles."""
    return quality.publication_lag_quantiles(tables.alert_log(spark, folder))


def alerts_by_grid_cell(spark: SparkSession, folder: str) -> DataFrame:
    """seq and crawl-grid cell of every landed alert whose position lies in the box."""
    return grid_ops.alerts_by_grid_cell(tables.alert_log(spark, folder))


def empty_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl-grid cells in which no landed alert lies."""
    return grid_ops.empty_grid_cells(spark, tables.alert_log(spark, folder))


def merge_nearby_reports(spark: SparkSession, folder: str, distance_m: float = 100.0, minutes: float = 10.0) -> DataFrame:
    """Events: alerts of one type that are near each other in place and time, merged."""
    return events.merge_nearby(tables.alert_log(spark, folder), distance_m, minutes)


def district_hour_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected incidents per district and hour of the coming week.

    The error on the last full week, as if it were still to come, is published with the forecast.
    """
    log = tables.alert_log(spark, folder)
    out = workspace.new_run_dir(spark, "district_hour_forecast")
    forecast.district_hour_forecast(log).write.parquet(f"{out}/forecast")
    forecast.forecast_error(log).write.json(f"{out}/error")
    workspace.publish(spark, out)
    return spark.read.parquet(f"{out}/forecast")


def district_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the forecast on the last full week, next to that of repeating the week before."""
    return forecast.forecast_error(tables.alert_log(spark, folder))


def alert_clearance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each alert now on the map to be there a day later.

    The error on the last seven days, each forecast from what was known before it, is published with the forecast.
    """
    log = tables.alert_log(spark, folder)
    out = workspace.new_run_dir(spark, "alert_clearance_forecast")
    seen = workspace.saved(clearance.sightings(log), "alert-sightings")
    now = log.agg(F.max("crawl_round")).first()[0] or 0
    clearance.forecast(seen, now).write.parquet(f"{out}/forecast")
    clearance.forecast_error(seen, now).write.json(f"{out}/error")
    workspace.publish(spark, out)
    return spark.read.parquet(f"{out}/forecast")


def clearance_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the clearance forecast over the last seven days, next to that of one chance for all alerts."""
    log = tables.alert_log(spark, folder)
    seen = workspace.saved(clearance.sightings(log), "alert-sightings")
    return clearance.forecast_error(seen, log.agg(F.max("crawl_round")).first()[0] or 0)


def distinct_alerts_over_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct alerts of the last day, the last week and since the start, as of each crawl round.

    The summaries of the rounds are published, so that other ranges need not read the log.
    """
    out = workspace.new_run_dir(spark, "distinct_alerts_over_rounds")
    rounds.round_summaries(tables.alert_log(spark, folder)).write.parquet(out)
    workspace.publish(spark, out)
    return rounds.distinct_over_rounds(spark.read.parquet(out))


def crawl_cell_plan(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Crawl cells that follow alert density, each with at most ``most`` alerts a round where that is possible."""
    return grid_ops.crawl_cell_plan(tables.alert_log(spark, folder), most)


DUPLICATE_UUID_REPORT_SQL = """
SELECT uuid, list_sort(list(seq)) AS seqs, count(*) AS count
FROM alert_log GROUP BY uuid HAVING count(*) > 1
"""

FIRST_ALERT_PER_UUID_SQL = """
SELECT seq, crawl_round, landed_at, uuid, type, subtype, street, nearBy, location, pubMillis
FROM alert_log
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1
"""

STORE_DUPLICATE_CLEANUP_SQL = """
SELECT _id, uuid, type, subtype, street, nearBy, location, pubMillis, stored_at
FROM stored_alerts
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY stored_at, _id) = 1
"""

EXACT_DISTINCT_ALERTS_SQL = """
SELECT uuid, type, subtype, street, nearBy, location.x AS x, location.y AS y, pubMillis,
       min(seq) AS first_seq, count(*) AS copies
FROM alert_log
GROUP BY uuid, type, subtype, street, nearBy, location.x, location.y, pubMillis
"""

CONFLICTING_UUID_VERSIONS_SQL = """
WITH v AS (
  SELECT uuid, type, subtype, street, nearBy, location.x AS x, location.y AS y, pubMillis,
         count(*) AS n, min(seq) AS lo, max(seq) AS hi
  FROM alert_log WHERE uuid IS NOT NULL AND uuid <> ''
  GROUP BY uuid, type, subtype, street, nearBy, location.x, location.y, pubMillis
)
SELECT uuid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, min(lo) AS first_seq, max(hi) AS last_seq
FROM v GROUP BY uuid HAVING count(*) >= 2
"""

ALERT_SIGHTINGS_PER_UUID_SQL = """
SELECT uuid, count(*) AS sightings, count(DISTINCT crawl_round) AS rounds,
       min(crawl_round) AS first_round, max(crawl_round) AS last_round, min(seq) AS first_seq,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM alert_log WHERE uuid IS NOT NULL AND uuid <> ''
GROUP BY uuid
"""

ALERTS_OUTSIDE_BOX_SQL = """
SELECT nearBy,
       CASE WHEN location IS NULL OR location.x IS NULL OR location.y IS NULL THEN 'missing'
            WHEN location.x = 0 AND location.y = 0 THEN 'zero'
            WHEN location.x < -70.85 OR location.x >= -70.5 OR location.y < -33.65 OR location.y >= -33.3
              THEN 'outside'
            ELSE 'inside' END AS status,
       count(*) AS alerts
FROM alert_log
WHERE NOT (uuid IS NULL AND type IS NULL AND subtype IS NULL AND street IS NULL AND nearBy IS NULL
           AND location IS NULL AND pubMillis IS NULL)
GROUP BY 1, 2
"""

_GRID_CTE = """
WITH pts AS (
  SELECT seq, TRY_CAST(CAST(location.x AS VARCHAR) AS DECIMAL(30,18)) AS xd,
         TRY_CAST(CAST(location.y AS VARCHAR) AS DECIMAL(30,18)) AS yd
  FROM alert_log WHERE location.x IS NOT NULL AND location.y IS NOT NULL
), grid_rows AS (
  SELECT range AS row_idx, -33.65 + 0.005 * range AS lo, least(-33.65 + 0.005 * (range + 1), -33.3) AS hi
  FROM range(70)
), grid_cols AS (
  SELECT range AS col_idx, -70.85 + 0.006 * range AS lo, least(-70.85 + 0.006 * (range + 1), -70.5) AS hi
  FROM range(59)
), tagged AS (
  SELECT pts.seq, r.row_idx, c.col_idx
  FROM pts
  JOIN grid_rows r ON pts.yd >= r.lo AND pts.yd < r.hi
  JOIN grid_cols c ON pts.xd >= c.lo AND pts.xd < c.hi
)
"""

ALERTS_BY_GRID_CELL_SQL = _GRID_CTE + "SELECT seq, row_idx, col_idx FROM tagged"

EMPTY_GRID_CELLS_SQL = _GRID_CTE + """
SELECT r.row_idx, c.col_idx FROM grid_rows r, grid_cols c
WHERE NOT EXISTS (SELECT 1 FROM tagged t WHERE t.row_idx = r.row_idx AND t.col_idx = c.col_idx)
"""


def district_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted district of every positioned alert that names none; held-out accuracy is saved too."""
    log = tables.alert_log(spark, folder)
    examples = imputation.labelled_examples(log)
    model = imputation.train(examples)
    out = workspace.new_run_dir(spark, "district_imputation")
    imputation.holdout_accuracy(log).write.mode("errorifexists").json(f"{out}/accuracy")
    pred = imputation.predict(imputation.missing_district_points(log), model,
                              imputation.overall_majority(examples))
    pred.write.mode("errorifexists").parquet(f"{out}/predictions")
    workspace.publish(spark, out)
    return spark.read.parquet(f"{out}/predictions")


def district_imputation_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the district imputation (a random fifth of labelled uuids held out)."""
    return imputation.holdout_accuracy(tables.alert_log(spark, folder))

CRAWL_CELL_PLAN_SQL = """
WITH p AS (
  SELECT crawl_round, uuid, CAST(floor((CAST(CAST(location.y AS VARCHAR) AS DECIMAL(28, 16)) + 33.65) * 1280 / 7) AS BIGINT) AS r,
         CAST(floor((CAST(CAST(location.x AS VARCHAR) AS DECIMAL(28, 16)) + 70.85) * 1280 / 7) AS BIGINT) AS c
  FROM alert_log WHERE uuid <> '' AND location.x >= -70.85 AND location.x < -70.5 AND location.y >= -33.65 AND location.y < -33.3
), l AS (
  SELECT CAST(range AS INT) AS level, 64 >> CAST(range AS INT) AS size FROM range(7)
), k AS (
  SELECT level, size, r // size AS row_idx, c // size AS col_idx, crawl_round, count(DISTINCT uuid) AS n FROM p, l GROUP BY ALL
), q AS (
  SELECT level, row_idx, col_idx, max(n) AS peak FROM k GROUP BY ALL
), a AS (
  SELECT level, size, y.range AS row_idx, x.range AS col_idx FROM l, range(64) y, range(64) x WHERE y.range < 64 // size AND x.range < 64 // size
)
SELECT a.level, a.row_idx, a.col_idx, round(-33.65 + a.row_idx * a.size * 0.00546875, 8)::DOUBLE AS bottom,
       round(-33.65 + (a.row_idx + 1) * a.size * 0.00546875, 8)::DOUBLE AS top, round(-70.85 + a.col_idx * a.size * 0.00546875, 8)::DOUBLE AS "left",
       round(-70.85 + (a.col_idx + 1) * a.size * 0.00546875, 8)::DOUBLE AS "right", coalesce(q.peak, 0) AS peak
FROM a LEFT JOIN q USING (level, row_idx, col_idx)
LEFT JOIN q up ON up.level = a.level - 1 AND up.row_idx = a.row_idx // 2 AND up.col_idx = a.col_idx // 2
WHERE (a.level = 0 OR up.peak > 10) AND (a.level = 6 OR coalesce(q.peak, 0) <= 10)
"""
