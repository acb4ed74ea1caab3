"""Registered stream jobs: each runs its stream over a folder's tables and returns the result.

State lives in a stable folder per job and source under the session's
shared folder, so calling a job again resumes from its checkpoint.  A job
takes what has landed and ends; with ``every_s`` it keeps running and looks
for new files that often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch import workspace
from roadwatch.plans.feed import CONFORMED_FEED_ALERTS_SQL
from roadwatch.sources import tables
from roadwatch.streaming import clearances, jobs, service


# Most files of a micro-batch, so that a first run over a large folder takes several.
MAX_FILES = 1000


def _state(spark: SparkSession, job: str, folder: str, table: str, *fixed: str) -> str:
    return workspace.stream_dir(spark, job, tables.table_path(folder, table), *[tables.table_path(folder, name) for name in fixed])


def streaming_feed_unpack(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """Conformed alerts of landed feed responses, unpacked as a resumable stream."""
    return jobs.run_feed_unpack(spark, folder, _state(spark, "feed_unpack", folder, "feed_responses"),
        max_files=max_files, every_s=every_s)


def crawl_feed_to_alert_log(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """Unpack landed responses into conformed alerts (JSON), with rejects and unreadable bodies.

    Runs as a resumable stream, so a stopped crawl import continues
    without losing or repeating responses.
    """
    return jobs.run_feed_unpack(spark, folder, _state(spark, "crawl_feed", folder, "feed_responses"),
        max_files=max_files, every_s=every_s)


def continuous_alert_ingest(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """Stream the alert log into the store, each uuid once for all time, with a TSV snapshot per batch."""
    return jobs.run_continuous_ingest(spark, folder, _state(spark, "continuous_ingest", folder, "alert_log", "stored_alerts"),
        max_files=max_files, every_s=every_s)


def streaming_incidents_by_district(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """Incident counts per district, kept up to date as landed alerts stream in."""
    return jobs.run_streaming_incidents(spark, folder, _state(spark, "stream_incidents", folder, "alert_log"),
        max_files=max_files, every_s=every_s)


def streaming_cache_statistics(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """Cache hits, misses and latest latency per key, kept up to date over the request stream."""
    return jobs.run_cache_statistics(spark, folder, _state(spark, "cache_statistics", folder, "search_requests"),
        max_files=max_files, every_s=every_s)


def streaming_live_records(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """Live keyed records, kept up to date from the write stream."""
    return jobs.run_live_records(spark, folder, _state(spark, "live_records", folder, "cache_writes"),
        max_files=max_files, every_s=every_s)


def streaming_repeat_flags(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """First-or-repeat flags of search requests, computed online in arrival order."""
    return jobs.run_repeat_flags(spark, folder, _state(spark, "repeat_flags", folder, "search_requests"),
        max_files=max_files, every_s=every_s)


def live_incident_reports(spark: SparkSession, folder: str, max_files: int = MAX_FILES, every_s: int | None = None) -> DataFrame:
    """The four incident reports, kept current while feed responses land, with the store and its export.

    Run it with ``every_s=30`` as a service that polls until it is stopped.  Each batch
    publishes the report folders; ``workspace.current_run(spark, "live_incident_reports")`` finds the newest.
    """
    return service.run_live_reports(spark, folder, _state(spark, service.JOB, folder, "feed_responses", "stored_alerts"),
        max_files=max_files, every_s=every_s)


def streaming_alert_clearances(spark: SparkSession, folder: str, absence: int = 2, max_files: int = MAX_FILES,
                               every_s: int | None = None) -> DataFrame:
    """Stays of alerts that have left the map: not seen for more than ``absence`` crawl rounds."""
    return clearances.run_alert_clearances(spark, folder, _state(spark, f"alert_clearances_{absence}", folder, "alert_log"),
        absence, max_files=max_files, every_s=every_s)


STREAMING_ALERT_CLEARANCES_SQL = """
WITH r AS (
  SELECT DISTINCT uuid, crawl_round FROM alert_log WHERE uuid <> ''
), g AS (
  SELECT *, coalesce(crawl_round - lag(crawl_round) OVER (PARTITION BY uuid ORDER BY crawl_round) > 2, true)::INT AS starts FROM r
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY uuid ORDER BY crawl_round) AS stay FROM g
)
SELECT uuid, min(crawl_round) AS first_round, max(crawl_round) AS last_round, count(*) AS rounds
FROM s GROUP BY uuid, stay HAVING max(crawl_round) + 2 < (SELECT max(crawl_round) FROM alert_log)
"""

LIVE_INCIDENT_REPORTS_SQL = f"""
WITH c AS ({CONFORMED_FEED_ALERTS_SQL}), a AS (
  SELECT 0 AS part, row_number() OVER (ORDER BY stored_at, _id) AS n, 0 AS m, uuid, subtype, street, nearBy, location, pubMillis FROM stored_alerts
  UNION ALL SELECT 1, response_id, position, uuid, subtype, street, nearBy, location, pubMillis FROM c
), u AS (
  SELECT * FROM a WHERE uuid <> '' QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY part, n, m) = 1
), i AS (
  SELECT nullif(nearBy, '') AS comuna, nullif(subtype, '') AS tipo_incidente, nullif(street, '') AS calle FROM u
  WHERE location.x IS NOT NULL AND location.y IS NOT NULL AND pubMillis IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location.x, location.y, pubMillis // 1000 ORDER BY part, n, m) = 1
)
SELECT CASE grouping(comuna, tipo_incidente, calle) WHEN 3 THEN 'comuna' WHEN 5 THEN 'tipo' WHEN 1 THEN 'comuna_y_tipo' ELSE 'calle' END AS report,
       comuna, tipo_incidente, calle, count(*) AS total_incidentes
FROM i GROUP BY GROUPING SETS ((comuna), (tipo_incidente), (comuna, tipo_incidente), (calle))
"""

STREAMING_REPEAT_FLAGS_SQL = """
WITH RECURSIVE r AS (
  SELECT seq, ts_ms, coalesce(indice, 'hazards') || ':' || coalesce(tipo, 'match_all') AS clave,
         row_number() OVER (PARTITION BY coalesce(indice, 'hazards') || ':' || coalesce(tipo, 'match_all')
                            ORDER BY seq) AS rn
  FROM search_requests
), fold AS (
  SELECT clave, rn, seq, ts_ms AS open, false AS repeat FROM r WHERE rn = 1
  UNION ALL
  SELECT r.clave, r.rn, r.seq,
         CASE WHEN r.ts_ms >= f.open + 300000 THEN r.ts_ms ELSE f.open END,
         NOT (r.ts_ms >= f.open + 300000)
  FROM fold f JOIN r ON r.clave = f.clave AND r.rn = f.rn + 1
)
SELECT seq, clave, repeat FROM fold
"""
