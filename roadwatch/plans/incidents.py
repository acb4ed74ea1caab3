"""Incident jobs over the landed alert log.

Each job reduces ``alert_log`` to incidents (see
``roadwatch.operators.incidents``) and reports on them.  The SQL
constants state the same results for DuckDB over the same tables; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.operators import incidents as inc
from roadwatch.operators import reports
from roadwatch.sources import tables


def incident_table(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of the landed alert log (seq plus the incident columns)."""
    return inc.incidents_from_alert_log(tables.alert_log(spark, folder))


def incidents_from_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident: seq of the surviving row plus the incident columns."""
    return incident_table(spark, folder)


def incidents_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct incidents occurred in each district."""
    return reports.incidents_by_district(incident_table(spark, folder))


def incidents_by_subtype(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per alert subtype."""
    return reports.incidents_by_subtype(incident_table(spark, folder))


def incidents_by_district_subtype(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per observed pair of district and subtype."""
    return reports.incidents_by_district_subtype(incident_table(spark, folder))


def incidents_by_street(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per street name, equal names merged across districts."""
    return reports.incidents_by_street(incident_table(spark, folder))


def incident_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports in one table (report, comuna, tipo_incidente, calle, total_incidentes)."""
    return reports.all_reports(incident_table(spark, folder))


def report_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each report sums to the incident count; district and subtype roll up from pairs.

    The checks read the report table five times; it has one row per group,
    so it is checkpointed once rather than re-derived from the log each time.
    """
    report_table = workspace.checkpoint(reports.all_reports(incident_table(spark, folder), with_total=True))
    return reports.consistency_checks(report_table)


def top_streets_by_incidents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten streets with the most distinct incidents."""
    return reports.top_streets(incident_table(spark, folder), k)


def incidents_per_day_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per UTC calendar day and district."""
    return reports.incidents_per_day_by_district(incident_table(spark, folder))


def incident_counts_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per crawl-grid cell, as a heat map."""
    return reports.incident_counts_per_cell(incident_table(spark, folder))


def street_district_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Per street and district: incidents and share of the street's incidents."""
    return reports.street_district_crosswalk(incident_table(spark, folder))


def street_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Streets whose names differ only in case, spacing or accent form, with incidents per spelling."""
    return reports.street_name_variants(incident_table(spark, folder))


def incident_hotspots_per_round(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells whose incidents in a crawl round are far above their usual level."""
    log = tables.alert_log(spark, folder)
    found = incident_table(spark, folder).join(log.select("seq", "crawl_round"), "seq")
    return reports.incident_hotspots(found, log.select(F.countDistinct("crawl_round")).scalar())


def valid_flat_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with a uuid, both coordinates and a time, flattened; no dedup."""
    return inc.valid_flat_alerts(tables.alert_log(spark, folder))


# DuckDB statement of the incident reduction, shared by the SQL statements below.
INCIDENTS_CTE = """
WITH firsts AS (
  SELECT * FROM alert_log
  WHERE uuid IS NOT NULL AND uuid <> ''
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1
), flat AS (
  SELECT seq, uuid, nullif(subtype, '') AS subtype, nullif(street, '') AS street,
         nullif(nearBy, '') AS nearBy, location.x AS x, location.y AS y, pubMillis,
         pubMillis // 1000 AS ts
  FROM firsts
  WHERE location.x IS NOT NULL AND location.y IS NOT NULL AND pubMillis IS NOT NULL
), incidents AS (
  SELECT seq, uuid, subtype, street, nearBy, x AS x_norm, y AS y_norm, ts AS "timestamp"
  FROM flat
  QUALIFY row_number() OVER (PARTITION BY x, y, ts ORDER BY seq) = 1
)
"""

INCIDENTS_FROM_ALERT_LOG_SQL = INCIDENTS_CTE + """
SELECT seq, uuid, subtype, street, nearBy, x_norm, y_norm, "timestamp" FROM incidents
"""

PUBLISHED_INCIDENTS_SQL = INCIDENTS_CTE + """
SELECT uuid, subtype, street, nearBy, x_norm, y_norm, "timestamp" FROM incidents
"""

INCIDENTS_BY_DISTRICT_SQL = INCIDENTS_CTE + """
SELECT nearBy AS comuna, count(*) AS total_incidentes FROM incidents GROUP BY nearBy
"""

INCIDENTS_BY_SUBTYPE_SQL = INCIDENTS_CTE + """
SELECT subtype AS tipo_incidente, count(*) AS total_incidentes FROM incidents GROUP BY subtype
"""

INCIDENTS_BY_DISTRICT_SUBTYPE_SQL = INCIDENTS_CTE + """
SELECT nearBy AS comuna, subtype AS tipo_incidente, count(*) AS total_incidentes
FROM incidents GROUP BY nearBy, subtype
"""

INCIDENTS_BY_STREET_SQL = INCIDENTS_CTE + """
SELECT street AS calle, count(*) AS total_incidentes FROM incidents GROUP BY street
"""

INCIDENT_REPORTS_SQL = INCIDENTS_CTE + """
SELECT 'comuna' AS report, nearBy AS comuna, CAST(NULL AS VARCHAR) AS tipo_incidente,
       CAST(NULL AS VARCHAR) AS calle, count(*) AS total_incidentes FROM incidents GROUP BY nearBy
UNION ALL
SELECT 'tipo', NULL, subtype, NULL, count(*) FROM incidents GROUP BY subtype
UNION ALL
SELECT 'comuna_y_tipo', nearBy, subtype, NULL, count(*) FROM incidents GROUP BY nearBy, subtype
UNION ALL
SELECT 'calle', NULL, NULL, street, count(*) FROM incidents GROUP BY street
"""

REPORT_CONSISTENCY_SQL = INCIDENTS_CTE + """
, n AS (SELECT count(*) AS c FROM incidents)
, by_d AS (SELECT nearBy, count(*) AS t FROM incidents GROUP BY nearBy)
, by_s AS (SELECT subtype, count(*) AS t FROM incidents GROUP BY subtype)
, by_p AS (SELECT nearBy, subtype, count(*) AS t FROM incidents GROUP BY nearBy, subtype)
, by_c AS (SELECT street, count(*) AS t FROM incidents GROUP BY street)
SELECT "check", expected, actual, expected = actual AS passed FROM (
SELECT 'comuna_sum' AS "check", (SELECT c FROM n) AS expected, CAST((SELECT sum(t) FROM by_d) AS BIGINT) AS actual
UNION ALL SELECT 'tipo_sum', (SELECT c FROM n), CAST((SELECT sum(t) FROM by_s) AS BIGINT)
UNION ALL SELECT 'comuna_y_tipo_sum', (SELECT c FROM n), CAST((SELECT sum(t) FROM by_p) AS BIGINT)
UNION ALL SELECT 'calle_sum', (SELECT c FROM n), CAST((SELECT sum(t) FROM by_c) AS BIGINT)
UNION ALL SELECT 'rollup_comuna', (SELECT count(*) FROM by_d),
  (SELECT count(*) FROM by_d d WHERE d.t = (SELECT sum(p.t) FROM by_p p WHERE p.nearBy IS NOT DISTINCT FROM d.nearBy))
UNION ALL SELECT 'rollup_tipo', (SELECT count(*) FROM by_s),
  (SELECT count(*) FROM by_s s WHERE s.t = (SELECT sum(p.t) FROM by_p p WHERE p.subtype IS NOT DISTINCT FROM s.subtype))
) checks
"""

TOP_STREETS_SQL = INCIDENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, street ASC) AS INTEGER) AS rank,
       street AS calle, count(*) AS total_incidentes
FROM incidents WHERE street IS NOT NULL
GROUP BY street
ORDER BY total_incidentes DESC, calle ASC
LIMIT 10
"""

INCIDENTS_PER_DAY_SQL = INCIDENTS_CTE + """
SELECT CAST(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS DATE) AS day,
       nearBy AS comuna, count(*) AS total_incidentes
FROM incidents GROUP BY 1, 2
"""

INCIDENT_COUNTS_PER_CELL_SQL = INCIDENTS_CTE + """
, pts AS (
  SELECT TRY_CAST(CAST(x_norm AS VARCHAR) AS DECIMAL(30,18)) AS xd,
         TRY_CAST(CAST(y_norm AS VARCHAR) AS DECIMAL(30,18)) AS yd
  FROM incidents
), grid_rows AS (
  SELECT range AS row_idx, -33.65 + 0.005 * range AS lo, least(-33.65 + 0.005 * (range + 1), -33.3) AS hi
  FROM range(70)
), grid_cols AS (
  SELECT range AS col_idx, -70.85 + 0.006 * range AS lo, least(-70.85 + 0.006 * (range + 1), -70.5) AS hi
  FROM range(59)
)
SELECT r.row_idx, c.col_idx, count(*) AS total_incidentes
FROM pts
JOIN grid_rows r ON pts.yd >= r.lo AND pts.yd < r.hi
JOIN grid_cols c ON pts.xd >= c.lo AND pts.xd < c.hi
GROUP BY 1, 2
"""

VALID_FLAT_ALERTS_SQL = """
SELECT seq, nullif(uuid, '') AS uuid, nullif(type, '') AS type, nullif(subtype, '') AS subtype,
       nullif(street, '') AS street, nullif(nearBy, '') AS nearBy,
       location.x AS x, location.y AS y, pubMillis
FROM alert_log
WHERE uuid IS NOT NULL AND uuid <> '' AND location.x IS NOT NULL AND location.y IS NOT NULL
  AND pubMillis IS NOT NULL
"""

STREET_DISTRICT_CROSSWALK_SQL = INCIDENTS_CTE + """
, pairs AS (
  SELECT street, nearBy, count(*) AS t FROM incidents WHERE street IS NOT NULL GROUP BY street, nearBy
)
SELECT street AS calle, nearBy AS comuna, t AS total_incidentes,
       count(*) OVER (PARTITION BY street) AS districts,
       t / sum(t) OVER (PARTITION BY street) AS share
FROM pairs
"""
