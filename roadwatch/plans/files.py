"""File jobs: TSV scans and exports, the batch analysis, JSON round trips, publishing.

Jobs that write take a fresh run folder under the session's shared
folder (``roadwatch.workspace``): outputs of earlier runs are never
touched, and a run replaces them for readers by being the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas, workspace
from roadwatch.config import INCIDENT_DATASET, INCIDENTS_FOLDER, REPORT_FOLDERS, SNAPSHOT_FOLDER
from roadwatch.functions.alerts import all_alert_fields_null, empty_to_null, is_valid_flat
from roadwatch.operators import incidents as inc
from roadwatch.operators import reports
from roadwatch.operators.dedup import first_per_key
from roadwatch.sources import json_alerts, tables, tsv

REPORT_SCHEMAS = {
    "comuna": "comuna string, total_incidentes bigint",
    "tipo": "tipo_incidente string, total_incidentes bigint",
    "comuna_y_tipo": "comuna string, tipo_incidente string, total_incidentes bigint",
    "calle": "calle string, total_incidentes bigint",
}


def write_report_folders(report_table: DataFrame, root: str) -> None:
    """Write the four reports of ``all_reports`` as header-less TSV folders under ``root``.

    The report table has one row per group, so it is kept in memory for
    the four writes instead of being recomputed four times.
    """
    kept = report_table.persist()
    for name, folder in REPORT_FOLDERS.items():
        tsv.write_headerless(reports.report_rows(kept, name), f"{root}/{folder}")
    kept.unpersist()


def read_report_folders(spark: SparkSession, root: str) -> DataFrame:
    """The four written reports as one table (report, comuna, tipo_incidente, calle, total)."""
    out = None
    for name, folder in REPORT_FOLDERS.items():
        df = tsv.read_headerless(spark, f"{root}/{folder}", REPORT_SCHEMAS[name])
        df = df.select(F.lit(name).alias("report"),
                       *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
                         for c in ("comuna", "tipo_incidente", "calle")],
                       "total_incidentes")
        out = df if out is None else out.unionByName(df)
    return out


def tsv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw exported line as eight typed columns; bad numbers and missing fields are null."""
    return tsv.parse_lines(tables.tsv_lines(spark, folder))


def invalid_tsv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail validation, with the first failing field."""
    return tsv.invalid_lines(tables.tsv_lines(spark, folder))


def incidents_from_lines(lines: DataFrame) -> DataFrame:
    """Valid parsed lines to one incident per exact place and second, from the lowest line_id.

    Removing exact duplicates first changes nothing here (the place
    deduplication keeps one row of every group of equal rows), so the job
    skips that extra shuffle.
    """
    valid = tsv.valid_parsed_lines(lines)
    return inc.place_second_incidents(valid, order="line_id").select(*inc.INCIDENT_COLUMNS)


def run_incident_processing(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write incidents (header-less TSV) and quarantined lines; return the incidents read back."""
    tsv.write_headerless(incidents_from_lines(lines), f"{out_dir}/{INCIDENTS_FOLDER}")
    tsv.invalid_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return tsv.read_headerless(spark, f"{out_dir}/{INCIDENTS_FOLDER}", schemas.INCIDENT)


def incident_processing(spark: SparkSession, folder: str) -> DataFrame:
    """Exported lines to incidents, written as a header-less TSV folder; invalid lines quarantined."""
    out = workspace.new_run_dir(spark, "incident_processing")
    result = run_incident_processing(spark, tables.tsv_lines(spark, folder), out)
    workspace.publish(spark, out)
    return result


def run_batch_analysis(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Exported lines -> incidents folder -> four report folders; stops at the first failing step."""
    incidents = run_incident_processing(spark, lines, out_dir)
    write_report_folders(reports.all_reports(incidents), out_dir)
    return read_report_folders(spark, out_dir)


def batch_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exported lines to an incidents folder and four report folders, in a new run folder."""
    out = workspace.new_run_dir(spark, "batch_analysis")
    result = run_batch_analysis(spark, tables.tsv_lines(spark, folder), out)
    workspace.publish(spark, out)
    return result


def incident_count_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of the landed log counted four ways, written as four report folders."""
    out = workspace.new_run_dir(spark, "incident_count_reports")
    write_report_folders(reports.all_reports(inc.incidents_from_alert_log(tables.alert_log(spark, folder))), out)
    workspace.publish(spark, out)
    return read_report_folders(spark, out)


def flatten_store(stored: DataFrame) -> DataFrame:
    """Eight flat columns of every stored row (x, y null when location is null)."""
    return stored.select("uuid", "type", "subtype", "street", "nearBy",
                         F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")


def alert_store_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the whole store as one TSV snapshot; return the snapshot read back."""
    out = workspace.new_run_dir(spark, "alert_store_tsv_export")
    tsv.write_alert_snapshot(flatten_store(tables.stored_alerts(spark, folder)), f"{out}/{SNAPSHOT_FOLDER}")
    workspace.publish(spark, out)
    return tsv.read_alert_snapshot(spark, f"{out}/{SNAPSHOT_FOLDER}")


def store_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The store's own path: TSV snapshot, incidents (earliest stored row wins), four reports.

    No uuid deduplication happens on this path; rows are ordered by
    (stored_at, _id).
    """
    out = workspace.new_run_dir(spark, "store_incident_reports")
    stored = tables.stored_alerts(spark, folder)
    tsv.write_alert_snapshot(flatten_store(stored), f"{out}/{SNAPSHOT_FOLDER}")
    flat = stored.select("stored_at", "_id", *[empty_to_null(c).alias(c) for c in
                                               ("uuid", "type", "subtype", "street", "nearBy")],
                         F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
    valid = flat.where(is_valid_flat())
    timed = valid.withColumn("timestamp", F.expr("pubMillis div 1000"))
    incidents = (first_per_key(timed, ["x", "y", "timestamp"], ["stored_at", "_id"])
                 .select("uuid", "subtype", "street", "nearBy", F.col("x").alias("x_norm"),
                         F.col("y").alias("y_norm"), "timestamp"))
    tsv.write_headerless(incidents, f"{out}/{INCIDENTS_FOLDER}")
    written = tsv.read_headerless(spark, f"{out}/{INCIDENTS_FOLDER}", schemas.INCIDENT)
    write_report_folders(reports.all_reports(written), out)
    workspace.publish(spark, out)
    return read_report_folders(spark, out)


def alert_log_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed alerts (all-null rows skipped) as nested JSON in seq order and read them back.

    Unreadable files are listed under ``<run>/unreadable``.
    """
    out = workspace.new_run_dir(spark, "alert_log_json")
    log = tables.alert_log(spark, folder)
    alerts = log.where(~all_alert_fields_null()).select(
        "seq", "uuid", "type", "subtype", "street", "nearBy", "location", "pubMillis")
    json_alerts.write_alerts_json(alerts, f"{out}/alerts")
    json_alerts.unreadable_json_files(spark, f"{out}/alerts").write.mode("errorifexists").json(f"{out}/unreadable")
    workspace.publish(spark, out)
    return json_alerts.read_alerts_json(spark, f"{out}/alerts")


def publish_dataset(spark: SparkSession, df: DataFrame, name: str, job: str) -> DataFrame:
    """Save ``df`` as a new version and point the catalog table ``name`` at it.

    The old version's files are left in place; only the table's location
    moves, so readers see either the old or the new dataset.
    """
    out = workspace.new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(out)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{out}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=out, source="parquet")
    workspace.publish(spark, out)
    return spark.table(name)


def publish_incident_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the incidents of the landed log as the catalog table ``hazards``."""
    incidents = inc.incidents_from_alert_log(tables.alert_log(spark, folder)).select(*inc.INCIDENT_COLUMNS)
    return publish_dataset(spark, incidents, INCIDENT_DATASET, "published_incidents")


PARSE_TSV_CTE = """
WITH l AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS s
  FROM tsv_lines
), f AS (
  SELECT *, regexp_extract_all(chr(9) || s, '\\t("(?:[^"]|"")*"|[^\\t]*)', 1) AS fs FROM l
), u AS (
  SELECT line_id, file_name, line_no,
         list_transform(fs, lambda v: nullif(CASE WHEN regexp_full_match(v, '"(?:[^"]|"")*"')
                                             THEN replace(substr(v, 2, length(v) - 2), '""', '"')
                                             ELSE v END, '')) AS t
  FROM f
), parsed AS (
  SELECT line_id, file_name, line_no,
         t[1] AS uuid, t[2] AS type, t[3] AS subtype, t[4] AS street, t[5] AS nearBy,
         CASE WHEN regexp_full_match(t[6], '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN')
              THEN TRY_CAST(t[6] AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(t[7], '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN')
              THEN TRY_CAST(t[7] AS DOUBLE) END AS y,
         CASE WHEN regexp_full_match(t[8], '[+-]?[0-9]+') THEN TRY_CAST(t[8] AS BIGINT) END AS pubMillis
  FROM u
)
"""

TSV_TYPED_SCAN_SQL = PARSE_TSV_CTE + """
SELECT line_id, uuid, type, subtype, street, nearBy, x, y, pubMillis FROM parsed
"""

INVALID_TSV_ROWS_SQL = PARSE_TSV_CTE + """
SELECT line_id, file_name, line_no,
       CASE WHEN uuid IS NULL THEN 'uuid' WHEN x IS NULL THEN 'x' WHEN y IS NULL THEN 'y' ELSE 'pubMillis' END AS reason
FROM parsed
WHERE uuid IS NULL OR x IS NULL OR y IS NULL OR pubMillis IS NULL
"""

_TSV_INCIDENTS_CTE = PARSE_TSV_CTE + """
, incidents AS (
  SELECT uuid, subtype, street, nearBy, x AS x_norm, y AS y_norm, pubMillis // 1000 AS "timestamp"
  FROM parsed
  WHERE uuid IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND pubMillis IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY x, y, pubMillis // 1000 ORDER BY line_id) = 1
)
"""

INCIDENT_PROCESSING_SQL = _TSV_INCIDENTS_CTE + """
SELECT uuid, subtype, street, nearBy, x_norm, y_norm, "timestamp" FROM incidents
"""

_REPORTS_FROM_INCIDENTS = """
SELECT 'comuna' AS report, nearBy AS comuna, CAST(NULL AS VARCHAR) AS tipo_incidente,
       CAST(NULL AS VARCHAR) AS calle, count(*) AS total_incidentes FROM incidents GROUP BY nearBy
UNION ALL SELECT 'tipo', NULL, subtype, NULL, count(*) FROM incidents GROUP BY subtype
UNION ALL SELECT 'comuna_y_tipo', nearBy, subtype, NULL, count(*) FROM incidents GROUP BY nearBy, subtype
UNION ALL SELECT 'calle', NULL, NULL, street, count(*) FROM incidents GROUP BY street
"""

BATCH_ANALYSIS_RUN_SQL = _TSV_INCIDENTS_CTE + _REPORTS_FROM_INCIDENTS

ALERT_STORE_TSV_EXPORT_SQL = """
SELECT nullif(uuid, '') AS uuid, nullif(type, '') AS type, nullif(subtype, '') AS subtype,
       nullif(street, '') AS street, nullif(nearBy, '') AS nearBy,
       location.x AS x, location.y AS y, pubMillis
FROM stored_alerts
"""

STORE_INCIDENT_REPORTS_SQL = """
WITH flat AS (
  SELECT stored_at, _id, nullif(uuid, '') AS uuid, nullif(subtype, '') AS subtype,
         nullif(street, '') AS street, nullif(nearBy, '') AS nearBy,
         location.x AS x, location.y AS y, pubMillis
  FROM stored_alerts
), incidents AS (
  SELECT uuid, subtype, street, nearBy FROM flat
  WHERE uuid IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND pubMillis IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY x, y, pubMillis // 1000 ORDER BY stored_at, _id) = 1
)
""" + _REPORTS_FROM_INCIDENTS

ALERT_LOG_JSON_ROUNDTRIP_SQL = """
SELECT seq, uuid, type, subtype, street, nearBy, location, pubMillis FROM alert_log
WHERE NOT (uuid IS NULL AND type IS NULL AND subtype IS NULL AND street IS NULL AND nearBy IS NULL
           AND location IS NULL AND pubMillis IS NULL)
"""

