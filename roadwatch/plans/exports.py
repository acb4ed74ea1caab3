"""Keeps the exported alert files in step with the store by writing only files that change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas, workspace
from roadwatch.operators import export_sync as sync
from roadwatch.plans.files import PARSE_TSV_CTE
from roadwatch.sources import tables

JOB = "store_export_sync"


def lines_of(files: DataFrame) -> DataFrame:
    """The lines of an export, given its list of ``file_name`` and ``source``, the folder with the file's newest lines.

    A folder is in the list as long as it holds a current file.
    """
    folders = [row.source for row in files.select("source").distinct().sort("source").collect()]
    parts = [files.sparkSession.read.parquet(folder).select(*sync.LINE_COLUMNS)
             .join(files.where(F.col("source") == folder).select("file_name"), "file_name", "left_semi") for folder in folders]
    return reduce(DataFrame.unionByName, parts, files.sparkSession.createDataFrame([], schemas.TSV_LINES))


def current_export(spark: SparkSession) -> DataFrame | None:
    """The lines of the export as the newest finished sync left it, or None before the first."""
    run = workspace.current_run(spark, JOB)
    return lines_of(spark.read.parquet(f"{run}/files")) if run else None


def sync_export(files: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """Bring the export that ``files`` lists up to date with ``stored``; returns what was out of date.

    Writes ``<out_dir>/lines``, the lines of changed and new files, and last
    ``<out_dir>/files``, the new list.  Files of the old list stay as they are, so its readers are not disturbed.
    """
    spark, lines = files.sparkSession, lines_of(files)
    outdated = workspace.saved(sync.outdated_alerts(lines, stored), "export-outdated")
    changed = workspace.saved(sync.files_to_rewrite(lines, outdated), "export-changed-files")
    next_id = (lines.agg(F.max("line_id")).first()[0] or 0) + 1
    added = sync.added_lines(outdated, f"alerts-{workspace.run_id()}", next_id)
    rewritten = sync.rewritten_lines(lines.join(changed, "file_name", "left_semi"), outdated)
    # Sorted by file, so that readers of one file skip the rest.
    (rewritten.unionByName(added).repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .write.parquet(f"{out_dir}/lines"))
    written = spark.read.parquet(f"{out_dir}/lines").select("file_name").distinct().withColumn("source", F.lit(f"{out_dir}/lines"))
    files.join(changed, "file_name", "left_anti").unionByName(written).write.parquet(f"{out_dir}/files")
    return outdated.select("uuid", "action", "lines")


def store_export_sync(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """Alerts whose exported lines differed from the store, after the export was brought up to date.

    The export starts as the lines of ``tsv_lines``; with ``resume`` it is the one that the last sync left.
    """
    last = workspace.current_run(spark, JOB) if resume else None
    if last:
        files = spark.read.parquet(f"{last}/files")
    else:
        files = tables.tsv_lines(spark, folder).select("file_name").distinct().withColumn("source", F.lit(tables.table_path(folder, "tsv_lines")))
    out = workspace.new_run_dir(spark, JOB)
    outdated = sync_export(files, tables.stored_alerts(spark, folder), out)
    workspace.publish(spark, out)
    return outdated


STORE_EXPORT_SYNC_SQL = PARSE_TSV_CTE + """
, e AS (
  SELECT t[1] AS uuid, count(*) AS lines, arg_min(t, line_id) AS t FROM u WHERE t[1] IS NOT NULL AND t[1] <> 'uuid' GROUP BY t[1]
), s AS (
  SELECT * FROM stored_alerts WHERE uuid <> '' QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY stored_at, _id) = 1
), d AS (
  SELECT coalesce(e.uuid, s.uuid) AS uuid, coalesce(e.lines, 0) AS lines,
         CASE WHEN e.uuid IS NULL THEN 'add' WHEN s.uuid IS NULL THEN 'remove'
              WHEN lines > 1 OR t[2] IS DISTINCT FROM nullif(type, '') OR t[3] IS DISTINCT FROM nullif(subtype, '')
                OR t[4] IS DISTINCT FROM nullif(street, '') OR t[5] IS DISTINCT FROM nullif(nearBy, '')
                OR NOT coalesce(TRY_CAST(t[6] AS DOUBLE) = location.x, t[6] IS NULL AND location.x IS NULL)
                OR NOT coalesce(TRY_CAST(t[7] AS DOUBLE) = location.y, t[7] IS NULL AND location.y IS NULL)
                OR NOT coalesce(TRY_CAST(t[8] AS DECIMAL(38,18)) = pubMillis, t[8] IS NULL AND pubMillis IS NULL)
              THEN 'change' END AS action
  FROM e FULL JOIN s ON e.uuid = s.uuid
)
SELECT uuid, action, lines FROM d WHERE action IS NOT NULL
"""
