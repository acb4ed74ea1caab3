"""The storage service's cycle: the crawler's saved file into the alert store, and the store into its export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.functions.alerts import has_uuid
from roadwatch.operators import store
from roadwatch.operators.dedup import first_per_key, store_duplicate_cleanup
from roadwatch.plans.files import flatten_store
from roadwatch.sources import crawl_files, tables, tsv

JOB = "saved_crawl_load"


def load_saved_crawl(spark: SparkSession, path: str, stored: DataFrame, out_dir: str) -> DataFrame:
    """Load the saved file at ``path`` into ``stored``; returns its elements, each with its ``outcome``.

    Writes ``<out_dir>/loaded`` (the elements), ``unreadable`` (files that are missing or
    corrupt, which count as empty), ``store`` (one row per uuid) and ``export`` (the
    whole store as TSV).  Stored alerts are never updated.
    """
    crawl_files.unreadable_saved_files(spark, path).write.json(f"{out_dir}/unreadable")
    elements = workspace.saved(crawl_files.saved_elements(spark, path), "saved-crawl-elements")
    first = first_per_key(elements.where(has_uuid()), ["uuid"], ["file", "position"])
    new = workspace.saved(first.join(stored.select("uuid"), "uuid", "left_anti"), "saved-crawl-new")

    kept = store_duplicate_cleanup(stored).select(*store.STORE_COLUMNS)
    added = new.select(store.new_store_id(F.col("uuid")).alias("_id"), *store.ALERT_COLUMNS, F.current_timestamp().alias("stored_at"))
    kept.unionByName(added).write.parquet(f"{out_dir}/store")
    tsv.write_alert_snapshot(flatten_store(spark.read.parquet(f"{out_dir}/store")), f"{out_dir}/export")

    outcome = (F.when(F.col("rejected"), "rejected").when(~F.coalesce(has_uuid(), F.lit(False)), "without uuid")
               .when(F.col("inserted"), "inserted").otherwise("duplicate"))
    # Joined by place in the file, so that a uuid with many sightings stays spread out.
    marked = elements.join(new.select("file", "position", F.lit(True).alias("inserted")), ["file", "position"], "left")
    marked.select("position", *store.ALERT_COLUMNS, outcome.alias("outcome")).write.parquet(f"{out_dir}/loaded")
    return spark.read.parquet(f"{out_dir}/loaded")


def current_export(spark: SparkSession) -> DataFrame | None:
    """The newest complete export of the store, or None before the first load."""
    run = workspace.current_run(spark, JOB)
    return tsv.read_alert_snapshot(spark, f"{run}/export") if run else None


def saved_crawl_load(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """Save the landed alerts as the crawler does, load that file into the store and export the store.

    With ``resume`` the load goes on from the store that the last load left,
    otherwise from ``stored_alerts``.
    """
    stored = tables.stored_alerts(spark, folder)
    last = workspace.current_run(spark, JOB) if resume else None
    if last:
        stored = spark.read.parquet(f"{last}/store")
    out = workspace.new_run_dir(spark, JOB)
    crawl_files.write_saved_array(tables.alert_log(spark, folder), f"{out}/saved")
    loaded = load_saved_crawl(spark, f"{out}/saved", stored, out)
    workspace.publish(spark, out)
    return loaded


SAVED_CRAWL_LOAD_SQL = """
WITH e AS (
  SELECT row_number() OVER (ORDER BY seq) - 1 AS position, * EXCLUDE (seq, crawl_round, landed_at),
         row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1 AS first
  FROM alert_log
)
SELECT position, uuid, type, subtype, street, nearBy, location, pubMillis,
       CASE WHEN uuid IS NULL AND type IS NULL AND subtype IS NULL AND street IS NULL AND nearBy IS NULL AND location IS NULL
                 AND pubMillis IS NULL THEN 'rejected'
            WHEN coalesce(uuid, '') = '' THEN 'without uuid'
            WHEN first AND uuid NOT IN (SELECT uuid FROM stored_alerts WHERE uuid IS NOT NULL) THEN 'inserted'
            ELSE 'duplicate' END AS outcome
FROM e
"""
