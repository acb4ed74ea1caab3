"""Alert-store jobs: loads, totals, appended batches, resampling and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch import workspace
from roadwatch.config import DEFAULT_PAGE_SIZE, DEFAULT_SAMPLE_SIZE
from roadwatch.operators import sampling, search, store
from roadwatch.sources import tables


def new_alerts_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The rows an insert-if-absent load would add: first row of each uuid not yet stored."""
    return store.new_alerts_to_insert(tables.alert_log(spark, folder), tables.stored_alerts(spark, folder))


def load_alert_store(spark: SparkSession, alert_log: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """Clean the store, load the log into it, and write the new store version and its totals.

    Writes ``<out_dir>/store`` (one row per uuid, with ``inserted``) and
    ``<out_dir>/totals``; returns the written store read back.
    """
    new_store = store.load_store(alert_log, stored)
    new_store.write.mode("errorifexists").parquet(f"{out_dir}/store")
    written = spark.read.parquet(f"{out_dir}/store")
    store.enforce_unique(written, "uuid")
    store.ingest_totals(alert_log, stored).write.mode("errorifexists").json(f"{out_dir}/totals")
    return written


def alert_store_load(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """Load the landed alert log into the alert store; returns the resulting store.

    With ``resume`` the load goes on from the store that the last load left,
    otherwise from ``stored_alerts``.
    """
    stored = tables.stored_alerts(spark, folder)
    last = workspace.current_run(spark, "alert_store_load") if resume else None
    if last:
        stored = spark.read.parquet(f"{last}/store").select(*stored.columns)
    out = workspace.new_run_dir(spark, "alert_store_load")
    loaded = load_alert_store(spark, tables.alert_log(spark, folder), stored, out)
    workspace.publish(spark, out)
    return loaded


def ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of load totals: rows read, rows with a uuid, store duplicates removed, inserted, store size."""
    return store.ingest_totals(tables.alert_log(spark, folder), tables.stored_alerts(spark, folder))


def append_alert_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Saved alerts then landed alerts, duplicates kept, numbered with one continuing position."""
    return store.append_batches(tables.stored_alerts(spark, folder), tables.alert_log(spark, folder))


def oversample_alerts(spark: SparkSession, folder: str, m: int = DEFAULT_SAMPLE_SIZE,
                      seed: int = 0) -> DataFrame:
    """Every stored alert once, plus uniform draws with replacement up to m rows."""
    out = sampling.resample(spark, tables.stored_alerts(spark, folder), "uniform", m, 1, seed)
    return out.select("draw", "position", "_id")


def gaussian_sample_alerts(spark: SparkSession, folder: str, m: int = DEFAULT_SAMPLE_SIZE,
                           seed: int = 0) -> DataFrame:
    """m draws of stored alerts at Gaussian positions around the middle of the store."""
    out = sampling.resample(spark, tables.stored_alerts(spark, folder), "normal", m, 1, seed)
    return out.select("draw", "position", "_id")


def load_sample_generation(spark: SparkSession, folder: str, mode: str = "uniform",
                           m: int = DEFAULT_SAMPLE_SIZE, k: int = 1, seed: int = 0) -> DataFrame:
    """``k`` independent resamples; mode 'normal' is Gaussian by position, anything else uniform."""
    return sampling.resample(spark, tables.stored_alerts(spark, folder), mode, m, k, seed)


def resolve_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A dataset by name: the table in ``folder`` if there is one, else the catalog's.

    An unknown name raises an error rather than giving an empty result.
    """
    if workspace.exists(spark, tables.table_path(folder, name)):
        return tables.read_table(spark, folder, name)
    return spark.table(name)


def search_match_all(spark: SparkSession, folder: str, dataset: str = "stored_alerts",
                     size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of a named dataset with no filter, ranked by _id."""
    return search.match_all(resolve_dataset(spark, folder, dataset), size)


def search_match_type_keyword(spark: SparkSession, folder: str, tipo: str = "HAZARD",
                              dataset: str = "stored_alerts", size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of stored alerts whose type equals the query exactly."""
    return search.match_keyword(resolve_dataset(spark, folder, dataset), "type", tipo, size)


def search_match_type_text(spark: SparkSession, folder: str, tipo: str = "hazard",
                           dataset: str = "stored_alerts", size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of stored alerts whose type shares a word with the query."""
    return search.match_text(resolve_dataset(spark, folder, dataset), "type", tipo, size)


def search_ranked_by_relevance(spark: SparkSession, folder: str, tipo: str = "road hazard",
                               dataset: str = "stored_alerts", size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Stored alerts matching the query text on type, ordered by BM25 relevance."""
    return search.ranked_by_relevance(resolve_dataset(spark, folder, dataset), "type", tipo, size)


def search_text_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per searched text, its requests and the stored alerts that it finds, to spot popular searches without results."""
    return search.text_coverage(tables.search_requests(spark, folder), tables.stored_alerts(spark, folder))


NEW_ALERTS_TO_INSERT_SQL = """
WITH c AS (
  SELECT * FROM alert_log WHERE uuid IS NOT NULL AND uuid <> ''
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY seq) = 1
)
SELECT seq, uuid, type, subtype, street, nearBy, location, pubMillis FROM c
WHERE NOT EXISTS (SELECT 1 FROM stored_alerts s WHERE s.uuid = c.uuid)
"""

INGEST_TOTALS_SQL = """
SELECT (SELECT count(*) FROM alert_log) AS alerts_read,
       (SELECT count(*) FROM alert_log WHERE uuid IS NOT NULL AND uuid <> '') AS alerts_with_uuid,
       (SELECT count(*) - count(DISTINCT uuid) FROM stored_alerts) AS duplicates_removed,
       (SELECT count(DISTINCT uuid) FROM alert_log a WHERE uuid IS NOT NULL AND uuid <> ''
          AND NOT EXISTS (SELECT 1 FROM stored_alerts s WHERE s.uuid = a.uuid)) AS alerts_inserted,
       (SELECT count(DISTINCT uuid) FROM stored_alerts)
       + (SELECT count(DISTINCT uuid) FROM alert_log a WHERE uuid IS NOT NULL AND uuid <> ''
          AND NOT EXISTS (SELECT 1 FROM stored_alerts s WHERE s.uuid = a.uuid)) AS store_size
"""

APPEND_ALERT_BATCHES_SQL = """
SELECT row_number() OVER (ORDER BY part, t, k, s) - 1 AS position, origin, source_id,
       uuid, type, subtype, street, nearBy, location, pubMillis
FROM (
  SELECT 0 AS part, stored_at AS t, _id AS k, NULL::BIGINT AS s, 'saved' AS origin, _id AS source_id,
         uuid, type, subtype, street, nearBy, location, pubMillis FROM stored_alerts
  UNION ALL
  SELECT 1, NULL, NULL, seq, 'new', CAST(seq AS VARCHAR), uuid, type, subtype, street, nearBy, location, pubMillis
  FROM alert_log
) u
"""

SEARCH_MATCH_ALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS rank, * FROM stored_alerts
ORDER BY _id LIMIT 10
"""

SEARCH_MATCH_TYPE_KEYWORD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS rank, * FROM stored_alerts
WHERE type = 'HAZARD' ORDER BY _id LIMIT 10
"""

SEARCH_MATCH_TYPE_TEXT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS rank, * FROM stored_alerts
WHERE list_has_any(regexp_extract_all(lower(type), '[\\p{L}\\p{N}_]+'), ['hazard'])
ORDER BY _id LIMIT 10
"""

SEARCH_TEXT_COVERAGE_SQL = """
WITH t AS (SELECT coalesce(tipo, 'match_all') AS tipo, count(*) AS requests FROM search_requests GROUP BY 1)
SELECT tipo, requests, (
  SELECT count(*) FROM stored_alerts s
  WHERE t.tipo = 'match_all' OR list_has_any(regexp_extract_all(lower(s.type), '[\\p{L}\\p{N}_]+'), regexp_extract_all(lower(t.tipo), '[\\p{L}\\p{N}_]+'))
) AS alerts FROM t
"""
