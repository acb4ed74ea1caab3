"""The alert store: insert-if-absent loads, their totals, and appended batches.

The store keeps one row per uuid.  A load takes the earliest landed row
of each uuid and inserts it only if the uuid is not stored yet; stored
rows always win and are never updated, so loading the same log twice
inserts nothing.  Both sides are shuffled on uuid once: the first-row
window and the store cleanup already hash-partition on uuid, so the anti
join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.alerts import has_uuid
from roadwatch.operators.dedup import first_per_key, store_duplicate_cleanup
from roadwatch.operators.indexing import with_positions

ALERT_COLUMNS = ["uuid", "type", "subtype", "street", "nearBy", "location", "pubMillis"]
STORE_COLUMNS = ["_id", *ALERT_COLUMNS, "stored_at"]


class DuplicateKeyError(ValueError):
    """A table that must hold each key once holds one twice."""


def enforce_unique(df: DataFrame, key: str = "uuid") -> None:
    """Fail when ``key`` occurs twice (null counts as a value); one aggregate, stops at the first hit."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{key} {dup[0][key]!r} occurs {dup[0]['n']} times")


def load_candidates(alert_log: DataFrame) -> DataFrame:
    """The earliest landed row of every non-empty uuid."""
    return first_per_key(alert_log.where(has_uuid("uuid")), ["uuid"], ["seq"])


def new_alerts_to_insert(alert_log: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose uuid is not in the store (exact comparison)."""
    known = stored.select("uuid")
    return (load_candidates(alert_log).join(known, "uuid", "left_anti")
            .select("seq", *ALERT_COLUMNS))


def new_store_id(uuid: Column) -> Column:
    """Store id of an inserted alert: unique like its uuid, and never a 24-hex-digit id like the stored ones."""
    return F.concat(F.lit("uuid-"), uuid)


def load_store(alert_log: DataFrame, stored: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The store after cleanup and one load: kept rows (inserted false) plus new ones (true)."""
    load_time = load_time if load_time is not None else F.current_timestamp()
    kept = store_duplicate_cleanup(stored).select(*STORE_COLUMNS, F.lit(False).alias("inserted"))
    # Cleanup keeps every stored uuid, so the raw uuid column is the same key set:
    # the anti join reads one narrow column instead of re-running the cleanup window.
    new = (new_alerts_to_insert(alert_log, stored)
           .select(new_store_id(F.col("uuid")).alias("_id"), *ALERT_COLUMNS,
                   load_time.cast("timestamp").alias("stored_at"), F.lit(True).alias("inserted")))
    return kept.unionByName(new)


def ingest_totals(alert_log: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: rows read, rows with a uuid, store duplicates removed, alerts inserted, store size."""
    log_counts = alert_log.agg(F.count(F.lit(1)).alias("alerts_read"),
                               F.count_if(has_uuid("uuid")).alias("alerts_with_uuid"))
    store_uuids = stored.groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
    store_counts = store_uuids.agg(F.sum("n").alias("stored_rows"), F.count(F.lit(1)).alias("stored_uuids"))
    inserted = (alert_log.where(has_uuid("uuid")).select("uuid").distinct()
                .join(store_uuids.select("uuid"), "uuid", "left_anti")
                .agg(F.count(F.lit(1)))).scalar()
    stored_rows = F.coalesce(store_counts.select("stored_rows").scalar(), F.lit(0))
    stored_uuids = store_counts.select("stored_uuids").scalar()
    return log_counts.select(
        "alerts_read", "alerts_with_uuid",
        (stored_rows - stored_uuids).cast("bigint").alias("duplicates_removed"),
        inserted.cast("bigint").alias("alerts_inserted"),
        (stored_uuids + inserted).cast("bigint").alias("store_size"))


def append_batches(stored: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Saved rows in (stored_at, _id) order, then landed rows in seq order, numbered 0, 1, 2, ...

    Duplicates are kept.  One positional index runs over both parts, so
    every new row's position exceeds every saved one's.
    """
    saved = stored.select(F.lit(0).alias("_part"), F.col("stored_at").alias("_t"),
                          F.col("_id").alias("_k"), F.lit(None).cast("bigint").alias("_s"),
                          F.lit("saved").alias("origin"), F.col("_id").alias("source_id"),
                          *ALERT_COLUMNS)
    new = alert_log.select(F.lit(1).alias("_part"), F.lit(None).cast("timestamp").alias("_t"),
                           F.lit(None).cast("string").alias("_k"), F.col("seq").alias("_s"),
                           F.lit("new").alias("origin"), F.col("seq").cast("string").alias("source_id"),
                           *ALERT_COLUMNS)
    both = with_positions(saved.unionByName(new), ["_part", "_t", "_k", "_s"])
    return both.select("position", "origin", "source_id", *ALERT_COLUMNS)
