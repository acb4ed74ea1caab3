"""Streaming versions of the ingest, feed, incident and cache jobs.

Each ``run_*`` function starts a query over a file stream, processes all
available input (``availableNow``), stops, and returns the job's current
result as a batch DataFrame.  Run it again with the same ``state_dir``
after new files land and it resumes from its checkpoint.  With
``every_s`` the query looks for new files that often and only ends when
it is stopped.  ``max_files`` bounds the files of a micro-batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from roadwatch import schemas
from roadwatch.config import CACHE_TTL_S
from roadwatch.functions.alerts import empty_to_null, has_uuid
from roadwatch.operators import feed, incidents, keyed, request_log, store
from roadwatch.operators.dedup import first_per_key, store_duplicate_cleanup
from roadwatch.sources import tables, tsv
from roadwatch.streaming.ledger import BatchLedger

CONFORMED_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("position", T.IntegerType()),
    *schemas.ALERT.fields])
STORE_SCHEMA = T.StructType(list(schemas.STORED_ALERTS.fields) + [T.StructField("inserted", T.BooleanType())])
INCIDENT_ROW_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + list(schemas.INCIDENT.fields))


def run_stream(writer, checkpoint: str, every_s: int | None) -> None:
    """Process what is there and stop, or with ``every_s`` go on looking for new files until the query is stopped."""
    trigger = {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    writer.option("checkpointLocation", checkpoint).trigger(**trigger).start().awaitTermination()


def kept(step):
    """A batch step that reads its rows several times, with the rows cached meanwhile."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            step(df, batch_id)
        finally:
            df.unpersist()
    return run


def _source(spark: SparkSession, folder: str, name: str, max_files: int | None) -> DataFrame:
    return tables.read_table_stream(spark, folder, name, max_files)


# -- feed responses -> conformed alerts ------------------------------------------------

def run_feed_unpack(spark: SparkSession, folder: str, state_dir: str,
                    max_files: int | None = None, every_s: int | None = None) -> DataFrame:
    """Unpack each micro-batch of responses: alerts as JSON, rejects and unreadable bodies as Parquet."""
    alerts = BatchLedger(spark, f"{state_dir}/alerts", fmt="json")
    rejects = BatchLedger(spark, f"{state_dir}/rejects")
    unreadable = BatchLedger(spark, f"{state_dir}/unreadable")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        alerts.write(feed.conformed_alerts(df), batch_id, ignoreNullFields=False, encoding="UTF-8")
        rejects.write(feed.rejected_alerts(df), batch_id)
        unreadable.write(feed.unreadable_responses(df), batch_id)

    run_stream(_source(spark, folder, "feed_responses", max_files).writeStream.foreachBatch(kept(per_batch)),
         f"{state_dir}/checkpoint", every_s)
    return alerts.read(CONFORMED_SCHEMA)


# -- alert log -> alert store ------------------------------------------------------------

def run_continuous_ingest(spark: SparkSession, folder: str, state_dir: str,
                          max_files: int | None = None, every_s: int | None = None, compact_every: int = 20,
                          snapshot_every: int = 1) -> DataFrame:
    """Insert each unseen uuid once, for all time, and refresh a TSV snapshot after every batch.

    The starting store is ``stored_alerts`` of ``folder`` reduced to one
    row per uuid; it is written once as the ledger's base.  A snapshot
    rewrites the whole store, so a large store may take one every
    ``snapshot_every`` batches instead.
    """
    base = BatchLedger(spark, f"{state_dir}/base")
    inserted = BatchLedger(spark, f"{state_dir}/inserted", compact_every=compact_every)
    snapshots = BatchLedger(spark, f"{state_dir}/snapshots", fmt="csv")
    start = store_duplicate_cleanup(tables.stored_alerts(spark, folder))
    base.write(start.select(*store.STORE_COLUMNS, F.lit(False).alias("inserted")), 0)

    def current_store(upto: int) -> DataFrame:
        return base.read(STORE_SCHEMA).unionByName(inserted.read(STORE_SCHEMA, before=upto))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        if inserted.committed(batch_id) is None:
            cand = store.load_candidates(df)
            known = current_store(batch_id).select("uuid")
            # Only stored uuids that occur in this batch matter; the semi join lets the
            # planner broadcast the batch's keys instead of shuffling the whole store.
            hits = known.join(cand.select("uuid"), "uuid", "left_semi")
            new = cand.join(hits, "uuid", "left_anti")
            inserted.write(new.select(store.new_store_id(F.col("uuid")).alias("_id"), *store.ALERT_COLUMNS,
                                      F.current_timestamp().alias("stored_at"),
                                      F.lit(True).alias("inserted")), batch_id)
        if (batch_id + 1) % snapshot_every == 0 and snapshots.committed(batch_id) is None:
            flat = current_store(batch_id + 1).select(
                "uuid", "type", "subtype", "street", "nearBy",
                F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
            snapshots.write(flat.toDF(*tsv.TSV_HEADER), batch_id, header=True, lineSep="\r\n",
                            **tsv.TSV_OPTIONS)
        inserted.maybe_compact(batch_id, STORE_SCHEMA)

    run_stream(_source(spark, folder, "alert_log", max_files).writeStream.foreachBatch(kept(per_batch)),
         f"{state_dir}/checkpoint", every_s)
    return current_store(1 << 62)


# -- alert log -> incidents per district --------------------------------------------------

def run_streaming_incidents(spark: SparkSession, folder: str, state_dir: str,
                            max_files: int | None = None, every_s: int | None = None, compact_every: int = 20) -> DataFrame:
    """Keep per-uuid and per-place state across batches; return incident counts per district.

    Batches arrive in ascending ``seq`` order, so the first batch holding a
    uuid (or a place and second) holds its lowest ``seq``.
    """
    uuids = BatchLedger(spark, f"{state_dir}/uuids", compact_every=compact_every)
    found = BatchLedger(spark, f"{state_dir}/incidents", compact_every=compact_every)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        cand = first_per_key(df.where(has_uuid("uuid")), ["uuid"], ["seq"])
        seen = uuids.read("uuid string", before=batch_id)
        new = cand.join(seen.join(cand.select("uuid"), "uuid", "left_semi"), "uuid", "left_anti")
        uuids.write(new.select("uuid"), batch_id)
        flat = (new.select("seq", "uuid", empty_to_null("subtype").alias("subtype"),
                            empty_to_null("street").alias("street"), empty_to_null("nearBy").alias("nearBy"),
                            F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
                .where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("pubMillis").isNotNull()))
        fresh = incidents.place_second_incidents(flat)
        places = found.read(INCIDENT_ROW_SCHEMA, before=batch_id).select("x_norm", "y_norm", "timestamp")
        keys = ["x_norm", "y_norm", "timestamp"]
        taken = places.join(fresh.select(*keys), keys, "left_semi")
        found.write(fresh.join(taken, keys, "left_anti").select(*INCIDENT_ROW_SCHEMA.fieldNames()), batch_id)
        uuids.maybe_compact(batch_id, "uuid string")
        found.maybe_compact(batch_id, INCIDENT_ROW_SCHEMA)

    run_stream(_source(spark, folder, "alert_log", max_files).writeStream.foreachBatch(kept(per_batch)),
         f"{state_dir}/checkpoint", every_s)
    all_incidents = found.read(INCIDENT_ROW_SCHEMA)
    return (all_incidents.groupBy("nearBy").agg(F.count(F.lit(1)).alias("total_incidentes"))
            .select(F.col("nearBy").alias("comuna"), "total_incidentes"))


# -- search requests -> cache statistics (state store) -------------------------------------

def run_cache_statistics(spark: SparkSession, folder: str, state_dir: str,
                         max_files: int | None = None, every_s: int | None = None) -> DataFrame:
    """Per-key hits, misses and latest latency kept in the streaming state store."""
    updates = BatchLedger(spark, f"{state_dir}/updates")
    counted = F.col("fuente").isin(request_log.HIT, request_log.MISS)
    timed = counted & F.col("tiempo_ms").isNotNull()
    agg = (request_log.keyed_requests(_source(spark, folder, "search_requests", max_files))
           .where(counted).groupBy("clave")
           .agg(F.count_if(F.col("fuente") == request_log.HIT).alias("hits"),
                F.count_if(F.col("fuente") == request_log.MISS).alias("misses"),
                F.max(F.when(timed, F.struct("seq", "tiempo_ms"))).alias("last")))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        updates.write(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id)

    run_stream(agg.writeStream.outputMode("update").foreachBatch(per_batch), f"{state_dir}/checkpoint", every_s)
    schema = "clave string, hits bigint, misses bigint, last struct<seq: bigint, tiempo_ms: double>, _batch bigint"
    latest = first_per_key(updates.read(schema), ["clave"], [F.col("_batch").desc()])
    return latest.select("clave", "hits", "misses", F.round("last.tiempo_ms", 2).alias("ultimo_tiempo_ms"))


# -- cache writes -> live records (state store) ---------------------------------------------

def run_live_records(spark: SparkSession, folder: str, state_dir: str,
                     max_files: int | None = None, every_s: int | None = None) -> DataFrame:
    """Latest accepted write per key in the state store; live records at the latest write time."""
    updates = BatchLedger(spark, f"{state_dir}/updates")
    writes = keyed.with_record_keys(_source(spark, folder, "cache_writes", max_files))
    latest = F.when(F.col("accepted"), F.struct("ts_ms", "seq", "payload", "ttl_s"))
    agg = writes.groupBy("clave").agg(F.max(latest).alias("w"), F.max("ts_ms").alias("max_ts"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        updates.write(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id)

    run_stream(agg.writeStream.outputMode("update").foreachBatch(per_batch), f"{state_dir}/checkpoint", every_s)
    schema = ("clave string, w struct<ts_ms: bigint, seq: bigint, payload: string, ttl_s: int>, "
              "max_ts bigint, _batch bigint")
    rows = first_per_key(updates.read(schema), ["clave"], [F.col("_batch").desc()])
    as_of = rows.select(F.max("max_ts")).scalar()
    current = rows.where(F.col("clave").isNotNull() & F.col("w").isNotNull()).select("clave", "w.*")
    return (current.where(F.col("ttl_s").isNull() | (as_of < keyed.expires_ms()))
            .select("clave", "payload", "ts_ms", keyed.expires_ms().alias("expires_ms")))


# -- search requests -> repeat flags (applyInPandasWithState) ----------------------------

def run_repeat_flags(spark: SparkSession, folder: str, state_dir: str, ttl_s: int = CACHE_TTL_S,
                     max_files: int | None = None, every_s: int | None = None) -> DataFrame:
    """Flag requests online, in arrival order, keeping one open-interval start per key as state.

    A request is a miss when its key has no open interval or it comes at
    or after ``open + ttl``; it then opens a new interval.  Anything else
    (a late row earlier than ``open`` included) is a repeat.
    """
    ttl_ms = ttl_s * 1000
    out_schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("clave", T.StringType()),
                               T.StructField("repeat", T.BooleanType())])
    state_schema = T.StructType([T.StructField("open", T.LongType())])

    def fold(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        open_ = state.get[0] if state.exists else None
        flags = []
        for t in pdf["ts_ms"].to_numpy():
            if open_ is None or t >= open_ + ttl_ms:
                open_ = int(t)
                flags.append(False)
            else:
                flags.append(True)
        state.update((open_,))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "clave": key[0], "repeat": flags})

    reqs = request_log.keyed_requests(_source(spark, folder, "search_requests", max_files))
    flags = (reqs.select("clave", "seq", "ts_ms").groupBy("clave")
             .applyInPandasWithState(fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout))
    run_stream(flags.writeStream.format("parquet").option("path", f"{state_dir}/flags"), f"{state_dir}/checkpoint", every_s)
    return spark.read.schema(out_schema).parquet(f"{state_dir}/flags")
