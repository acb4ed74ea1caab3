"""Keyed records with a lifetime, as a table of writes.

A write stores a payload under its record key for ``ttl_s`` seconds (null
means no expiry).  The last write of a key wins and restarts its
lifetime.  A write without a key or with an empty payload is refused.
Time is always an argument (``as_of_ms``), never the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.keys import record_key, write_accepted
from roadwatch.operators.dedup import first_per_key


def with_record_keys(writes: DataFrame) -> DataFrame:
    """Adds ``clave`` and ``accepted`` to every write."""
    numeric_id = isinstance(writes.schema["id"].dataType, T.NumericType)
    return (writes.withColumn("clave", record_key("id", "_id", numeric_id))
            .withColumn("accepted", write_accepted("clave", "payload")))


def latest_write_as_of(writes: DataFrame, as_of_ms: Column) -> DataFrame:
    """Per key, the accepted write with ts_ms <= as_of_ms and the greatest (ts_ms, seq)."""
    kept = with_record_keys(writes).where(F.col("accepted") & (F.col("ts_ms") <= as_of_ms))
    return first_per_key(kept, ["clave"], [F.col("ts_ms").desc(), F.col("seq").desc()])


def expires_ms() -> Column:
    return F.col("ts_ms") + F.lit(1000) * F.col("ttl_s").cast("bigint")


def live_records(writes: DataFrame, as_of_ms: Column) -> DataFrame:
    """Keys whose current write is unexpired at ``as_of_ms``: clave, payload, ts_ms, expires_ms."""
    current = latest_write_as_of(writes, as_of_ms)
    return (current.where(F.col("ttl_s").isNull() | (as_of_ms < expires_ms()))
            .select("clave", "payload", "ts_ms", expires_ms().alias("expires_ms")))


def remaining_ttl(live: DataFrame, as_of_ms: Column) -> DataFrame:
    """Whole seconds left, rounded half up; -1 for a key without expiry."""
    left = F.floor((F.col("expires_ms") - as_of_ms + F.lit(500)) / F.lit(1000)).cast("bigint")
    return live.select("clave", F.coalesce(left, F.lit(-1).cast("bigint")).alias("ttl"))


def lookup(keys: DataFrame, live: DataFrame) -> DataFrame:
    """Each requested key with its live payload, or a miss.  Reading never extends a lifetime."""
    found = live.select("clave", "payload")
    return (keys.join(found, "clave", "left")
            .select("clave", F.col("payload").isNotNull().alias("found"), "payload"))


def cached_result_counts(writes: DataFrame) -> DataFrame:
    """Per key, the latest accepted write holding a search result: its time and number of hits.

    One aggregate: ``max`` over a (ts_ms, seq, results) struct picks the
    latest write while a partial aggregate runs before the shuffle.
    """
    # Null unless the value is an array; text that holds an array's JSON is not.
    found = F.from_json("payload", "resultados array<string>").getField("resultados")
    results, is_result = F.size(found), found.isNotNull()
    kept = (with_record_keys(writes).where(F.col("accepted"))
            .where(is_result)
            .select("clave", F.struct("ts_ms", "seq", results.cast("bigint").alias("results")).alias("w")))
    return (kept.groupBy("clave")
            .agg(F.max("w").alias("w"), F.count(F.lit(1)).alias("writes"))
            .select("clave", F.col("w.ts_ms").alias("ts_ms"), F.col("w.results").alias("results"),
                    "writes"))


def memory_peaks(writes: DataFrame) -> DataFrame:
    """Per UTC hour with accepted writes, the most records and bytes that were live right after one of them.

    A record is live until it expires or its key is written again.  What each
    record adds at its start and frees at its end is summed per millisecond.
    Running totals start afresh every hour on top of the hours before, so no
    task sees more than the milliseconds of one hour, however hot a key is.
    """
    hour = lambda ms: F.floor(ms / 3_600_000).cast("long")
    size = F.octet_length("clave") + F.octet_length("payload")
    last = (with_record_keys(writes).where(F.col("accepted") & F.col("ts_ms").isNotNull()).groupBy("clave", "ts_ms")
            .agg(F.max(F.struct("seq", size.cast("long").alias("bytes"), "ttl_s")).alias("w"))
            .select("clave", "ts_ms", "w.*", hour(F.col("ts_ms")).alias("hour")))
    hours = last.groupBy("clave", "hour").agg(F.min("ts_ms").alias("start"))
    later = hours.select("clave", "hour", F.lead("start").over(Window.partitionBy("clave").orderBy("hour")).alias("later"))
    following = F.lead("ts_ms").over(Window.partitionBy("clave", "hour").orderBy("ts_ms"))
    ends = F.least(F.coalesce("following", "later"), expires_ms())  # null if it never ends
    end = F.when(ends.isNotNull(), F.greatest("ts_ms", ends))
    records = last.withColumn("following", following).join(later, ["clave", "hour"]).select("ts_ms", "bytes", end.alias("end"))

    changes = records.select(F.explode(F.array(
        F.struct(F.col("ts_ms").alias("at"), F.lit(1).alias("records"), F.col("bytes"), F.lit(True).alias("written")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("records"), (-F.col("bytes")).alias("bytes"), F.lit(False).alias("written")))).alias("c")).select("c.*")
    moments = (changes.where("at IS NOT NULL").groupBy("at")
               .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"), F.bool_or("written").alias("written"))
               .withColumn("hour", hour(F.col("at"))))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    before = moments.groupBy("hour").agg(F.sum("records").alias("r"), F.sum("bytes").alias("b")).select(
        "hour", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c}_before") for c in ("r", "b")])
    within = Window.partitionBy("hour").orderBy("at")
    live = moments.select("hour", "written", F.sum("records").over(within).alias("r"), F.sum("bytes").over(within).alias("b")).where("written")
    return (live.groupBy("hour").agg(F.max("r").alias("r"), F.max("b").alias("b")).join(before, "hour")
            .select((F.col("hour") * 3_600_000).alias("hour_ms"), (F.col("r") + F.col("r_before")).alias("peak_records"),
                    (F.col("b") + F.col("b_before")).alias("peak_bytes")))
