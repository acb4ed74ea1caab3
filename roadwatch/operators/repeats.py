"""First-or-repeat flags for a per-key lifetime that repeats do not extend.

Per key, requests are taken in (ts, seq) order.  The first request opens
an interval at its time and is a miss; a later request earlier than
``open + ttl`` is a repeat and leaves the interval as it is; the first
request at or after ``open + ttl`` is a miss and opens a new interval.
So 0, 200, 400, 699 and 700 s with a 300 s lifetime give miss, repeat,
miss, repeat, miss.

This is a sequential fold, and one key may hold a third of all rows, so
the job never puts a whole key into one window or task:

* Time is cut into buckets one lifetime wide.  A request whose previous
  request (same key) lies at least one lifetime earlier is always a miss
  and starts an independent *segment*.  Finding the previous request only
  needs windows over (key, bucket) and a join with per-bucket summaries.
* Requests of one key in one millisecond behave like the first of them, so
  only different times are folded: however many requests a key has, a bucket
  holds at most one row per millisecond.
* Each segment is folded in time order over sorted partitions, a batch at a
  time (a binary search per miss, so the fold costs O(misses log n)).
* The misses, at most one per key and lifetime, are joined back to the
  requests.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bucketed(df: DataFrame, ts: str, ttl_ms: int) -> DataFrame:
    """Adds ``_b``: the time bucket, one lifetime wide, of each row."""
    return df.withColumn("_b", F.floor(F.col(ts) / F.lit(ttl_ms)).cast("bigint"))


def mark_segments(df: DataFrame, key: str, ts: str, seq: str, ttl_ms: int) -> DataFrame:
    """Adds ``_b`` (bucket), ``_start`` (starts a segment) and ``_seg`` (seq of its segment start)."""
    b = _bucketed(df, ts, ttl_ms)
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts, seq)
    b = b.withColumn("_prev_ts", F.lag(ts).over(in_bucket))
    # Latest time in each (key, bucket): the previous request of a bucket's first row
    # lies in the bucket just before it, or at least one lifetime earlier.
    last_in_bucket = (b.groupBy(key, "_b").agg(F.max(ts).alias("_last_ts"))
                      .withColumn("_b", F.col("_b") + 1))
    b = b.join(last_in_bucket, [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev_ts"), F.col("_last_ts"))
    b = b.withColumn("_start", prev.isNull() | (F.col(ts) - prev >= F.lit(ttl_ms)))
    b = b.drop("_prev_ts", "_last_ts")
    # Segment of a row: the latest start at or before it, first within its bucket,
    # else carried over from earlier buckets of the key (one summary row per bucket).
    start_key = F.when(F.col("_start"), F.struct(F.col(ts).alias("t"), F.col(seq).alias("s")))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_seg_here", F.max(start_key).over(running))
    summary = b.groupBy(key, "_b").agg(F.max(start_key).alias("_bucket_start"))
    carried = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bucket_start").over(carried)).drop("_bucket_start")
    # The carry window leaves the summary hash-partitioned by key alone, and Spark would
    # accept that for a join on (key, bucket) and ship a hot key's rows to one task.
    # Partitioning it on both columns keeps the join (and everything after it) spread
    # over buckets.
    summary = summary.repartition(key, "_b")
    b = b.join(summary, [key, "_b"], "left")
    return (b.withColumn("_seg", F.coalesce(F.col("_seg_here"), F.col("_carry")).getField("s"))
            .drop("_seg_here", "_carry"))


def _misses(df: DataFrame, key: str, ts: str, seq: str, ttl_ms: int) -> DataFrame:
    """The rows of ``mark_segments`` that open an interval, as their ``seq``.

    A partition is read as a stream of Arrow batches sorted by (key,
    segment, ts, seq); the open interval is carried across batch edges, so
    memory stays at one batch whatever the partition holds.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.select(key, ts, seq, "_seg").repartition(parts, key, "_seg").sortWithinPartitions(key, "_seg", ts, seq)

    def fold(batches):
        carry_seg, carry_key, carry_open = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            times = pdf[ts].to_numpy(dtype=np.int64)
            segs = pdf["_seg"].to_numpy(dtype=np.int64)
            keys = pdf[key].to_numpy(dtype=object)
            miss = np.zeros(len(times), dtype=bool)
            edges = np.flatnonzero((segs[1:] != segs[:-1]) | (keys[1:] != keys[:-1])) + 1
            starts = np.concatenate(([0], edges))
            ends = np.concatenate((edges, [len(times)]))
            for lo, hi in zip(starts, ends):
                same = carry_seg == segs[lo] and carry_key == keys[lo]
                if same:
                    i = lo + int(np.searchsorted(times[lo:hi], carry_open + ttl_ms, side="left"))
                else:
                    i, carry_open = lo, None
                while i < hi:
                    miss[i] = True
                    carry_open = times[i]
                    i = lo + int(np.searchsorted(times[lo:hi], times[i] + ttl_ms, side="left"))
                carry_seg, carry_key = segs[lo], keys[lo]
            yield pdf.loc[miss, [seq]]

    return ordered.mapInPandas(fold, T.StructType([df.schema[seq]]))


def flag_repeats(df: DataFrame, key: str = "clave", ts: str = "ts_ms", seq: str = "seq",
                 ttl_ms: int = 300_000, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` (key, ts, seq and ``keep`` columns) with a boolean ``repeat``.

    ``seq`` must be unique.  Rows with a null key or time are not flagged
    and are left out.
    """
    base = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    times = base.groupBy(key, ts).agg(F.min(seq).alias(seq))
    misses = _misses(mark_segments(times, key, ts, seq, ttl_ms), key, ts, seq, ttl_ms)
    cols = list(dict.fromkeys([key, ts, seq, *keep]))
    flagged = base.join(misses.withColumn("_miss", F.lit(True)), seq, "left")
    return flagged.select(*cols, F.col("_miss").isNull().alias("repeat"))
