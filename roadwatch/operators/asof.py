"""As-of join: the last event of another table before each row, per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def last_before(rows: DataFrame, events: DataFrame, key: str, ts: str, event: Column, name: str) -> DataFrame:
    """Add ``name``: of the events with the row's key and an earlier ``ts``, the greatest ``event`` (null if none).

    ``event`` is a struct that starts with the event's ``ts``.  Time is cut into
    buckets, and a window covers one key and bucket; what earlier buckets leave
    is carried over by one summary row each.  So a key with most of the rows is
    spread over as many tasks as it has buckets.
    """
    value = event.alias(name)
    both = (events.where(F.col(ts).isNotNull()).select(F.col(key), F.col(ts), F.lit(1).alias("_kind"), value, F.lit(None).cast(
                rows.select(F.struct("*").alias("r")).schema["r"].dataType).alias("_row"))
            .unionByName(rows.select(F.col(key), F.col(ts), F.lit(0).alias("_kind"), F.struct("*").alias("_row")), allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col(ts) / BUCKET_MS)))
    # At equal times rows come before events, so that an event is only seen by later rows.
    here = Window.partitionBy(key, "_bucket").orderBy(ts, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("_here", F.max(name).over(here)).where("_kind = 0")
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "_bucket").agg(F.max(name).alias("_latest"))
               .select(key, "_bucket", F.max("_latest").over(earlier).alias("_carried")).repartition(key, "_bucket"))
    found = seen.join(carried, [key, "_bucket"], "left")
    return found.select("_row.*", F.coalesce("_here", "_carried").alias(name))
