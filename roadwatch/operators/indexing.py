"""Dense 0..n-1 positions in a total order, without a global window.

A window over the whole table would run in one task.  Instead the rows
are range-partitioned and sorted on the order columns, each row gets its
position inside its partition, and a tiny table of per-partition counts
(one row per partition) turns those into global offsets.  The indexed
rows are checkpointed first so that positions stay fixed if a task is
re-run after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch import workspace

_LOCAL_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """``df`` plus a column ``name`` numbering its rows 0.. in ``order`` (which must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = workspace.checkpoint(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
