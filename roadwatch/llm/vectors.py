"""Vectors as rows of bytes, cleaned and without more copies than a search can return."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str, nonzero: bool = False) -> DataFrame:
    """Rows (``id``, ``v``: array of double) that can take part in a search, one per key.

    Null keys and vectors, empty vectors, and vectors with null or non-finite
    components are left out, and with ``nonzero`` also vectors of zeros.  Of rows
    with the same key the smallest vector counts.
    """
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("v", lambda x: x != 0) if nonzero else F.size("v") > 0
    cleaned = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & good & some)
    return cleaned.groupBy("id").agg(F.min("v").alias("v"))


def few_copies(rows: DataFrame, most: int) -> DataFrame:
    """At most the ``most`` smallest ids of each different vector, numbered by ``copy``.

    Copies of a vector score alike and ties go to smaller ids, so later copies
    can never be among the ``most`` best.
    """
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    return rows.withColumn("copy", place).where(F.col("copy") <= most)


def matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """A column of number arrays as a matrix; shorter rows are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(column), width).astype(kind)
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def best_per_query(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows (``query_id``, ``vec_id``, ``score``) of each query with their ``rank``; ties go to smaller ids."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
