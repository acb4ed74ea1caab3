"""Repeatable resampling of the stored alerts, to feed load tests.

Rows are numbered 0..n-1 by (stored_at, _id).  Draws are generated with
``spark.range`` and joined to the numbered rows by position, so the work
is spread over tasks however large ``m`` is.  Random numbers are hashes
of (seed, replicate, draw, stream): the same seed gives the same rows on
any partitioning, and replicates are independent.

* Uniform oversampling: every row once, plus ``max(0, m - n)`` draws with
  replacement at ``floor(u * n)``; the input never shrinks.
* Gaussian by position: exactly ``m`` draws at ``clamp(trunc(g), 0, n-1)``
  with ``g`` normal of mean n/2 and standard deviation n/6 (Box-Muller).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.indexing import with_positions

_TWO_53 = float(2 ** 53)


def uniform(seed: int, replicate: Column, draw: Column, stream: int) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of its coordinates."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), replicate.cast("bigint"), draw.cast("bigint"),
                   F.lit(stream).cast("bigint"))
    return (F.pmod(h, F.lit(2 ** 53).cast("bigint")).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def numbered_store(stored: DataFrame) -> DataFrame:
    """position (0..n-1 by stored_at, _id) and _id of every stored row."""
    return with_positions(stored.select("stored_at", "_id"), ["stored_at", "_id"]).select("position", "_id")


def _draws(spark: SparkSession, replicates: int, per_replicate: int) -> DataFrame:
    ids = spark.range(replicates * per_replicate)
    return ids.select((F.col("id") / F.lit(per_replicate)).cast("int").alias("replicate"),
                      (F.col("id") % F.lit(per_replicate)).alias("draw"))


def uniform_positions(draws: DataFrame, n: int, seed: int) -> DataFrame:
    u = uniform(seed, F.col("replicate"), F.col("draw"), 0)
    extra = F.floor(u * F.lit(n)).cast("bigint")
    return draws.withColumn("position", F.when(F.col("draw") < F.lit(n), F.col("draw")).otherwise(extra))


def gaussian_positions(draws: DataFrame, n: int, seed: int) -> DataFrame:
    u1 = uniform(seed, F.col("replicate"), F.col("draw"), 1)
    u2 = uniform(seed, F.col("replicate"), F.col("draw"), 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    g = F.lit(n / 2) + F.lit(n / 6) * z
    pos = F.least(F.greatest(g.cast("bigint"), F.lit(0).cast("bigint")), F.lit(n - 1).cast("bigint"))
    return draws.withColumn("position", pos)


def resample(spark: SparkSession, stored: DataFrame, mode: str = "uniform", m: int = 10000,
             k: int = 1, seed: int = 0) -> DataFrame:
    """``k`` replicates: replicate, draw, position, _id.  An empty store gives no rows."""
    numbered = numbered_store(stored)
    n = numbered.count()
    if n == 0:
        return spark.createDataFrame([], "replicate int, draw bigint, position bigint, _id string")
    if mode == "normal":
        draws = gaussian_positions(_draws(spark, k, m), n, seed)
    else:
        draws = uniform_positions(_draws(spark, k, max(n, m)), n, seed)
    return draws.join(numbered, "position").select("replicate", "draw", "position", "_id")
