"""Analytics over the search request log.

Every request carries its cache outcome: ``fuente`` is 'cache' (a hit),
'elasticsearch' (a miss, served by the search engine) or null (the call
failed).  Requests are keyed by ``indice:tipo`` with defaults for nulls.
All aggregates here are single-pass with partial aggregation, so the hot
key (about half the calls) is pre-reduced in every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.keys import request_key

HIT, MISS = "cache", "elasticsearch"


def keyed_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("clave", request_key("indice", "tipo"))


def cache_statistics(requests: DataFrame) -> DataFrame:
    """Per key: hits, misses and the latest measured latency (two decimals).

    Failed requests count for nothing.  The latest latency is that of the
    counted request with the highest seq among those with a latency.
    """
    counted = F.col("fuente").isin(HIT, MISS)
    timed = counted & F.col("tiempo_ms").isNotNull()
    return (keyed_requests(requests).where(counted)
            .groupBy("clave")
            .agg(F.count_if(F.col("fuente") == HIT).alias("hits"),
                 F.count_if(F.col("fuente") == MISS).alias("misses"),
                 F.max_by(F.when(timed, F.col("tiempo_ms")), F.when(timed, F.col("seq")))
                 .alias("last"))
            .select("clave", "hits", "misses", F.round("last", 2).alias("ultimo_tiempo_ms")))


def failed_requests(requests: DataFrame) -> DataFrame:
    """Per key: requests, failed requests (null fuente) and the failure rate."""
    return (keyed_requests(requests).groupBy("clave")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("fuente").isNull()).alias("failed"))
            .select("clave", "requests", "failed",
                    (F.col("failed") / F.col("requests")).alias("failure_rate")))


def top_requested_keys(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested keys, failed requests included; ties by key text."""
    counts = keyed_requests(requests).groupBy("clave").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("clave").asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("clave").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "clave", "requests")


def latency_by_source(requests: DataFrame) -> DataFrame:
    """Per outcome (failed requests excluded): requests, timed requests, mean, min and max latency."""
    return (requests.where(F.col("fuente").isNotNull()).groupBy("fuente")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("tiempo_ms").alias("timed"),
                 F.avg("tiempo_ms").alias("mean_ms"), F.min("tiempo_ms").alias("min_ms"),
                 F.max("tiempo_ms").alias("max_ms")))


def latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (key, outcome): timed requests and approximate 50th, 95th and 99th percentile latency."""
    q = F.percentile_approx("tiempo_ms", [0.5, 0.95, 0.99], accuracy)
    return (keyed_requests(requests)
            .where(F.col("fuente").isNotNull() & F.col("tiempo_ms").isNotNull())
            .groupBy("clave", "fuente")
            .agg(F.count(F.lit(1)).alias("timed"), q.alias("q"))
            .select("clave", "fuente", "timed", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")))
