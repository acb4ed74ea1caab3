"""Jobs over the keyed cache: record keys, live records, lookups, and the search request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import CACHE_TTL_S
from roadwatch.operators import keyed, repeats, request_log
from roadwatch.sources import tables


def _as_of(writes: DataFrame, as_of_ms: int | None) -> Column:
    """The given time, or by default the latest write time (a scalar subquery, no collect)."""
    if as_of_ms is not None:
        return F.lit(as_of_ms).cast("bigint")
    return writes.select(F.max("ts_ms")).scalar()


def record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every write with its record key and whether the cache accepts it."""
    return keyed.with_record_keys(tables.cache_writes(spark, folder)).select("seq", "clave", "accepted")


def live_records_as_of(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Each key's latest unexpired record at ``as_of_ms`` (default: the latest write time)."""
    writes = tables.cache_writes(spark, folder)
    return keyed.live_records(writes, _as_of(writes, as_of_ms))


def record_remaining_ttl(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Every live key with its remaining lifetime in seconds, -1 without expiry."""
    writes = tables.cache_writes(spark, folder)
    at = _as_of(writes, as_of_ms)
    return keyed.remaining_ttl(keyed.live_records(writes, at), at)


def record_lookup(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Every distinct request key with its live payload at ``as_of_ms``, or a miss."""
    writes = tables.cache_writes(spark, folder)
    keys = request_log.keyed_requests(tables.search_requests(spark, folder)).select("clave").distinct()
    return keyed.lookup(keys, keyed.live_records(writes, _as_of(writes, as_of_ms)))


def cached_result_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per cached search key: the latest stored result and how many hits it holds."""
    return keyed.cached_result_counts(tables.cache_writes(spark, folder))


def cache_memory_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the most records and bytes the cache held at once, to set its memory limit by."""
    return keyed.memory_peaks(tables.cache_writes(spark, folder))


def search_cache_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per search key: cache hits, misses and the latest measured latency."""
    return request_log.cache_statistics(tables.search_requests(spark, folder))


def failed_requests_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per search key: requests, failed requests and the failure rate."""
    return request_log.failed_requests(tables.search_requests(spark, folder))


def top_requested_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most requested search keys."""
    return request_log.top_requested_keys(tables.search_requests(spark, folder), k)


def latency_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Latency served from the cache next to latency served by the search engine."""
    return request_log.latency_by_source(tables.search_requests(spark, folder))


def approx_latency_quantiles_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per search key and outcome: approximate 50th, 95th and 99th percentile latency."""
    return request_log.latency_quantiles(tables.search_requests(spark, folder))


def repeat_flags_within_ttl(spark: SparkSession, folder: str, ttl_s: int = CACHE_TTL_S) -> DataFrame:
    """Each request flagged as the first of its key's interval (miss) or a repeat."""
    reqs = request_log.keyed_requests(tables.search_requests(spark, folder))
    flags = repeats.flag_repeats(reqs, "clave", "ts_ms", "seq", ttl_s * 1000)
    return flags.select("seq", "clave", "repeat")


def ttl_hit_rate_per_key(spark: SparkSession, folder: str, ttl_s: int = CACHE_TTL_S) -> DataFrame:
    """Per key: hits a lifetime of ``ttl_s`` would give, next to the hits the log records."""
    reqs = request_log.keyed_requests(tables.search_requests(spark, folder))
    flags = repeats.flag_repeats(reqs, "clave", "ts_ms", "seq", ttl_s * 1000, keep=["fuente"])
    return (flags.groupBy("clave")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("repeat")).alias("predicted_hits"),
                 F.count_if(~F.col("repeat")).alias("predicted_misses"),
                 F.count_if(F.col("fuente") == request_log.HIT).alias("observed_hits"),
                 F.count_if(F.col("fuente") == request_log.MISS).alias("observed_misses"),
                 F.count_if(F.col("fuente").isNull()).alias("failed")))


_RECORD_KEY_SQL = """
CASE WHEN id IS NOT NULL AND id <> '' THEN id WHEN _id IS NOT NULL AND _id <> '' THEN _id END
"""
_ACCEPTED_SQL = """
(clave IS NOT NULL AND payload IS NOT NULL AND payload <> ''
 AND NOT regexp_matches(payload, '^\\s*\\{\\s*\\}\\s*$'))
"""
_REQUEST_KEY_SQL = "coalesce(indice, 'hazards') || ':' || coalesce(tipo, 'match_all')"

RECORD_KEYS_SQL = f"""
SELECT seq, clave, {_ACCEPTED_SQL} AS accepted
FROM (SELECT *, {_RECORD_KEY_SQL} AS clave FROM cache_writes) w
"""

_LIVE_CTE = f"""
WITH w AS (SELECT *, {_RECORD_KEY_SQL} AS clave FROM cache_writes),
at_time AS (SELECT max(ts_ms) AS t FROM cache_writes),
cur AS (
  SELECT w.* FROM w, at_time WHERE {_ACCEPTED_SQL} AND w.ts_ms <= at_time.t
  QUALIFY row_number() OVER (PARTITION BY clave ORDER BY ts_ms DESC, seq DESC) = 1
),
live AS (
  SELECT clave, payload, ts_ms, ts_ms + 1000 * CAST(ttl_s AS BIGINT) AS expires_ms
  FROM cur, at_time WHERE ttl_s IS NULL OR at_time.t < ts_ms + 1000 * CAST(ttl_s AS BIGINT)
)
"""

LIVE_RECORDS_AS_OF_SQL = _LIVE_CTE + "SELECT clave, payload, ts_ms, expires_ms FROM live"

RECORD_REMAINING_TTL_SQL = _LIVE_CTE + """
SELECT clave, CASE WHEN expires_ms IS NULL THEN -1
                   ELSE CAST(floor((expires_ms - (SELECT t FROM at_time) + 500) / 1000) AS BIGINT) END AS ttl
FROM live
"""

RECORD_LOOKUP_SQL = _LIVE_CTE + f"""
, keys AS (SELECT DISTINCT {_REQUEST_KEY_SQL} AS clave FROM search_requests)
SELECT keys.clave, live.payload IS NOT NULL AS found, live.payload
FROM keys LEFT JOIN live ON keys.clave = live.clave
"""

CACHED_RESULT_COUNTS_SQL = f"""
WITH w AS (SELECT *, {_RECORD_KEY_SQL} AS clave FROM cache_writes),
r AS (
  SELECT clave, ts_ms, seq, json_array_length(json_extract(payload, '$.resultados')) AS results
  FROM w
  WHERE {_ACCEPTED_SQL} AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(json_extract(payload, '$.resultados')) = 'ARRAY'
)
SELECT clave, arg_max(ts_ms, (ts_ms, seq)) AS ts_ms, CAST(arg_max(results, (ts_ms, seq)) AS BIGINT) AS results,
       count(*) AS writes
FROM r GROUP BY clave
"""

CACHE_MEMORY_USE_SQL = f"""
WITH w AS (SELECT *, {_RECORD_KEY_SQL} AS clave FROM cache_writes),
r AS (
  SELECT ts_ms, strlen(clave) + strlen(payload) AS bytes, CAST(ttl_s AS BIGINT) AS ttl,
         lead(ts_ms) OVER (PARTITION BY clave ORDER BY ts_ms, seq) AS replaced
  FROM w WHERE {_ACCEPTED_SQL}
), m AS (
  SELECT t.ts_ms, count(r.ts_ms) AS records, coalesce(sum(r.bytes), 0) AS bytes
  FROM (SELECT DISTINCT ts_ms FROM r) t LEFT JOIN r
    ON r.ts_ms <= t.ts_ms AND (r.replaced IS NULL OR t.ts_ms < r.replaced) AND (r.ttl IS NULL OR t.ts_ms < r.ts_ms + 1000 * r.ttl)
  GROUP BY t.ts_ms
)
SELECT ts_ms // 3600000 * 3600000 AS hour_ms, max(records) AS peak_records, CAST(max(bytes) AS BIGINT) AS peak_bytes FROM m GROUP BY 1
"""

SEARCH_CACHE_STATISTICS_SQL = f"""
WITH r AS (SELECT *, {_REQUEST_KEY_SQL} AS clave FROM search_requests
           WHERE fuente IN ('cache', 'elasticsearch'))
SELECT clave, count(*) FILTER (WHERE fuente = 'cache') AS hits, count(*) FILTER (WHERE fuente = 'elasticsearch') AS misses,
       round(arg_max(tiempo_ms, seq) FILTER (WHERE tiempo_ms IS NOT NULL), 2) AS ultimo_tiempo_ms
FROM r GROUP BY clave
"""

FAILED_REQUESTS_PER_KEY_SQL = f"""
SELECT {_REQUEST_KEY_SQL} AS clave, count(*) AS requests, count(*) FILTER (WHERE fuente IS NULL) AS failed,
       count(*) FILTER (WHERE fuente IS NULL) / count(*) AS failure_rate
FROM search_requests GROUP BY 1
"""

TOP_REQUESTED_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {_REQUEST_KEY_SQL} ASC) AS INTEGER) AS rank,
       {_REQUEST_KEY_SQL} AS clave, count(*) AS requests
FROM search_requests GROUP BY 2 ORDER BY 1 LIMIT 10
"""

LATENCY_BY_SOURCE_SQL = """
SELECT fuente, count(*) AS requests, count(tiempo_ms) AS timed, avg(tiempo_ms) AS mean_ms,
       min(tiempo_ms) AS min_ms, max(tiempo_ms) AS max_ms
FROM search_requests WHERE fuente IS NOT NULL GROUP BY fuente
"""

REPEAT_FLAGS_WITHIN_TTL_SQL = f"""
WITH RECURSIVE r AS (
  SELECT seq, ts_ms, clave, fuente,
         row_number() OVER (PARTITION BY clave ORDER BY ts_ms, seq) AS rn
  FROM (SELECT *, {_REQUEST_KEY_SQL} AS clave FROM search_requests) q
), fold AS (
  SELECT clave, rn, seq, ts_ms AS open, false AS repeat FROM r WHERE rn = 1
  UNION ALL
  SELECT r.clave, r.rn, r.seq,
         CASE WHEN r.ts_ms >= f.open + 300000 THEN r.ts_ms ELSE f.open END,
         r.ts_ms < f.open + 300000
  FROM fold f JOIN r ON r.clave = f.clave AND r.rn = f.rn + 1
)
SELECT seq, clave, repeat FROM fold
"""

TTL_HIT_RATE_PER_KEY_SQL = REPEAT_FLAGS_WITHIN_TTL_SQL.replace(
    "SELECT seq, clave, repeat FROM fold", """
SELECT f.clave, count(*) AS requests, count(*) FILTER (WHERE f.repeat) AS predicted_hits,
       count(*) FILTER (WHERE NOT f.repeat) AS predicted_misses, count(*) FILTER (WHERE r.fuente = 'cache') AS observed_hits,
       count(*) FILTER (WHERE r.fuente = 'elasticsearch') AS observed_misses, count(*) FILTER (WHERE r.fuente IS NULL) AS failed
FROM fold f JOIN r ON r.seq = f.seq
GROUP BY f.clave""")
